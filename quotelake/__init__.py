"""quotelake: a Spark-native crypto market-data lake.

Landed API responses (market snapshots and per-coin price histories) are
decoded, coerced into typed raw rows, appended to a raw layer, promoted into a
cleaned layer with one row per coin and day, and summarised in marts and
dashboard datasets.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__all__ = ["schemas"]
