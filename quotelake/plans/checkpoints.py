"""The session's shared work folder, used for checkpoints and staged tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A small side is broadcast only below this many rows (about 30 MB at the
# widths the lake uses); above it the join shuffles and adaptive execution
# splits skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, registered as the checkpoint folder.

    On a cluster the setting must name storage that every executor can reach;
    it is never replaced.  A local session without the setting gets a fresh
    private folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="quotelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` checkpointed to the shared folder, with a broadcast hint when its size is proven small.

    The checkpoint computes the rows once and cuts their lineage, so the
    count that proves the bound reads the stored rows instead of recomputing
    them, and the join reads them again from the same files.
    """
    shared_checkpoint_dir(small.sparkSession)
    stored = small.checkpoint()
    return F.broadcast(stored) if stored.count() <= max_rows else stored
