"""Connected components of a large graph, by repeated contraction in Spark."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.checkpoints import shared_checkpoint_dir


def _rank(column: str, turn: int) -> Column:
    """Smaller ids first in the first two rounds, then another random order each round."""
    return F.col(column) if turn < 2 else F.xxhash64(F.col(column), F.lit(turn))


def release_finished_steps(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files and checkpoints that no DataFrame needs any more.

    It does so when the driver collects its garbage, which a driver with free memory puts off while a job
    of many steps goes on to fill the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges (a, b)``; component is the smallest id in it.

    Each round every vertex joins its neighbour of lowest rank (or stays, if
    that is itself), and the graph shrinks to the vertices joined.  Ranking by id
    settles groups around one hub at once, and random ranks shrink long
    chains by a constant share.  The graph of each round is stored in the shared
    folder; the driver only asks whether it is empty.
    """
    shared_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    joined = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("at", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        lowest = (
            edges.union(edges.select("b", "a"))
            .select("a", F.struct(_rank("b", turn).alias("rank"), F.col("b").alias("to")).alias("low"))
            .groupBy("a")
            .agg(F.min("low").alias("low"))
        )
        moved = lowest.where(F.col("low.rank") < _rank("a", turn)).select("a", F.col("low.to").alias("to")).checkpoint()
        joined = joined.join(moved.toDF("at", "to"), "at", "left").select("id", F.coalesce("to", "at").alias("at"))
        edges = (
            edges.join(moved.toDF("a", "a_to"), "a", "left")
            .join(moved.toDF("b", "b_to"), "b", "left")
            .select(F.coalesce("a_to", "a").alias("a"), F.coalesce("b_to", "b").alias("b"))
            .where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .checkpoint()
        )
        turn += 1
        release_finished_steps(edges.sparkSession)
    joined = joined.checkpoint()
    smallest = joined.groupBy("at").agg(F.min("id").alias("component"))
    return joined.join(smallest, "at").select("id", "component")
