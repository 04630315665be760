"""Saved intermediate tables and connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.session import shared_root


#: Spark's setting that deletes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Spark's setting of how many rows Python functions get at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder, where lost executors can't take it away.

    The shuffles on the way there are deleted at once. Otherwise those of all
    rounds of an iteration would stay on the executors' disks until the driver
    happens to collect garbage. Python functions get ``batch_rows`` rows at a
    time if that is given, for rows that are large.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = {CLEANUP: spark.conf.get(CLEANUP, "false"), BATCH_ROWS: spark.conf.get(BATCH_ROWS)}
    spark.conf.set(CLEANUP, "true")
    spark.conf.set(BATCH_ROWS, batch_rows or before[BATCH_ROWS])
    try:
        return df.select("*").checkpoint()  # a query of its own, whose shuffles nothing else reads
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours; links may repeat."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.union(least.select("a", "least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (columns a and b, long).

    Returns node and component (the smallest node that can be reached) for every
    node that is not the smallest of its component. Two alternating steps pull
    all nodes towards the smallest one in a logarithmic number of rounds.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = saved(_small_star(_large_star(links)))
