"""Per-day progress of the arrival stream: rows, new ids, late ids and the timestamp mark.

Each micro-batch is reported by UTC arrival day. State lives in two tables
partitioned by epoch: the feed ids seen so far, and the progress rows (whose
greatest ``mark_after`` is the mark carried into the next epoch). The ids of
the stored history are read in place, not copied. A replayed epoch rewrites
its own partitions, so restarts never count a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemill.functions.time import epoch_day
from tastemill.operators import feed as feed_ops
from tastemill.operators import ratings as ratings_ops
from tastemill.plans.feed import MARK_PROGRESSION_SQL
from tastemill.session import new_run_dir
from tastemill.sources.feed import arrivals_stream
from tastemill.sources.tables import Tables, read_or_empty

EPOCH = "epoch"
SEEN_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField(EPOCH, T.LongType())])
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_day", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_new", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("mark_after", T.LongType()),
        T.StructField(EPOCH, T.LongType()),
    ]
)


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def progress_batch(
    spark: SparkSession, batch: DataFrame, epoch: int, history_ids: DataFrame, start_mark, seen_path: str, progress_path: str
) -> None:
    """Report one micro-batch and remember its ids (idempotent per epoch)."""
    batch = batch.persist()
    try:
        seen_feed = read_or_empty(spark, seen_path, SEEN_SCHEMA).where(F.col(EPOCH) < F.lit(epoch)).select("id")
        seen = history_ids.select("id").unionByName(seen_feed)
        earlier = read_or_empty(spark, progress_path, PROGRESS_SCHEMA).where(F.col(EPOCH) < F.lit(epoch))
        # A day may be split over micro-batches: each part counts against the mark of the days before it.
        first_day = batch.agg(F.min(epoch_day("arrived_at"))).first()[0]
        last = earlier.where(F.col("batch_day") < F.lit(first_day)).agg(F.max("mark_after")).first()[0]
        marks = [m for m in (start_mark, last) if m is not None]
        mark = max(marks) if marks else None
        _write_epoch(feed_ops.mark_progression(seen, batch, mark), progress_path, epoch)
        fresh = batch.select("id").distinct().join(seen_feed, "id", "left_anti")
        _write_epoch(fresh, seen_path, epoch)
    finally:
        batch.unpersist()


def progress_stream(
    spark: SparkSession,
    feed: DataFrame,
    ratings: DataFrame,
    seen_path: str,
    progress_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> None:
    """Run the progress report over the feed stream."""
    history_ids = ratings.select("id")
    start_mark = ratings_ops.scalar(ratings_ops.max_ts(ratings))
    query = (
        feed.writeStream.foreachBatch(
            lambda df, epoch: progress_batch(spark, df, epoch, history_ids, start_mark, seen_path, progress_path)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """One row per arrival day; a day split over several micro-batches is summed."""
    rows = read_or_empty(spark, progress_path, PROGRESS_SCHEMA)
    return rows.groupBy("batch_day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_new").cast("bigint").alias("n_new"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.max("mark_after").alias("mark_after"),
    )


def streaming_mark_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and report, per daily batch, rows, new ids, late new ids and the mark."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "streaming_progress")
    feed = arrivals_stream(spark, t.path("rating_arrivals"))
    progress_stream(spark, feed, t.ratings(), f"{run}/seen", f"{run}/progress", f"{run}/checkpoint")
    return read_progress(spark, f"{run}/progress")


# The stream reports the same rows as the batch form over the whole feed.
STREAMING_MARK_PROGRESSION_SQL = MARK_PROGRESSION_SQL
