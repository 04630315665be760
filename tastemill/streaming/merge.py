"""Stream the feed into the merged history table, diverting invalid rows to a quarantine.

The table starts as the valid ratings, each id once. Each micro-batch appends
its valid rows (each id once, earliest delivery) whose id the table does not
hold, as the partition of that epoch. Rows that fail a rule go to the
quarantine, also partitioned by epoch, whether or not another copy of their id
is valid; readers take each id's earliest failing copy over all epochs. Both
writes overwrite only their epoch's partition and
skip ids stored by earlier epochs, so a replayed epoch changes nothing and
the final tables do not depend on micro-batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemill.operators import ratings as ratings_ops
from tastemill.operators.ratings import not_in_history
from tastemill.operators.feed import FEED, HISTORY
from tastemill.plans.feed import MERGE_ARRIVALS_INTO_HISTORY_SQL, MERGED_SCHEMA
from tastemill.plans.sql import VALID
from tastemill.session import new_run_dir
from tastemill.sources.feed import arrivals_stream
from tastemill.sources.schemas import ARRIVALS_SCHEMA
from tastemill.sources.tables import Tables, read_or_empty

EPOCH = "epoch"
MERGED_TABLE_SCHEMA = T.StructType(MERGED_SCHEMA.fields + [T.StructField(EPOCH, T.LongType())])
QUARANTINE_SCHEMA = T.StructType(
    ARRIVALS_SCHEMA.fields + [T.StructField("reason", T.StringType()), T.StructField(EPOCH, T.LongType())]
)


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write the rows of one micro-batch, replacing an earlier attempt at it."""
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def _before(table: DataFrame, epoch: int) -> DataFrame:
    return table.where(F.col(EPOCH) < F.lit(epoch))


def merge_batch(spark: SparkSession, batch: DataFrame, epoch: int, history_path: str, quarantine_path: str) -> None:
    """Append one micro-batch to the history and quarantine tables (idempotent per epoch)."""
    batch = batch.persist()
    try:
        history = _before(read_or_empty(spark, history_path, MERGED_TABLE_SCHEMA), epoch)
        valid = ratings_ops.valid_arrivals(batch).drop("arrived_at")
        new = not_in_history(valid, history).withColumn("source", F.lit(FEED))
        write_epoch(new.select(*MERGED_SCHEMA.fieldNames()), history_path, epoch)

        quarantine_batch(batch, epoch, quarantine_path)
    finally:
        batch.unpersist()


def quarantine_batch(batch: DataFrame, epoch: int, quarantine_path: str) -> None:
    """Write the earliest failing copy of each id of one micro-batch (idempotent per epoch)."""
    rejected = ratings_ops.earliest_delivery(ratings_ops.with_rejection_reason(batch))
    write_epoch(rejected.select(*[f.name for f in QUARANTINE_SCHEMA.fields[:-1]]), quarantine_path, epoch)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every id with a failing copy once, at the earliest of them over all micro-batches."""
    rows = read_or_empty(spark, quarantine_path, QUARANTINE_SCHEMA).drop(EPOCH)
    return ratings_ops.earliest_delivery(rows).select("id", "user_id", "item_id", "rating", "ts", "arrived_at", "reason")


def quarantine_stream(feed: DataFrame, quarantine_path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Divert the failing rows of the feed; nothing but the feed is read."""
    query = (
        feed.writeStream.foreachBatch(lambda df, epoch: quarantine_batch(df, epoch, quarantine_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def merge_stream(
    spark: SparkSession,
    feed: DataFrame,
    ratings: DataFrame,
    history_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> None:
    """Run the merge stream; the history table is seeded from ``ratings`` on first use."""
    existing = read_or_empty(spark, history_path, MERGED_TABLE_SCHEMA)
    if existing.limit(1).count() == 0:
        seed = ratings_ops.valid_ratings(ratings).withColumn("source", F.lit(HISTORY))
        write_epoch(seed.select(*MERGED_SCHEMA.fieldNames()), history_path, -1)
    query = (
        feed.writeStream.foreachBatch(lambda df, epoch: merge_batch(spark, df, epoch, history_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def _run(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None):
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "streaming_merge")
    history, quarantine = f"{run}/history", f"{run}/quarantine"
    feed = arrivals_stream(spark, t.path("rating_arrivals"), max_files_per_trigger=max_files_per_trigger)
    merge_stream(spark, feed, t.ratings(), history, quarantine, f"{run}/checkpoint")
    return history, quarantine


def streaming_merge_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table after streaming the whole feed into it."""
    history, _ = _run(spark, tables_dir)
    return read_or_empty(spark, history, MERGED_TABLE_SCHEMA).select(*MERGED_SCHEMA.fieldNames())


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine after streaming the whole feed: each id with an invalid copy once, with its reason."""
    run = new_run_dir(spark, "streaming_quarantine")
    feed = arrivals_stream(spark, Tables(spark, tables_dir).path("rating_arrivals"))
    quarantine_stream(feed, f"{run}/quarantine", f"{run}/checkpoint")
    return read_quarantine(spark, f"{run}/quarantine")


STREAMING_MERGE_ARRIVALS_SQL = MERGE_ARRIVALS_INTO_HISTORY_SQL

STREAMING_QUARANTINE_SQL = f"""
SELECT id, user_id, item_id, rating, ts, arrived_at,
  CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'null_id'
       WHEN rating IS NULL THEN 'null_rating'
       WHEN isnan(rating) THEN 'nan_rating'
       ELSE 'id_out_of_range' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at) AS rn FROM rating_arrivals WHERE NOT ({VALID}))
WHERE rn = 1
"""
