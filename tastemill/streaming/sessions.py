"""Each user's sittings: ratings made at most half an hour after one another, as they stream in.

Ratings are first combined by user and half hour; two in the same half hour
belong together anyway. What remains for a user is a few rows for each day,
however many ratings a bulk import brings, and is joined to sessions with window
functions.

A rating may arrive up to a day after it was made, so a session stays open until
no rating that is still on time could reach it; then it is written once and
forgotten. Tables are partitioned by micro-batch: a replayed one replaces its own
rows and starts from what the one before it left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemill.operators import ratings as ratings_ops
from tastemill.plans.sql import VALID_ARRIVALS
from tastemill.session import new_run_dir
from tastemill.sources.feed import arrivals_stream
from tastemill.sources.tables import Tables, read_or_empty
from tastemill.streaming.merge import EPOCH, write_epoch

#: Seconds between two ratings of one session at most, and from making a rating to its arrival.
PAUSE, ON_TIME = 1800, 86_400

SESSION = "user_id int, first_ts long, last_ts long, n_ratings long, total double, items array<int>"
ROW = "id long, user_id int, item_id int, rating double, ts long, arrived_at timestamp"


def join_sessions(pieces: DataFrame) -> DataFrame:
    """Join pieces of sessions (columns of SESSION) of a user that are at most a pause apart."""
    in_order = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_ts") - reached <= PAUSE, 0).otherwise(1)
    numbered = pieces.withColumn("starts", starts).withColumn("number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "number").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_ratings").alias("n_ratings"),
        F.sum("total").alias("total"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    ).drop("number")


def _table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return read_or_empty(spark, f"{path}/{name}", spark.createDataFrame([], f"{schema}, {EPOCH} long").schema)


def session_batch(batch: DataFrame, epoch: int, path: str) -> None:
    """Add one micro-batch: writes ids, set_aside, closed and open under ``path``, then the batch itself as done."""
    spark = batch.sparkSession
    first = ratings_ops.valid_arrivals(batch).persist()
    seen = _table(spark, path, "ids", "id long").where(F.col(EPOCH) < epoch)
    rows = ratings_ops.not_in_history(first, seen).persist()
    try:
        delay = F.unix_micros("arrived_at") - F.col("ts") * 1_000_000
        on_time = F.coalesce(delay.between(0, ON_TIME * 1_000_000), F.lit(False))
        write_epoch(rows.select("id"), f"{path}/ids", epoch)
        write_epoch(rows.where(~on_time), f"{path}/set_aside", epoch)
        pieces = rows.where(on_time).groupBy("user_id", F.floor(F.col("ts") / PAUSE)).agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_ratings"), F.sum("rating").alias("total"), F.collect_set("item_id").alias("items")
        )
        left_open = _table(spark, path, "open", SESSION).where(F.col(EPOCH) == epoch - 1).drop(EPOCH)
        sessions = join_sessions(pieces.select(*left_open.columns).unionByName(left_open)).persist()
        # Later rows arrive after all of these, and were made a day before that at the earliest.
        arrived = batch.agg(F.max(F.unix_seconds("arrived_at"))).first()[0]
        over = F.col("last_ts") + PAUSE < F.lit(arrived) - ON_TIME if arrived is not None else F.lit(False)
        write_epoch(sessions.where(over), f"{path}/closed", epoch)
        write_epoch(sessions.where(~over), f"{path}/open", epoch)
        write_epoch(spark.range(1), f"{path}/done", epoch)
        sessions.unpersist()
    finally:
        rows.unpersist()
        first.unpersist()


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All sessions so far, those still open included."""
    last = _table(spark, path, "done", "id long").agg(F.max(EPOCH)).first()[0]
    still_open = _table(spark, path, "open", SESSION).where(F.col(EPOCH) == F.lit(last))
    every = _table(spark, path, "closed", SESSION).unionByName(still_open)
    return every.select("user_id", "first_ts", "last_ts", "n_ratings", F.size("items").cast("long").alias("n_items"), (F.col("total") / F.col("n_ratings")).alias("mean_rating"))


def session_stream(feed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Follow the sessions of a stream that comes in the order of arrived_at, until the trigger ends it.

    Only the earliest valid delivery of an id counts, however late another
    comes. Rows without ts, made after they arrived or more than a day before
    belong to no session and go to the table set_aside.
    """
    query = (
        feed.writeStream.foreachBatch(lambda batch, epoch: session_batch(batch, epoch, path))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )
    query.awaitTermination()


def streaming_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions of the whole feed."""
    run = new_run_dir(spark, "sessions")
    session_stream(arrivals_stream(spark, Tables(spark, tables_dir).path("rating_arrivals")), run, f"{run}/checkpoint")
    return read_sessions(spark, run)


STREAMING_RATING_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM ({VALID_ARRIVALS}) WHERE epoch_us(arrived_at) - ts * 1000000 BETWEEN 0 AND {ON_TIME} * 1000000::BIGINT),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= {PAUSE} THEN 0 ELSE 1 END AS starts FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, id) AS number FROM s)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS n_ratings, count(DISTINCT item_id)::BIGINT AS n_items, avg(rating) AS mean_rating
FROM n GROUP BY user_id, number
"""
