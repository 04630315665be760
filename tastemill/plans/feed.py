"""Reports and the merge over the arrival feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemill.operators import feed as ops
from tastemill.operators import ratings as ratings_ops
from tastemill.plans.sql import FIRST_ARRIVALS, VALID_ARRIVALS, VALID_RATINGS
from tastemill.session import new_run_dir
from tastemill.sources.tables import Tables, read_or_empty

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows a strict timestamp cursor would never read, with how late they arrived."""
    t = Tables(spark, tables_dir)
    mark = ratings_ops.scalar(ratings_ops.max_ts(t.ratings()))
    return ops.late_rows(t.arrivals(), mark)


LATE_ARRIVALS_SQL = f"""
WITH a AS ({FIRST_ARRIVALS})
SELECT id, user_id, item_id, rating, ts, arrived_at,
       (floor(epoch_us(arrived_at) / 1000000)::BIGINT - ts) AS lateness_s
FROM a WHERE ts IS NULL OR ts <= (SELECT max(ts) FROM ratings)
"""


def redelivered_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed ids delivered more than once and whether the copies disagree."""
    return ops.redelivered(Tables(spark, tables_dir).arrivals())


REDELIVERED_ARRIVALS_SQL = """
SELECT id, count(*)::BIGINT AS n_deliveries, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at,
       count(DISTINCT (user_id, item_id, rating, ts)) > 1 AS conflicting
FROM rating_arrivals GROUP BY id HAVING count(*) > 1
"""


def _valid_history_and_feed(t: Tables):
    return ratings_ops.valid_ratings(t.ratings()), ratings_ops.valid_arrivals(t.arrivals())


def rerated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, item) pairs rated under more than one id across history and feed."""
    history, feed = _valid_history_and_feed(Tables(spark, tables_dir))
    rows = history.select("id", "user_id", "item_id", "rating").unionByName(
        ratings_ops.not_in_history(feed, history).select("id", "user_id", "item_id", "rating")
    )
    return ops.rerated_pairs(rows)


RERATED_PAIRS_SQL = f"""
WITH h AS ({VALID_RATINGS}), f AS ({VALID_ARRIVALS}),
r AS (SELECT id, user_id, item_id, rating FROM h
      UNION ALL SELECT id, user_id, item_id, rating FROM f WHERE id NOT IN (SELECT id FROM h))
SELECT user_id, item_id, count(*)::BIGINT AS n_ratings, min(id) AS first_id, max(id) AS last_id,
       arg_min(rating, id) AS first_rating, arg_max(rating, id) AS last_rating
FROM r GROUP BY user_id, item_id HAVING count(*) > 1
"""


def merge_into_history(spark: SparkSession, history_path: str, ratings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert the valid feed into the merged history table at ``history_path`` by id.

    The first run creates the table from the valid ratings; every run appends
    only feed ids the table does not hold yet, so a rerun changes nothing.
    """
    existing = read_or_empty(spark, history_path, MERGED_SCHEMA)
    if existing.limit(1).count() == 0:
        base = ratings_ops.valid_ratings(ratings).withColumn("source", F.lit(ops.HISTORY))
        base.write.mode("overwrite").parquet(history_path)
        existing = read_or_empty(spark, history_path, MERGED_SCHEMA)
    feed = ratings_ops.valid_arrivals(arrivals).persist()
    try:
        new = ratings_ops.not_in_history(feed, existing).select(
            "id", "user_id", "item_id", "rating", "ts", F.lit(ops.FEED).alias("source")
        )
        new.write.mode("append").parquet(history_path)
    finally:
        feed.unpersist()
    return read_or_empty(spark, history_path, MERGED_SCHEMA)


def merge_arrivals_into_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a fresh history table."""
    t = Tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'merge')}/history"
    return merge_into_history(spark, path, t.ratings(), t.arrivals())


MERGE_ARRIVALS_INTO_HISTORY_SQL = f"""
WITH h AS ({VALID_RATINGS}), f AS ({VALID_ARRIVALS})
SELECT id, user_id, item_id, rating, ts, 'history' AS source FROM h
UNION ALL
SELECT id, user_id, item_id, rating, ts, 'feed' AS source FROM f WHERE id NOT IN (SELECT id FROM h)
"""


def mark_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the feed, computed over the whole feed at once: rows, new ids,
    late new ids and the timestamp mark after the day (the batch form of the
    streaming progress report)."""
    t = Tables(spark, tables_dir)
    ratings = t.ratings()
    mark = ratings_ops.scalar(ratings_ops.max_ts(ratings))
    return ops.mark_progression(ratings, t.arrivals(), mark)


MARK_PROGRESSION_SQL = """
WITH d AS (SELECT *, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day FROM rating_arrivals),
per_day AS (SELECT day, count(*) AS n_rows, max(ts) AS day_max FROM d GROUP BY day),
marks AS (SELECT day, n_rows, day_max,
                 greatest((SELECT max(ts) FROM ratings),
                          max(day_max) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_before
          FROM per_day),
first AS (SELECT id, arg_min_null(day, arrived_at) AS day, arg_min_null(ts, arrived_at) AS ts FROM d GROUP BY id),
new AS (SELECT * FROM first WHERE id NOT IN (SELECT id FROM ratings)),
per_new AS (SELECT new.day, count(*) AS n_new,
                   count(*) FILTER (WHERE new.ts IS NOT NULL AND new.ts <= marks.mark_before) AS n_late
            FROM new JOIN marks ON marks.day = new.day GROUP BY new.day)
SELECT marks.day AS batch_day, marks.n_rows::BIGINT AS n_rows, coalesce(per_new.n_new, 0)::BIGINT AS n_new,
       coalesce(per_new.n_late, 0)::BIGINT AS n_late, greatest(marks.mark_before, marks.day_max)::BIGINT AS mark_after
FROM marks LEFT JOIN per_new ON per_new.day = marks.day
"""
