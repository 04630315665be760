"""Reports and preparation steps over the ratings source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemill.functions.hashing import TRAINING, VALIDATION
from tastemill.functions.validity import is_valid_rating
from tastemill.operators import ratings as ops
from tastemill.operators import split as split_ops
from tastemill.plans.sql import BUCKET, SPLIT, VALID, VALID_RATINGS
from tastemill.session import new_run_dir
from tastemill.sinks.tables import HistoryTable, write_quarantine
from tastemill.sources.schemas import RATINGS_SCHEMA
from tastemill.sources.tables import Tables, read_or_empty

QUARANTINE_SCHEMA = T.StructType(RATINGS_SCHEMA.fields + [T.StructField("reason", T.StringType())])


# ---------------------------------------------------------------- profile


def profile(ratings: DataFrame) -> DataFrame:
    """One row: raw and valid row counts, distinct ids, users, items and pairs, rating sum, mark.

    Three aggregation levels instead of many DISTINCT aggregates: per id
    (collapses copies), per (validity, user, item) pair, then one global row.
    Each level has a map-side partial step, so hot users or items are
    combined before they are shuffled.
    """
    per_id = ratings.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("user_id").alias("user_id"),
        F.first("item_id").alias("item_id"),
        F.first("rating").alias("rating"),
        F.max("ts").alias("ts"),
    )
    per_pair = per_id.withColumn("valid", is_valid_rating()).groupBy("valid", "user_id", "item_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.sum(F.when(F.col("valid"), F.col("rating"))).alias("rating_sum"),
        F.max("ts").alias("ts"),
    )
    v = F.col("valid")
    return per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("n_ids"),
        F.coalesce(F.sum(F.when(v, F.col("ids"))), F.lit(0)).cast("bigint").alias("n_valid"),
        F.countDistinct(F.when(v, F.col("user_id"))).alias("n_users"),
        F.countDistinct(F.when(v, F.col("item_id"))).alias("n_items"),
        F.count(F.when(v, True)).alias("n_pairs"),
        F.sum(F.when(v, F.col("rating_sum"))).alias("sum_rating"),
        F.max("ts").alias("mark"),
    )


def ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the ratings source (see ``profile``)."""
    return profile(Tables(spark, tables_dir).ratings())


RATINGS_PROFILE_SQL = f"""
WITH v AS ({VALID_RATINGS})
SELECT (SELECT count(*) FROM ratings)::BIGINT AS n_rows,
       (SELECT count(DISTINCT id) FROM ratings)::BIGINT AS n_ids,
       (SELECT count(*) FROM v)::BIGINT AS n_valid,
       (SELECT count(DISTINCT user_id) FROM v)::BIGINT AS n_users,
       (SELECT count(DISTINCT item_id) FROM v)::BIGINT AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM v))::BIGINT AS n_pairs,
       (SELECT sum(rating) FROM v) AS sum_rating,
       (SELECT max(ts) FROM ratings) AS mark
"""


def approx_profile(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct users, items and pairs among valid rows.

    No per-id deduplication and no exact DISTINCT: one pass with fixed-size
    sketches merged map-side, whatever the data size. Copies of rows do not
    change a sketch. With ``rsd`` 0.01 the estimates stay well within 5%.
    """
    valid = ratings.where(is_valid_rating())
    return valid.agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
        F.approx_count_distinct("item_id", rsd).cast("bigint").alias("approx_items"),
        F.approx_count_distinct(F.xxhash64("user_id", "item_id"), rsd).cast("bigint").alias("approx_pairs"),
    )


def approx_ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap estimates of distinct users, items and pairs, to size the factorisation."""
    return approx_profile(Tables(spark, tables_dir).ratings())


# ---------------------------------------------------------------- projections and cursors


def rating_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, item_id, rating) for every valid observation, repeats kept."""
    return ops.to_triples(Tables(spark, tables_dir).ratings())


RATING_TRIPLES_SQL = f"""
SELECT user_id::INT AS user_id, item_id::INT AS item_id, rating FROM ratings WHERE {VALID}
"""


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest cursor: greatest ts of the ratings and how many rows sit at it."""
    return ops.high_water_mark(Tables(spark, tables_dir).ratings())


HIGH_WATER_MARK_SQL = """
SELECT max(ts) AS mark,
       count(*) FILTER (WHERE ts = (SELECT max(ts) FROM ratings))::BIGINT AS n_at_mark
FROM ratings
"""


def latest_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness probe: newest ts of ratings and feed together, the stored mark, and whether
    anything is newer than the mark."""
    t = Tables(spark, tables_dir)
    ratings = t.ratings().select("ts")
    source = ratings.unionByName(t.arrivals().select("ts"))
    latest = ops.scalar(ops.max_ts(source))
    mark = ops.scalar(ops.max_ts(ratings))
    has_new = latest is not None and mark is not None and latest > mark
    return spark.range(1).select(
        F.lit(latest).cast("bigint").alias("latest_ts"),
        F.lit(mark).cast("bigint").alias("mark"),
        F.lit(has_new).alias("has_new"),
    )


LATEST_TIMESTAMP_SQL = """
WITH l AS (SELECT max(ts) AS latest_ts FROM (SELECT ts FROM ratings UNION ALL SELECT ts FROM rating_arrivals)),
     m AS (SELECT max(ts) AS mark FROM ratings)
SELECT latest_ts, mark, coalesce(latest_ts > mark, false) AS has_new FROM l, m
"""


def ratings_incremental_scan(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """Feed rows with lo < ts <= hi; by default lo is the history's mark and hi the feed's newest ts."""
    t = Tables(spark, tables_dir)
    arrivals = t.arrivals()
    if lo is None:
        lo = ops.scalar(ops.max_ts(t.ratings()))
    if hi is None:
        hi = ops.scalar(ops.max_ts(arrivals))
    if lo is None or hi is None:
        return arrivals.limit(0)
    return ops.incremental_scan(arrivals, after=lo, until=hi)


RATINGS_INCREMENTAL_SCAN_SQL = """
SELECT * FROM rating_arrivals
WHERE ts > (SELECT max(ts) FROM ratings) AND ts <= (SELECT max(ts) FROM rating_arrivals)
"""


def ratings_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History UNION ALL the feed rows newer than its mark; nothing validated or deduplicated."""
    t = Tables(spark, tables_dir)
    ratings = t.ratings()
    mark = ops.scalar(ops.max_ts(ratings))
    delta = ops.incremental_scan(t.arrivals(), after=mark) if mark is not None else t.arrivals().limit(0)
    return ops.append(ratings, delta.drop("arrived_at"))


RATINGS_APPEND_SQL = """
SELECT id, user_id, item_id, rating, ts FROM ratings
UNION ALL
SELECT id, user_id, item_id, rating, ts FROM rating_arrivals WHERE ts > (SELECT max(ts) FROM ratings)
"""


# ---------------------------------------------------------------- split


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings, each id once, labelled training / validation / test by seeded hash."""
    return split_ops.hash_split(ops.valid_ratings(Tables(spark, tables_dir).ratings()))


HOLDOUT_SPLIT_SQL = f"""
SELECT id, user_id, item_id, rating, ts, {SPLIT} AS split FROM ({VALID_RATINGS})
"""


def scoring_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, item_id) of every validation row, repeats kept: the pairs to score."""
    split = holdout_split(spark, tables_dir)
    return ops.to_pairs(split.where(F.col("split") == VALIDATION))


SCORING_PAIRS_SQL = f"""
SELECT user_id, item_id FROM ({VALID_RATINGS}) WHERE {BUCKET} BETWEEN 60 AND 89
"""


def training_rows(ratings: DataFrame) -> DataFrame:
    """Valid training-split rows without per-id deduplication.

    Copies of a row share its user and item, so this gives the same sets of
    known users and items as the deduplicated split, without its shuffle.
    """
    return split_ops.hash_split(ops.to_training_rows(ratings)).where(F.col("split") == TRAINING)


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, users, items and cold rows of each split."""
    ratings = Tables(spark, tables_dir).ratings()
    split = split_ops.hash_split(ops.valid_ratings(ratings))
    return split_ops.split_sizes(split, training_rows(ratings))


SPLIT_SIZES_SQL = f"""
WITH s AS (SELECT *, {SPLIT} AS split FROM ({VALID_RATINGS})),
     tu AS (SELECT DISTINCT user_id FROM s WHERE split = 'training'),
     ti AS (SELECT DISTINCT item_id FROM s WHERE split = 'training')
SELECT split, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT item_id)::BIGINT AS n_items,
       count(*) FILTER (WHERE split <> 'training' AND (user_id NOT IN (SELECT user_id FROM tu)
                         OR item_id NOT IN (SELECT item_id FROM ti)))::BIGINT AS n_cold
FROM s GROUP BY split
"""


def cold_start_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation and test rows that cannot be scored: user or item missing from training."""
    ratings = Tables(spark, tables_dir).ratings()
    split = split_ops.hash_split(ops.valid_ratings(ratings))
    return split_ops.cold_start_rows(split, training_rows(ratings))


COLD_START_PAIRS_SQL = f"""
WITH s AS (SELECT *, {SPLIT} AS split FROM ({VALID_RATINGS})),
     tu AS (SELECT DISTINCT user_id FROM s WHERE split = 'training'),
     ti AS (SELECT DISTINCT item_id FROM s WHERE split = 'training'),
     f AS (SELECT id, split, user_id, item_id,
                  user_id NOT IN (SELECT user_id FROM tu) AS cold_user,
                  item_id NOT IN (SELECT item_id FROM ti) AS cold_item
           FROM s WHERE split <> 'training')
SELECT * FROM f WHERE cold_user OR cold_item
"""


# ---------------------------------------------------------------- ingestion


def ingest(ratings: DataFrame, history: HistoryTable, quarantine_path: str, version: int = 0) -> None:
    """Write valid rows once per id to ``history`` and every rejected id, with its reason,
    to the quarantine. The two outputs partition the distinct ids; nothing is dropped."""
    history.write(ops.valid_ratings(ratings), version)
    rejected = ops.rejected_once_per_id(ratings)
    write_quarantine(rejected, quarantine_path, mode="overwrite")


def _ingested(spark: SparkSession, tables_dir: str):
    run = new_run_dir(spark, "ingest")
    history = HistoryTable(spark, f"{run}/history")
    quarantine = f"{run}/quarantine"
    ingest(Tables(spark, tables_dir).ratings(), history, quarantine)
    return history, quarantine


def ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the ratings source (declared schema enforced) and return the history rows written."""
    history, _ = _ingested(spark, tables_dir)
    return history.rows()


INGEST_RATINGS_SQL = VALID_RATINGS


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the ratings source and return the quarantined rows with their reasons."""
    _, quarantine = _ingested(spark, tables_dir)
    return read_or_empty(spark, quarantine, QUARANTINE_SCHEMA)


INGEST_QUARANTINE_SQL = """
SELECT DISTINCT id, user_id, item_id, rating, ts,
  CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'null_id'
       WHEN rating IS NULL THEN 'null_rating'
       WHEN isnan(rating) THEN 'nan_rating'
       WHEN user_id NOT BETWEEN 1 AND 2147483647 OR item_id NOT BETWEEN 1 AND 2147483647 THEN 'id_out_of_range'
  END AS reason
FROM ratings
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR isnan(rating)
   OR user_id NOT BETWEEN 1 AND 2147483647 OR item_id NOT BETWEEN 1 AND 2147483647
"""
