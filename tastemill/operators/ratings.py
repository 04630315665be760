"""Operators on rating rows: validation, projection, cursors and unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.validity import is_valid_rating, rejection_reason

RATING_COLUMNS = ["id", "user_id", "item_id", "rating", "ts"]


def once_per_id(df: DataFrame) -> DataFrame:
    """One row per id, for sources whose rows sharing an id are copies.

    Hardly any id repeats within one part of a table, so combining rows before
    the shuffle would fill a task's memory with all that it reads. They are
    dealt out by id first, into as many parts as the session's setting allows.
    """
    return df.repartition("id").dropDuplicates(["id"])


def earliest_delivery(arrivals: DataFrame) -> DataFrame:
    """One row per feed id: the copy with the earliest ``arrived_at``.

    Rows are dealt out by id first, as in ``once_per_id``: a min over structs
    is planned as a sort, which is then needed once, not on both sides of the
    shuffle.
    """
    value_cols = [c for c in arrivals.columns if c not in ("id", "arrived_at")]
    first = F.min(F.struct("arrived_at", *value_cols)).alias("first")
    return arrivals.repartition("id").groupBy("id").agg(first).select("id", *[f"first.{c}" for c in value_cols], "first.arrived_at")


def to_training_rows(df: DataFrame) -> DataFrame:
    """Valid rows with ids narrowed to int: (id, user_id, item_id, rating, ts)."""
    return df.where(is_valid_rating()).select(
        "id",
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        "rating",
        "ts",
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating rows, each id once, typed for training."""
    return to_training_rows(once_per_id(ratings.where(is_valid_rating())))


def valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """Valid feed rows, each id once at its earliest delivery, typed for training.

    Keeps ``arrived_at`` of that delivery.
    """
    first = earliest_delivery(arrivals.where(is_valid_rating()))
    return first.select(
        "id",
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        "rating",
        "ts",
        "arrived_at",
    )


def merged_ratings(ratings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """All valid ratings of history and feed, each id once, typed for training, with ``arrived_at``.

    An id of the history keeps its row there, without an arrival time; any other
    keeps its earliest delivery. One aggregate over both tables does it.
    """
    rows = ratings.withColumn("arrived_at", F.lit(None).cast("timestamp")).select(*RATING_COLUMNS, "arrived_at")
    both = rows.unionByName(arrivals.select(*RATING_COLUMNS, "arrived_at")).where(is_valid_rating())
    first = F.min(F.struct("arrived_at", "user_id", "item_id", "rating", "ts")).alias("first")  # null sorts first
    merged = both.repartition("id").groupBy("id").agg(first)
    return merged.select("id", *(F.col(f"first.{c}").cast("int").alias(c) for c in ("user_id", "item_id")), "first.rating", "first.ts", "first.arrived_at")


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Rows failing a validity rule, with the first rule they fail as ``reason``."""
    return df.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def rejected_once_per_id(ratings: DataFrame) -> DataFrame:
    """Each rejected id once, with its reason.

    Copies of a row share its validity, so invalid rows are picked out before
    the per-id deduplication and only they are shuffled.
    """
    return once_per_id(with_rejection_reason(ratings))


def to_triples(ratings: DataFrame) -> DataFrame:
    """(user_id int, item_id int, rating) for every valid observation, repeats kept."""
    return to_training_rows(ratings).select("user_id", "item_id", "rating")


def to_pairs(rows: DataFrame) -> DataFrame:
    """Strip the label: (user_id, item_id) per row, repeats kept."""
    return rows.select("user_id", "item_id")


def high_water_mark(ratings: DataFrame) -> DataFrame:
    """One row: ``mark`` = greatest non-NULL ts, ``n_at_mark`` = rows at that ts.

    Rows are first counted per ts (partial aggregation keeps the shuffle to
    one row per distinct ts per partition), then reduced to the maximum.
    """
    per_ts = ratings.where(F.col("ts").isNotNull()).groupBy("ts").agg(F.count(F.lit(1)).alias("n"))
    return per_ts.agg(
        F.max("ts").alias("mark"),
        F.coalesce(F.max_by("n", "ts"), F.lit(0)).cast("bigint").alias("n_at_mark"),
    )


def max_ts(df: DataFrame, alias: str = "mark") -> DataFrame:
    """One row with the greatest non-NULL ts (NULL when there is none)."""
    return df.agg(F.max("ts").alias(alias))


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def incremental_scan(rows: DataFrame, after=None, until=None) -> DataFrame:
    """Rows with ``after < ts <= until``; an omitted bound is open. NULL ts never qualifies.

    Reading (lo, m] and then (m, hi] returns each row of (lo, hi] exactly once.
    """
    out = rows.where(F.col("ts").isNotNull())
    if after is not None:
        out = out.where(F.col("ts") > F.lit(after))
    if until is not None:
        out = out.where(F.col("ts") <= F.lit(until))
    return out


def append(history: DataFrame, delta: DataFrame) -> DataFrame:
    """UNION ALL by column name: a re-rating is one more observation, not an update."""
    return history.unionByName(delta.select(*history.columns))


def not_in_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows whose id the history does not hold.

    History rows are first narrowed to the batch's id range, which Parquet
    row-group statistics turn into skipped reads when ids rise with insertion;
    the anti-join then only shuffles history rows that could match.
    """
    bounds = rows.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return rows
    candidates = history.select("id").where(F.col("id").between(bounds["lo"], bounds["hi"]))
    return rows.join(candidates, "id", "left_anti")
