"""Operators on the arrival feed: redeliveries, late rows, re-ratings and the merge by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.time import epoch_day, epoch_seconds
from tastemill.operators.ratings import earliest_delivery

HISTORY = "history"
FEED = "feed"


def late_rows(arrivals: DataFrame, mark) -> DataFrame:
    """Feed rows (each id once, earliest delivery) a strict ``ts > mark`` cursor never reads.

    Those are rows with NULL ts or ts <= mark. ``lateness_s`` is the whole
    seconds from ts to arrival (NULL when ts is NULL).
    """
    first = earliest_delivery(arrivals)
    late = F.col("ts").isNull()
    if mark is not None:
        late = late | (F.col("ts") <= F.lit(mark))
    return first.where(late).withColumn("lateness_s", epoch_seconds("arrived_at") - F.col("ts"))


def redelivered(arrivals: DataFrame) -> DataFrame:
    """Ids delivered more than once: count, first and last arrival, and whether copies differ.

    Copies are compared on user_id, item_id, rating and ts with NULL equal to
    NULL and NaN equal to NaN, which is how Spark groups values.
    """
    values = F.struct("user_id", "item_id", "rating", "ts")
    per_id = arrivals.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.countDistinct(values).alias("_versions"),
    )
    return per_id.where(F.col("n_deliveries") > 1).select(
        "id", "n_deliveries", "first_arrived_at", "last_arrived_at", (F.col("_versions") > 1).alias("conflicting")
    )


def rerated_pairs(rows: DataFrame) -> DataFrame:
    """Pairs rated under at least two ids, with the first and latest id and rating.

    ``rows`` hold one row per id. Ids rise with insertion, so the lowest id is
    the first rating. min_by / max_by are partial aggregates: a pair that is
    rated very often is combined map-side before the shuffle.
    """
    per_pair = rows.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min_by("rating", "id").alias("first_rating"),
        F.max_by("rating", "id").alias("last_rating"),
    )
    return per_pair.where(F.col("n_ratings") > 1)


def mark_progression(seen: DataFrame, arrivals: DataFrame, mark) -> DataFrame:
    """Per UTC day of arrival: rows, ids new to the service, late new ids and the mark after.

    ``seen`` holds the ids stored before these arrivals (column ``id``) and
    ``mark`` the timestamp mark before them. An id is new on the first day it
    is delivered unless ``seen`` holds it; it is late when its ts is at or
    below the mark as it stood before that day. The running mark is a window
    over one row per day, not over the rows.
    """
    days = arrivals.withColumn("day", epoch_day("arrived_at"))
    per_day = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"), F.max("ts").alias("day_max"))
    first = F.min(F.struct("day", "arrived_at", "ts")).alias("f")
    per_id = days.groupBy("id").agg(first).select("id", "f.day", "f.ts")
    new_ids = per_id.join(seen.select("id"), "id", "left_anti")

    ordered = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(mark).cast("bigint")
    marks = per_day.withColumn("mark_before", F.greatest(start, F.max("day_max").over(ordered))).withColumn(
        "mark_after", F.greatest(F.col("mark_before"), F.col("day_max"))
    )
    per_new = new_ids.join(marks.select("day", "mark_before"), "day").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_new"),
        F.count(F.when(F.col("ts").isNotNull() & (F.col("ts") <= F.col("mark_before")), True)).alias("n_late"),
    )
    return marks.join(per_new, "day", "left").select(
        F.col("day").alias("batch_day"),
        F.col("n_rows").cast("bigint"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        F.col("mark_after").cast("bigint"),
    )
