"""Which factor rows of a model store can be trusted, and why the others can't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.store import ITEM, USER, latest_per_id

KEPT = "kept"

VECTOR_KEY = ["side", "model_id", "id", "n_elements"]


def judge_vectors(models: DataFrame, factors: DataFrame) -> DataFrame:
    """One row for each side, version, id and vector length, with its status and vector.

    ``status`` is the first that applies: 'no_version' (no metadata row),
    'other_write' (not the length of the version's latest metadata row),
    'conflict' (different vectors), 'incomplete' (nothing usable is left on one
    side of the version), 'kept'. ``features`` is NULL where vectors differ.
    """
    grouped = factors.withColumn("n_elements", F.size("features")).groupBy(*VECTOR_KEY).agg(
        F.count("*").alias("n_rows"), F.min("features").alias("least"), F.max("features").alias("greatest")
    )
    ranks = latest_per_id(models).select(F.col("id").alias("model_id"), "rank")
    usable = F.when(F.col("rank").isNull(), "no_version").when(F.col("n_elements") != F.col("rank"), "other_write").when(F.col("least") != F.col("greatest"), "conflict")
    first = grouped.join(ranks, "model_id", "left").withColumn("status", usable)
    left = first.where("status IS NULL").groupBy("model_id").agg(F.count_if(F.col("side") == USER).alias("users"), F.count_if(F.col("side") == ITEM).alias("items"))
    whole = left.where("users > 0 AND items > 0").select("model_id", F.lit(True).alias("whole"))
    status = F.coalesce("status", F.when(F.col("whole"), KEPT).otherwise("incomplete"))
    same = F.when(F.col("least") == F.col("greatest"), F.col("least"))
    return first.join(whole, "model_id", "left").select(*VECTOR_KEY, "n_rows", status.alias("status"), same.alias("features"))


def repaired_tables(models: DataFrame, factors: DataFrame, judged: DataFrame) -> dict[str, DataFrame]:
    """The repaired store and what is set aside, by table name; ``judged`` is the result of ``judge_vectors``.

    Each kept vector is there once, and so is the latest metadata row of each
    version that has any. All other rows are set aside with their status.
    """
    kept = judged.where(F.col("status") == KEPT)
    side = lambda which: kept.where(F.col("side") == which).select("model_id", "id", "features")
    versions = kept.select(F.col("model_id").alias("id")).distinct()
    latest = latest_per_id(models).join(versions, "id", "left_semi").select("id", "rank", "created")
    rejected = judged.where(F.col("status") != KEPT).select(*VECTOR_KEY, "status")
    vectors = factors.withColumn("n_elements", F.size("features")).join(rejected, VECTOR_KEY).select("side", "model_id", "id", "features", "status")
    known = models.join(versions.withColumn("known", F.lit(True)), "id", "left")
    others = known.join(latest, ["id", "rank", "created"], "left_anti").select("id", "rank", "created", F.when(F.col("known"), "older_write").otherwise("no_vectors").alias("status"))
    return {"user_factors": side(USER), "product_factors": side(ITEM), "set_aside_factors": vectors, "set_aside_models": others, "models": latest}
