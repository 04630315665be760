"""Read-side operators over a model store: metadata rows and factor tables.

A store holds ``models (id, rank, created)`` and two factor tables
``(model_id, id, features)``. Writers may have retried (repeated rows),
reused a version id (two metadata rows, vectors of two lengths) or stopped
midway (factors without metadata, or one side missing). These operators
resolve what a reader may trust. All of them aggregate factor rows per
(model_id, length) before touching the small metadata table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER = "user"
ITEM = "item"


def sided(user_factors: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Both factor tables as one: (side, model_id, id, features)."""
    cols = ["model_id", "id", "features"]
    return user_factors.select(F.lit(USER).alias("side"), *cols).unionByName(
        product_factors.select(F.lit(ITEM).alias("side"), *cols)
    )


def factor_lengths(factors: DataFrame) -> DataFrame:
    """Per (model_id, length): whether user and item rows exist, and distinct ids per side."""
    with_len = factors.withColumn("length", F.size("features"))
    return with_len.groupBy("model_id", "length").agg(
        F.countDistinct(F.when(F.col("side") == USER, F.col("id"))).alias("n_users"),
        F.countDistinct(F.when(F.col("side") == ITEM, F.col("id"))).alias("n_items"),
    )


def complete_versions(models: DataFrame, factors: DataFrame) -> DataFrame:
    """Metadata rows with at least one user and one item vector of their rank under their id.

    Columns: id, rank, created, n_users, n_items (distinct ids with vectors of that length).
    """
    lengths = factor_lengths(factors)
    joined = models.join(
        lengths, (models["id"] == lengths["model_id"]) & (models["rank"] == lengths["length"]), "inner"
    )
    return joined.where((F.col("n_users") > 0) & (F.col("n_items") > 0)).select(
        models["id"], models["rank"], models["created"], "n_users", "n_items"
    )


def latest_per_id(models: DataFrame) -> DataFrame:
    """One metadata row per id: the latest created."""
    latest = F.max(F.struct("created", "rank")).alias("m")
    return models.groupBy("id").agg(latest).select("id", "m.rank", "m.created")


def current_version(models: DataFrame, factors: DataFrame) -> DataFrame:
    """The newest complete metadata row (greatest id, then latest created); no row if none."""
    version = F.lit(default_version(models, factors)).cast("int")
    newest = complete_versions(models.where(F.col("id") == version), factors.where(F.col("model_id") == version))
    return newest.orderBy(F.col("created").desc()).limit(1)


def default_version(models: DataFrame, factors: DataFrame):
    """The greatest id with a complete metadata row, or None.

    Goes through the metadata rows, one or a few per published version, from the
    newest on and stops at the first with a vector of its rank on both sides, so
    older versions' factors are never read.
    """
    named = models.where(F.col("id").isNotNull() & F.col("rank").isNotNull())
    for row in named.select("id", "rank").distinct().orderBy(F.col("id").desc()).collect():
        vectors = factors.where((F.col("model_id") == row["id"]) & (F.size("features") == row["rank"]))
        if not any(vectors.where(F.col("side") == which).isEmpty() for which in (USER, ITEM)):
            return row["id"]
    return None


def resolve_factors(models: DataFrame, factors: DataFrame, version: int | None = None) -> DataFrame:
    """Clean factor rows of one version: (model_id, side, id, features).

    The version's rank is that of its latest metadata row. Rows of another
    length belong to an older write and are left out; identical repeats count
    once; an id still holding two different vectors is dropped.
    """
    if version is None:
        version = default_version(models, factors)
        if version is None:
            raise LookupError("the model store holds no complete version")
    meta = latest_per_id(models.where(F.col("id") == F.lit(version)))
    return _clean(factors.where(F.col("model_id") == F.lit(version)), meta.select(F.col("id").alias("model_id"), "rank"))


def complete_version_ranks(models: DataFrame, factors: DataFrame) -> list[tuple[int, int]]:
    """(id, rank) of every complete version, the latest complete row per id.

    One row per published version: a short list, collected once so that the
    factor scans can be filtered by version id instead of recomputing it.
    """
    rows = latest_per_id(complete_versions(models, factors).select("id", "rank", "created")).collect()
    return sorted((r["id"], r["rank"]) for r in rows)


def published_ranks(models: DataFrame, factors: DataFrame) -> list[tuple[int, int]]:
    """(id, rank) of every id with a complete metadata row; the rank is that of its latest row, as in ``resolve_factors``."""
    complete = complete_versions(models, factors).select("id")
    return sorted((r["id"], r["rank"]) for r in latest_per_id(models).join(complete, "id", "left_semi").collect())


def latest_ranks(models: DataFrame) -> list[tuple[int, int]]:
    """(id, rank) of every id in the metadata, the rank that of its latest row: a short list, one for each version."""
    return sorted((r["id"], r["rank"]) for r in latest_per_id(models).where("id IS NOT NULL AND rank IS NOT NULL").collect())


def versions_frame(spark, versions: list[tuple[int, int]]) -> DataFrame:
    """A small (model_id, rank) table of the given versions."""
    return spark.createDataFrame(versions, "model_id int, rank int")


def resolve_all(factors: DataFrame, versions: list[tuple[int, int]]) -> DataFrame:
    """Clean factor rows, as in ``resolve_factors``, of all given versions (id, rank) at once.

    Columns: model_id, rank, side, id, features.
    """
    frame = versions_frame(factors.sparkSession, versions)
    return _clean(factors.where(F.col("model_id").isin([v for v, _ in versions])), frame, keep_rank=True)


def _clean(factors: DataFrame, ranks: DataFrame, keep_rank: bool = False) -> DataFrame:
    matching = factors.join(ranks, "model_id").where(F.size("features") == F.col("rank"))
    per_id = matching.groupBy("model_id", "side", "id").agg(
        F.min("features").alias("lo"), F.max("features").alias("hi"), F.first("rank").alias("rank")
    )
    clean = per_id.where(F.col("lo") == F.col("hi")).withColumnRenamed("lo", "features")
    cols = ["model_id"] + (["rank"] if keep_rank else []) + ["side", "id", "features"]
    return clean.select(*cols)


def side(resolved: DataFrame, which: str) -> DataFrame:
    """The (id, features) vectors of one side of resolved factors (keeps model_id if present)."""
    keep = [c for c in ("model_id", "id", "features") if c in resolved.columns]
    return resolved.where(F.col("side") == which).select(*keep)


def next_version(models: DataFrame) -> DataFrame:
    """One row: next_version = greatest id + 1 (1 when empty), n_versions, n_reused."""
    per_id = models.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        (F.coalesce(F.max("id"), F.lit(0)) + 1).cast("int").alias("next_version"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count(F.when(F.col("n") > 1, True)).alias("n_reused"),
    )


def audit(models: DataFrame, factors: DataFrame) -> DataFrame:
    """Per metadata row: factor counts, repeats, stray lengths, id reuse and completeness."""
    copies = factors.groupBy("side", "model_id", "id", "features").agg(F.count(F.lit(1)).alias("copies"))
    per_len = copies.withColumn("length", F.size("features")).groupBy("model_id", "length").agg(
        F.countDistinct(F.when(F.col("side") == USER, F.col("id"))).alias("n_users"),
        F.countDistinct(F.when(F.col("side") == ITEM, F.col("id"))).alias("n_items"),
        F.sum(F.col("copies") - 1).alias("n_repeated"),
        F.sum("copies").alias("n_rows"),
    )
    reuse = models.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("reused"))
    m = models.join(reuse, "id")
    joined = m.join(per_len, m["id"] == per_len["model_id"], "left")
    same = F.col("length") == F.col("rank")
    out = joined.groupBy(m["id"], m["rank"], m["created"], m["reused"]).agg(
        F.coalesce(F.sum(F.when(same, F.col("n_users"))), F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce(F.sum(F.when(same, F.col("n_items"))), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(F.sum(F.when(same, F.col("n_repeated"))), F.lit(0)).cast("bigint").alias("n_repeated"),
        F.coalesce(F.sum(F.when(~same, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_other_length"),
    )
    return out.select(
        "id",
        "rank",
        "created",
        "n_users",
        "n_items",
        "n_repeated",
        "n_other_length",
        "reused",
        ((F.col("n_users") > 0) & (F.col("n_items") > 0)).alias("complete"),
    )


def coverage(versions: list[int], resolved: DataFrame, history: DataFrame) -> DataFrame:
    """Per version: distinct users and items of ``history``, how many it covers, rows it can score.

    ``resolved`` holds (side, model_id, id, ...) rows of the vectors that count
    for each version, such as those of the version's rank.
    History is first reduced to one row per (user, item) pair with its row count,
    so the per-version joins run over pairs rather than over every rating.
    """
    pairs = history.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    users = pairs.select("user_id").distinct()
    items = pairs.select("item_id").distinct()
    totals = pairs.agg(
        F.countDistinct("user_id").alias("u"), F.countDistinct("item_id").alias("i")
    ).first()
    vu = side(resolved, USER).select("model_id", F.col("id").alias("user_id")).distinct()
    vi = side(resolved, ITEM).select("model_id", F.col("id").alias("item_id")).distinct()
    cu = vu.join(users, "user_id", "left_semi").groupBy("model_id").agg(F.count(F.lit(1)).alias("covered_users"))
    ci = vi.join(items, "item_id", "left_semi").groupBy("model_id").agg(F.count(F.lit(1)).alias("covered_items"))
    rows = (
        pairs.join(vu, "user_id")
        .join(vi, ["model_id", "item_id"])
        .groupBy("model_id")
        .agg(F.sum("n").alias("covered_rows"))
    )
    ids = history.sparkSession.createDataFrame([(v,) for v in versions], "model_id int")
    return (
        ids.join(cu, "model_id", "left")
        .join(ci, "model_id", "left")
        .join(rows, "model_id", "left")
        .select(
            "model_id",
            F.lit(totals["u"]).cast("bigint").alias("history_users"),
            F.lit(totals["i"]).cast("bigint").alias("history_items"),
            F.coalesce("covered_users", F.lit(0)).cast("bigint").alias("covered_users"),
            F.coalesce("covered_items", F.lit(0)).cast("bigint").alias("covered_items"),
            F.coalesce("covered_rows", F.lit(0)).cast("bigint").alias("covered_rows"),
        )
    )
