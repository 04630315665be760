"""Mixing sources to target weights, by words.

Every document gets a random key from a hash. Within each source documents are
put in order of their keys, running sums of their sizes are taken over the whole
cluster, and the source is cut exactly where its budget ends; a source with a
budget above its size is repeated.

Hash keys are spread evenly, so equal ranges of them hold about as many rows
each: ranges are summed on their own, and the sums of earlier ranges added. No
task holds a whole source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemill.llm.components import saved

#: Documents of one source that a range of keys holds on average.
RANGE_DOCUMENTS = 4096

#: How often a source may be repeated.
MOST_EPOCHS = 3

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column | str) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Share the size of all sources among them by weight.

    ``sources`` has a row for each source with its source_size and weight. Adds
    the target: no source gets more than ``most_epochs`` times its size, and what
    is left over is shared by weight among the others, until none is above.
    Null or negative weights count as 0.
    """
    most = most_epochs * F.col("source_size")
    sources = saved(sources.withColumn("weight", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, at_limit = 0.0, None
    while True:
        # What each unit of weight gets, with all sources at their limit that the last share put above it.
        full = (F.col("weight") * share >= most) & F.lit(share > 0)
        open_weight, used, count = sources.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, most)), F.count_if(full)).first()
        if count == at_limit:
            break
        share, at_limit = (total - (used or 0)) / open_weight if open_weight else share, count
    return sources.withColumn("target", F.least(F.col("weight") * share, most.cast("double")))


def mixed(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", seed: int = 0, most_epochs: int = MOST_EPOCHS, range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` has a key, a source and a size, and ``weights`` a weight for each
    source; a null source is one of its own, and one without a weight gets
    nothing. Returns key, source, size, source_size, target and taken. Each
    source is taken in the order of its documents' random keys: whole as often as
    its budget allows, then as far as the rest reaches, so that the document at
    the border gives only its first words. Null and negative sizes count as 0.
    Other columns are left behind. The result depends on the rows and the seed,
    not on their order or partitions.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("size"))
    docs = saved(docs.withColumn("place", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 33)))
    known = weights.select(F.col(source).alias("source"), "weight")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    shared = saved(targets(sizes.join(known, same(sizes, known), "left").select(sizes["*"], "weight"), most_epochs))

    ranged = docs.join(shared, same(docs, shared)).select(docs["*"], "source_size", "target", (F.ceil(F.col("documents") / range_documents) * F.col("place")).alias("scaled"))
    ranged = ranged.withColumn("part", F.shiftright("scaled", 31)).drop("scaled")
    sums = ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "part").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    summed = summed.join(starts, summed["source"].eqNullSafe(starts["of"]) & (summed["part"] == starts["at"]))

    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))
    return summed.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", taken.cast("long").alias("taken"))


def copies(docs: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of a mix: key, epoch (from 0) and text, cut after its last word taken.

    ``docs`` has a unique key and a text, ``mix`` is what ``mixed`` returns for
    it, with words as the size.
    """
    chosen = mix.where("taken > 0").select(F.col(key).alias("key"), "size", "taken").join(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key")
    each = chosen.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))).alias("epoch"))
    left = F.least(F.col("size"), F.col("taken") - F.col("epoch") * F.col("size"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.when(left < F.col("size"), F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")).otherwise(F.col("text"))
    return each.select(F.col("key").alias(key), "epoch", cut.alias("text"))


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources in code point order, null last, weigh 5, 2 and 1 in turn.

    Returns doc_id, size (words), source_size, target (of its source) and taken.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", n_words("text").alias("size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = docs.select("source").distinct().withColumn("weight", F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), place % 3))
    return mixed(docs, sources).select("doc_id", "size", "source_size", "target", "taken")
