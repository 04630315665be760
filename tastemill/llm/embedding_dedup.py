"""Near-duplicate embeddings by cross-polytope hashing.

A vector is flipped by random signs and rotated by a fast Hadamard transform,
three times over; its hash is the largest coordinate with its sign. Two such
hashes name a bucket. Vectors also go to the buckets of their second-best
coordinates, so that a close pair that a border divides still meets. Each table
repeats this with other signs.

Vectors that meet in a bucket are compared by cosine in double precision. A pair
counts in the lowest bucket that both share and nowhere else, so links can be
counted where they are found, without a list of pairs. Buckets with very many
vectors are dealt out as blocks to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.components import components, saved

COSINE = 0.98

#: Hash tables, hashes that name a bucket, and vectors of one bucket that a task compares with each other.
TABLES, HASHES, BLOCK_VECTORS = 4, 2, 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the length is a power of two."""
    count, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(count, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        step *= 2
    return x / np.sqrt(size)


def buckets(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES) -> np.ndarray:
    """The buckets of each unit vector: in each table the best one, then those with one second-best coordinate."""
    count, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((count, size))
    padded[:, :width] = vectors
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (tables, hashes, 3, size))
    found = []
    for table in range(tables):
        best, second = [], []
        for rotation in signs[table]:
            turned = padded
            for flips in rotation:
                turned = hadamard(turned * flips)
            largest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            codes = 2 * largest + (np.take_along_axis(turned, largest, 1) < 0)
            best.append(codes[:, 0])
            second.append(codes[:, 1])
        for other in range(-1, hashes):
            name = np.full(count, table, np.int64)
            for place in range(hashes):
                name = name * (2 * size) + (second if place == other else best)[place]
            found.append(name)
    return np.stack(found, axis=1)


def _hashed(vectors: DataFrame) -> DataFrame:
    """Usable vectors as unit vectors (doubles, as bytes) with their buckets."""

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame["embedding"].map(len)):
                values = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                values /= np.abs(values).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                units = values / np.linalg.norm(values, axis=1, keepdims=True)
                yield pd.DataFrame({"label": part["label"], "vec_id": part["vec_id"], "copies": part["copies"], "unit": [x.tobytes() for x in units], "buckets": list(buckets(units))})

    return vectors.mapInPandas(compute, f"label {vectors.schema['label'].dataType.simpleString()}, vec_id long, copies long, unit binary, buckets array<long>")


#: What a task compares: the vectors of one bucket, or of two blocks of it.
MEETING = ["label", "length", "bucket", "first_block", "second_block"]


def _compare(frame: pd.DataFrame, meeting: np.ndarray, cosine: float) -> pd.DataFrame:
    """Links within each meeting of a frame, whose rows are in their order: for each vector their number and one that leads on."""
    units, copies, ids = frame["unit"].tolist(), frame["copies"].to_numpy(), frame["vec_id"].to_numpy()
    names, bucket, block = np.stack(frame["buckets"].to_numpy()), frame["bucket"].to_numpy(), frame["block"].to_numpy()
    across = (frame["first_block"] != frame["second_block"]).to_numpy()
    names = names.reshape(len(frame), TABLES, -1)  # buckets of different tables are never the same
    count, pairs = np.zeros(len(ids), np.int64), []
    starts = np.flatnonzero(np.diff(meeting, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
        part = np.frombuffer(b"".join(units[start:end])).reshape(end - start, -1)
        close = np.triu(part @ part.T >= cosine, 1)
        if across[start]:
            close &= block[start:end, None] != block[None, start:end]
        pairs.append(np.stack(np.nonzero(close)) + start)
    a, b = np.concatenate(pairs, axis=1)
    for low in range(0, len(a), 100_000):
        x, y = a[low : low + 100_000], b[low : low + 100_000]
        shared = (names[x][:, :, :, None] == names[y][:, :, None, :]).any(axis=3)
        here = np.where(shared, names[x], np.iinfo(np.int64).max).min(axis=(1, 2)) == bucket[x]
        np.add.at(count, x[here], copies[y[here]])
        np.add.at(count, y[here], copies[x[here]])
    order = np.argsort(ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    group = rank.copy()
    while len(a):  # the smallest vector of each connected group, by its rank
        least = np.minimum(group[a], group[b])
        following = group.copy()
        np.minimum.at(following, a, least)
        np.minimum.at(following, b, least)
        following = following[order[following]]
        if (following == group).all():
            break
        group = following
    linked = np.unique(np.concatenate([a, b]))
    return pd.DataFrame({"vec_id": ids[linked], "links": count[linked], "leader": ids[order[group[linked]]]})


def _compare_all(frames: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Compare the meetings of a sorted partition, many small ones at a time; the last one of a frame may go on in the next."""
    rest = None
    for frame in frames:
        frame = pd.concat([rest, frame], ignore_index=True)
        if len(frame):
            meeting = frame.groupby(MEETING, sort=False, dropna=False).ngroup().to_numpy()
            last = int(np.searchsorted(meeting, meeting[-1]))
            if last:
                yield _compare(frame.iloc[:last], meeting[:last], cosine)
            rest = frame.iloc[last:]
    if rest is not None:
        yield _compare(rest, np.zeros(len(rest), int), cosine)


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Direct links and connected group of every vector; only vectors of one label are compared.

    ``vectors`` has a unique vec_id, an embedding and a label; other columns are
    ignored. Returns vec_id, n_links, component_id (the smallest vec_id that
    links reach) and kept (whether that is the vector itself). Null labels, null
    or zero vectors and those with null or non-finite components have no links.
    Vectors of different lengths are never linked.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    same = ["label", "embedding"]
    distinct = usable.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    hashed = saved(_hashed(distinct).withColumn("length", F.length("unit")))

    places = hashed.withColumn("bucket", F.explode(F.array_distinct("buckets")))
    sizes = places.groupBy("label", "length", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_VECTORS)
    met = places.join(sizes, ["label", "length", "bucket"]).withColumn("blocks", blocks)
    met = met.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"first_block": F.least("block", "other"), "second_block": F.greatest("block", "other")}).drop("size", "blocks", "other")
    met = met.repartition(*MEETING).sortWithinPartitions(*MEETING)
    found = saved(met.mapInPandas(lambda frames: _compare_all(frames, cosine), "vec_id long, links long, leader long"))

    groups = components(found.select(F.col("vec_id").alias("a"), F.col("leader").alias("b"))).toDF("vec_id", "component")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    first = hashed.select("vec_id", "copies").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    totals = first.select(F.col("vec_id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    members = usable.join(distinct.select(*same, F.col("vec_id").alias("first")), same).select("vec_id", "first").join(totals, "first").drop("first")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.98."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
