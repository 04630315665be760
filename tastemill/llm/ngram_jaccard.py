"""Exact join of documents whose sets of word n-grams have a high Jaccard similarity.

Jaccard distance is a metric, so pivots can divide documents into Voronoi
regions: two documents within distance r of each other can only be in different
regions if the second one is nearly as close to the first one's pivot as to its
own. Documents inside that window (2 r, by the triangle inequality) are copied
to the other region too, and regions are joined on their own, again and again
until they are small. Small regions are compared exactly.

Unrelated documents are all at distance 1 from each other, where no pivot can
tell them apart. An exact cut therefore comes first: the range of n-gram hashes
is divided into more parts than two similar sets can have differences, so that
similar sets must agree on a whole part. Documents that agree on none with
anyone are done; the others fall into the regions that the pivots start from.
Regions that pivots can't divide are mostly held together by common passages;
there, documents are grouped anew by their rarest n-grams.

Equal sets count as one throughout, so copies cost nothing, and links serve to
find connected groups, not lists of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemill.llm.components import components, saved
from tastemill.llm.shingles import mix, shingle_set, word_hashes
from tastemill.llm.workers import free_memory, frees_memory

WIDTH, SIMILARITY = 3, 0.9

#: Signatures that one task sorts, on average.
RANGE_SIGNATURES = 1_000_000

#: Documents that one task compares with each other, and pivots that divide a larger region.
REGION_DOCUMENTS, PIVOTS = 3000, 8

#: Documents that a task holds at a time while it divides regions, as each comes with all pivots.
DIVIDED_ROWS = 500


def _shingles(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    for words in word_hashes((text or "").encode("utf-8", "surrogatepass").lower() for text in texts):
        yield shingle_set(words, width)


class Cut:
    """Signatures of sets such that any two with the wanted similarity share one, unless they are equal.

    A pair is compared at the level of its larger set, which is at home there;
    the smaller one may be a visitor. At a level where two similar sets can
    differ in at most d elements, the hash range has d + s parts, so at least s
    parts agree. These could all be empty, so sets with s empty parts share a
    signature of their own; s is chosen so that this hardly ever happens to sets
    at home. Where sets are too small for that, the elements with the smallest
    hashes serve instead: similar sets share one of these too.

    The lowest bit of a signature tells whether the set is at home. Visitors
    alone need no comparison.
    """

    #: How much larger the sets of the next level are.
    STEP = 1.25

    def __init__(self, similarity: float):
        self.similarity = similarity

    def signatures(self, sizes_first: int, shingles: np.ndarray, at_home: bool) -> np.ndarray:
        """The signatures at the level that starts with sets of ``sizes_first`` elements."""
        differences = math.floor(2 * (self.next_level(sizes_first) - 1) * (1 - self.similarity) / (1 + self.similarity) + 1e-9)
        if differences == 0:
            return shingles[:0]
        spare = self.spare_parts(differences, sizes_first)
        level = np.uint64(sizes_first) << np.uint64(32)
        if spare == 0:
            least = math.ceil(self.similarity * len(shingles) - 1e-9)
            found = mix(shingles[: len(shingles) - least + 1] ^ mix(np.array([level], np.uint64)))
        else:
            parts = differences + spare
            place = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            found = mix(np.add.reduceat(mix(shingles), starts) ^ mix(place[starts] + level))
            if parts - len(starts) >= spare:
                found = np.append(found, mix(np.array([level], np.uint64)))
        return found & ~np.uint64(1) | np.uint64(at_home)

    @staticmethod
    @lru_cache(maxsize=None)
    def spare_parts(differences: int, least_size: int) -> int:
        """Five standard deviations more parts than stay empty on average; 0 for sets too small for that."""
        for spare in range(1, differences + 12):
            load = least_size / (differences + spare)
            empty = (differences + spare) * math.exp(-load)
            if spare >= 1 + empty + 5 * math.sqrt(empty * max(0.0, 1 - (1 + load) * math.exp(-load))):
                return spare
        return 0

    def next_level(self, first: int) -> int:
        return max(first + 1, int(first * self.STEP))

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        size, first = len(shingles), 1
        while (following := self.next_level(first)) <= size:
            first = following
        found = [self.signatures(first, shingles, True)]
        while size >= self.similarity * following - 1e-9:  # a similar set can be large enough for this level
            found.append(self.signatures(following, shingles, False))
            following = self.next_level(following)
        return np.concatenate(found)


Batches = Iterator[pa.RecordBatch]


def _sketcher(width: int, similarity: float) -> Callable[[Batches], Batches]:
    """For each document (doc_id, text) the size and a digest of its set, and its signatures where a task meets the set first."""

    @frees_memory
    def sketch(batches: Batches) -> Batches:
        cut, seen = Cut(similarity), set()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in _shingles(batch.column(1).to_pylist(), width):
                digest = int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])
                sizes.append(len(shingles))
                digests.append(digest)
                signatures.append(cut(shingles).view(np.int64) if len(shingles) and digest not in seen else np.array([], np.int64))
                seen.add(digest)
            ends = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.array([], np.int64), *signatures])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), lists], names=["doc_id", "size", "digest", "signatures"])

    return sketch


def _to_first_at_home(signatures: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link sets to one with the same signature that is at home, if there is one.

    Returns both ends of the links, and the places of the sets that were not
    linked to another, in the order of their signatures.
    """
    order = np.argsort(signatures ^ np.uint64(1), kind="stable")  # those at home come first
    ordered = signatures[order]
    starts = np.concatenate([[True], ordered[1:] >> np.uint64(1) != ordered[:-1] >> np.uint64(1)])[: len(ordered)]
    first = np.flatnonzero(starts)[np.cumsum(starts) - 1]
    linked = ~starts & (ordered[first] & np.uint64(1) == 1)
    return digests[order[first[linked]]], digests[order[linked]], order[~linked]


def _sharing(docs: DataFrame, sketch: Callable[[Batches], Batches], total: int) -> DataFrame:
    """Links (a, b) between the digests of sets that share one of ``total`` signatures at whose level one of them is at home.

    Each batch links its own sets first and passes on one for each signature, so
    a signature that very many sets share is no burden on the task where it ends
    up. Signatures travel packed, sorted and in ranges.
    """
    ranges = np.uint64(1 + total // RANGE_SIGNATURES)
    packed = ["signatures", "digests", "a", "b"]

    @frees_memory
    def deal(batches: Batches) -> Batches:
        for batch in sketch(batches):
            lists = batch.column("signatures")
            signatures = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            digests = np.repeat(batch.column("digest").to_numpy(zero_copy_only=False), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            a, b, rest = _to_first_at_home(signatures, digests)
            signatures, digests = signatures[rest], digests[rest]
            place = (signatures >> np.uint64(32)) * ranges >> np.uint64(32)
            ends = np.searchsorted(place, np.arange(int(ranges) + 1, dtype=np.uint64))
            share = np.linspace(0, len(a), int(ranges) + 1).astype(int)  # links are done; they only come along
            rows = [[x[low:high].tobytes() for low, high in zip(cuts, cuts[1:])] for x, cuts in ((signatures, ends), (digests, ends), (a, share), (b, share))]
            yield pa.RecordBatch.from_arrays([pa.array(range(int(ranges)), pa.int32()), *(pa.array(x, pa.binary()) for x in rows)], names=["range", *packed])

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        signatures, digests, a, b = (np.frombuffer(b"".join(frame[name]), np.uint64 if name == "signatures" else np.int64) for name in packed)
        more_a, more_b, _ = _to_first_at_home(signatures, digests)
        return pd.DataFrame({"a": np.concatenate([a, more_a]), "b": np.concatenate([b, more_b])})

    dealt = docs.mapInArrow(deal, "range int, signatures binary, digests binary, a binary, b binary")
    return dealt.groupBy("range").applyInPandas(meet, "a long, b long").where("a <> b")


def _distances(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Jaccard distances between two lists of sets, from a product over the elements that occur in both."""
    sizes_a, sizes_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    common = np.intersect1d(np.concatenate(a), np.concatenate(b))
    shared = np.zeros((len(a), len(b)), np.float32)
    where = lambda sets: (np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.searchsorted(common, np.concatenate(sets)), np.concatenate(sets))
    (rows_a, at_a, all_a), (rows_b, at_b, all_b) = where(a), where(b)
    known_a = at_a < len(common)
    known_a[known_a] = common[at_a[known_a]] == all_a[known_a]
    known_b = at_b < len(common)
    known_b[known_b] = common[at_b[known_b]] == all_b[known_b]
    for low in range(0, len(common), 4096):
        parts = []
        for rows, at, known, count in ((rows_a, at_a, known_a, len(a)), (rows_b, at_b, known_b, len(b))):
            here = known & (at >= low) & (at < low + 4096)
            part = np.zeros((count, min(4096, len(common) - low)), np.float32)
            part[rows[here], at[here] - low] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return 1 - shared / (sizes_a[:, None] + sizes_b[None, :] - shared)


def _linking(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of positions whose sets are similar, compared exactly by whole numbers: those that connect something new.

    So a dense group gives no more links than sets. Its similar pairs, which can
    be millions, are looked at set by set and never held together.
    """
    count = len(sets)
    sizes = np.array([len(x) for x in sets])
    values, index, occurrences = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, repeated = np.repeat(np.arange(count), sizes), occurrences[index] > 1
    places = np.cumsum(occurrences > 1) - 1
    rows, columns, width = rows[repeated], places[index[repeated]], int((occurrences > 1).sum())
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((count, count), np.float32)
    for low in range(0, width, 1024):
        a, b = np.searchsorted(columns, [low, low + 1024])
        part = np.zeros((count, min(1024, width - low)), np.float32)
        part[rows[a:b], columns[a:b] - low] = 1
        shared += part @ part.T
    percent = round(similarity * 1_000_000)
    group, kept = np.arange(count), []
    for x in range(count - 1):
        common = np.rint(shared[x, x + 1 :]).astype(np.int64)
        similar = x + 1 + np.flatnonzero(1_000_000 * common >= percent * (sizes[x] + sizes[x + 1 :] - common))
        similar = similar[group[similar] != group[x]]
        if len(similar):
            joined, first = np.unique(group[similar], return_index=True)
            kept += [(x, y) for y in similar[first].tolist()]
            group[np.isin(group, joined)] = group[x]
    return kept


def _join_small(regions: DataFrame, similarity: float) -> DataFrame:
    """Links within regions that fit into one task."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in frame["shingles"]]
        links = _linking(sets, similarity)
        if len(sets) > DIVIDED_ROWS:
            free_memory()
        return pd.DataFrame([(frame["doc_id"].iat[x], frame["doc_id"].iat[y]) for x, y in links], columns=["a", "b"])

    return regions.groupBy("region").applyInPandas(compare, "a long, b long")


def _divide(regions: DataFrame, similarity: float) -> DataFrame:
    """The parts of each region (parent, region, doc_id) by its pivots; a document is also in those within its window."""
    first = Window.partitionBy("region").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = regions.select("region", "doc_id").withColumn("n", F.row_number().over(first)).where(F.col("n") <= PIVOTS).drop("n")
    pivots = regions.join(chosen, ["region", "doc_id"]).groupBy("region").agg(F.sort_array(F.collect_list(F.struct("doc_id", "shingles"))).alias("pivots"))
    window = 2 * (1 - similarity) + 1e-6

    @frees_memory
    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for region, part in frame.groupby("region"):
                sets = [np.frombuffer(x, np.uint64) for x in part["shingles"]]
                distances = _distances(sets, [np.frombuffer(x["shingles"], np.uint64) for x in part["pivots"].iat[0]])
                rows, near = np.nonzero(distances <= distances.min(axis=1, keepdims=True) + window)
                child = mix(np.uint64(region % 2**64) + near.astype(np.uint64) + np.uint64(1)).view(np.int64)
                yield pd.DataFrame({"parent": region, "region": child, "doc_id": part["doc_id"].to_numpy()[rows]})

    return regions.join(pivots, "region").mapInPandas(assign, "parent long, region long, doc_id long")


def _by_rare_shingles(regions: DataFrame, similarity: float) -> DataFrame:
    """New regions (region, doc_id, shingles) of documents that share one of their rarest n-grams.

    With its n-grams in order of their frequency in all of these regions, a document
    shares one of the first ones with every similar document; only the last ones,
    fewer than similarity asks for, can be common passages. N-grams of a single
    document come first and link nothing, so most documents end here.
    """

    @frees_memory
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column(1).to_pylist()
            ends = np.cumsum([0, *(len(x) // 8 for x in sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(sets), np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "all"])

    every = regions.select("doc_id", "shingles").mapInArrow(listed, "doc_id long, all array<long>").select("doc_id", F.explode("all").alias("shingle"))
    shared = every.join(every.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")
    inside = regions.select("region", "doc_id", (F.length("shingles") / 8).cast("int").alias("size"))
    ordered = shared.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("shared")).join(inside, "doc_id")
    first = (F.size("shared") - F.ceil(F.col("size") * similarity - 1e-9) + 1).cast("int")
    rare = saved(ordered.where(first > 0).select("region", "doc_id", F.explode(F.slice("shared", F.lit(1), first).shingle).alias("shingle")))
    least = rare.groupBy("region", "shingle").agg(F.min("doc_id").alias("a"))
    found = components(rare.join(least, ["region", "shingle"]).select("a", F.col("doc_id").alias("b")))
    members = found.union(found.select("component", "component").distinct()).toDF("doc_id", "region")
    return members.join(regions.select("doc_id", "shingles").dropDuplicates(["doc_id"]), "doc_id").select("region", "doc_id", "shingles")


def _tiles(regions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cover a region that nothing divides by blocks, so that any two of its documents meet in one."""
    tiles = F.when(F.col("size") <= REGION_DOCUMENTS, 1).otherwise(F.ceil(F.col("size") * 2 / REGION_DOCUMENTS))
    counted = regions.join(sizes, "region").withColumn("tiles", tiles)
    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda x: F.xxhash64("region", F.least(x, "tile"), F.greatest(x, "tile")))
    return counted.withColumn("tile", tile).select(F.explode(others).alias("region"), "doc_id", "shingles")


def _links(regions: DataFrame, similarity: float) -> DataFrame:
    """All links within regions (region, doc_id, shingles), up to those that other links imply."""
    regions = saved(regions)
    links = None
    while True:
        sizes = saved(regions.groupBy("region").agg(F.count("*").alias("size")))
        small = sizes.where(F.col("size") <= REGION_DOCUMENTS)
        found = _join_small(regions.join(small.where("size > 1"), "region", "left_semi"), similarity)
        links = found if links is None else links.union(found)
        large = sizes.where(F.col("size") > REGION_DOCUMENTS)  # at most one for so many documents, so small enough to broadcast
        if large.isEmpty():
            return links
        divided = saved(_divide(regions.join(F.broadcast(large), "region", "left_semi"), similarity), DIVIDED_ROWS)
        # Where a part keeps nearly all of its region, or most documents are copied, they are too close together or too far apart for pivots.
        parts = divided.groupBy("parent", "region").agg(F.count("*").alias("part")).groupBy("parent").agg(F.max("part").alias("part"), F.sum("part").alias("copies"))
        stuck = saved(parts.join(large.withColumnRenamed("region", "parent"), "parent").where((F.col("part") > 0.7 * F.col("size")) | (F.col("copies") > 2 * F.col("size"))).select(F.col("parent").alias("region")))
        if not stuck.isEmpty():
            rest = saved(_by_rare_shingles(regions.join(F.broadcast(stuck), "region", "left_semi"), similarity))
            links = links.union(_join_small(_tiles(rest, rest.groupBy("region").agg(F.count("*").alias("size"))), similarity))
        parts = divided.join(stuck.select(F.col("region").alias("parent")), "parent", "left_anti")
        if parts.isEmpty():
            return links
        regions = saved(parts.join(regions.withColumnRenamed("region", "parent"), ["parent", "doc_id"]).select("region", "doc_id", "shingles"))


def similar_groups(docs: DataFrame, text: str = "text", width: int = WIDTH, similarity: float = SIMILARITY) -> DataFrame:
    """Each document's n-gram count and the group that chains of similar documents connect it with.

    ``docs`` has a unique doc_id and a text; other columns are ignored. Words
    end at ASCII white space and A-Z count as a-z. Returns doc_id, n_shingles
    and component_id, the smallest doc_id of the group. A text with fewer words
    than ``width`` has one n-gram, all its words; a null text or one without
    words has none and is a group of its own.
    """
    docs = docs.select("doc_id", F.col(text).alias("text"))
    # Signatures take far more room than time, so they are computed again where they are needed, not stored.
    sketch = _sketcher(width, similarity)
    signed = docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, size long, digest long, signatures array<long>")
    sketches = saved(signed.select("doc_id", "size", "digest", F.size("signatures").alias("signatures")))
    sets = sketches.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))

    found = components(_sharing(docs.select("doc_id", "text"), sketch, sketches.agg(F.sum("signatures")).first()[0] or 0))
    regions = found.union(found.select("component", "component").distinct()).toDF("digest", "region")
    chosen = saved(regions.join(sets, "digest").select(F.col("first").alias("doc_id"), "region"))

    @frees_memory
    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 500):
                part = frame.iloc[low : low + 500]
                yield part[["region", "doc_id"]].assign(shingles=[x.tobytes() for x in _shingles(part["text"].tolist(), width)])

    candidates = docs.join(chosen, "doc_id").mapInPandas(compute, "region long, doc_id long, shingles binary")
    groups = components(_links(candidates, similarity))
    classes = sets.join(groups.withColumnRenamed("node", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    kept = sketches.select("doc_id", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest")).join(classes, "digest", "left")
    return kept.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word n-grams with a neighbour."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def one_of_each_group(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows whose document comes first in its group of near copies, with their columns unchanged.

    Rows without a doc_id all stay. Of rows that are repeated as a whole one
    stays; apart from those, doc_id is unique.
    """
    groups = similar_groups(docs.where("doc_id IS NOT NULL"), width=width, similarity=similarity)
    first = saved(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies")))
    kept = docs.where("doc_id IS NULL").unionByName(docs.join(first.where("copies = 1"), "doc_id", "left_semi"))
    repeated = first.where("copies > 1")
    return kept if repeated.isEmpty() else kept.unionByName(docs.join(repeated, "doc_id", "left_semi").distinct())
