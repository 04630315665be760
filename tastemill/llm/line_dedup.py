"""Removal of passages that documents share, line by line.

A passage is a run of lines with enough words, blank lines aside. Where an
earlier document holds the same run, wherever it stands there, its lines are
deleted from the later document. The first document that holds a passage keeps
it, so nothing disappears from the corpus.

Runs are compared by hashes, and only the shortest ones: from each line on, and
up to each line, as few lines as reach the least number of words. Every longer
run is covered by such runs of its own, so a document has at most two hashes for
each line, and no two documents have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.components import saved
from tastemill.llm.workers import frees_memory

#: Shorter common runs, such as headings and greetings, stay.
LEAST_WORDS = 30


def shortest_runs(words: list[int], least_words: int) -> list[tuple[int, int]]:
    """First and last place of the shortest runs with enough words that start or end at each line."""
    runs, first, total = [], 0, 0
    for last, count in enumerate(words):
        total += count
        if first and total < least_words:
            runs.append((first - 1, last))
        while first <= last and total >= least_words:
            runs.append((first, last))
            total -= words[first]
            first += 1
    return runs


def _text_runs(text: str, least_words: int) -> tuple[list[int], list[int], list[int], list[int]]:
    """The numbers of the lines that aren't blank, and for each run of them its hash and its first and last place."""
    numbers, hashes, words = [], [], []
    for number, line in enumerate(text.split("\n")):
        if count := len(line.split()):
            numbers.append(number)
            hashes.append(xxhash.xxh3_64_digest(line.strip().encode("utf-8", "surrogatepass")))
            words.append(count)
    runs, whole = shortest_runs(words, least_words), b"".join(hashes)
    keys = [xxhash.xxh3_64_intdigest(whole[8 * first : 8 * last + 8]) - (1 << 63) for first, last in runs]
    return numbers, keys, [first for first, _ in runs], [last for _, last in runs]


def _runs(docs: DataFrame, least_words: int) -> DataFrame:
    @frees_memory
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_text_runs(text or "", least_words) for text in batch.column(1).to_pylist()]
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int32())
            columns = [pa.array([row[at] for row in found], pa.list_(kind)) for at, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "numbers", "keys", "firsts", "lasts"])

    return docs.mapInArrow(split, "doc_id long, numbers array<int>, keys array<long>, firsts array<int>, lasts array<int>")


def repeated_lines(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """For each document with repeated passages, the numbers of the lines to delete (from 0): doc_id, removed."""
    runs = saved(_runs(docs.select("doc_id", F.col(text).alias("text")), least_words))
    keys = runs.select("doc_id", F.posexplode("keys").alias("run", "key"))
    # Saved, so that a run that very many documents hold can be split among tasks in the join.
    first = saved(keys.groupBy("key").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest").select("key", "earliest"))
    repeated = keys.join(first, "key").where("earliest < doc_id").groupBy("doc_id").agg(F.collect_list("run").alias("repeated"))

    @frees_memory
    def cover(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            removed = []
            for numbers, firsts, lasts, found in zip(frame["numbers"], frame["firsts"], frame["lasts"], frame["repeated"]):
                steps = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(steps, firsts[found], 1)
                np.add.at(steps, lasts[found] + 1, -1)
                removed.append(numbers[steps.cumsum()[:-1] > 0])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "removed": removed})

    return repeated.join(runs.drop("keys"), "doc_id").mapInPandas(cover, "doc_id long, removed array<int>")


def without_repeats(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document with its repeated passages deleted, and ``removed``, the numbers of the deleted lines.

    ``docs`` has a unique doc_id. Null and empty texts and texts without repeats
    stay as they are, with an empty ``removed``. Other columns are kept; one
    named removed is replaced.
    """
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    joined = docs.drop("removed").join(repeated_lines(docs, text, least_words), "doc_id", "left").withColumn("removed", removed)
    kept = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), "removed")
    lines = "_".join(["lines", *joined.columns])  # a name that no other column has
    rest = F.array_join(F.transform(kept, lambda number: F.get(F.col(f"`{lines}`"), number)), "\n")
    split = joined.withColumn(lines, F.when(F.size("removed") > 0, F.split(text, "\n")))
    return split.withColumn(text, F.when(F.size("removed") > 0, rest).otherwise(F.col(text))).drop(lines)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages of earlier documents, and the numbers of the deleted lines."""
    return without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))


def documents_with_own_lines(docs: DataFrame) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go, and n_chars follows the text."""
    found = without_repeats(docs.withColumnRenamed("removed", "removed_given"))
    rest = found.where((F.size("removed") == 0) | F.col("text").rlike(r"\S")).drop("removed").withColumnRenamed("removed_given", "removed")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)
