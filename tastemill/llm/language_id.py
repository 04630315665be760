"""Language identification with high-dimensional random vectors.

Every letter has a fixed random vector of signs. A run of three letters is bound
into one vector by rotating its letters' vectors by their place and multiplying
them; a text is the sum of the vectors of all its runs. The prototype of a
language is the sum of its texts, each scaled to length one, and a new text gets
the language whose prototype is closest by cosine.

Anything that is not a letter counts as one blank, so that word starts and ends
are part of the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.workers import frees_memory

DIMENSIONS = 512
UNKNOWN = "und"

#: Unrelated texts come to about 0.04 by chance, related languages to about 0.3, and clean texts of a learnt language above 0.6.
LEAST_SCORE = 0.4

#: Prototypes go to every task, so their number has to stay small; more labels than this are an error.
MOST_LANGUAGES = 1000

#: Code points that are counted in one go, and runs whose vectors are held at once.
PART_CHARS, PART_RUNS = 4_000_000, 8192


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@lru_cache(maxsize=4096)
def _signs(letter: int) -> np.ndarray:
    """The random vector of a letter; it depends on the letter alone."""
    return np.random.default_rng(letter).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def _run_vectors(alphabet: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Bound vectors of runs, which are numbers to the base of the alphabet's size."""
    signs, size = np.stack([_signs(int(letter)) for letter in alphabet]), len(alphabet)
    first, second, third = runs // size // size, runs // size % size, runs % size
    return np.roll(signs, 2, axis=1)[first] * np.roll(signs, 1, axis=1)[second] * signs[third]


def _part_profiles(texts: list[str]) -> np.ndarray:
    codes = _letters()[np.frombuffer("".join(f" {text} " for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    alphabet = np.flatnonzero(np.bincount(codes))
    places = np.zeros(alphabet[-1] + 1, np.int64)
    places[alphabet] = np.arange(len(alphabet))
    letters, size = places[codes], len(alphabet)
    runs = (letters[:-2] * size + letters[1:-1]) * size + letters[2:]
    owner = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in texts])
    # A run belongs to one text, and holds a letter.
    inside = (owner[:-2] == owner[2:]) & ((codes[:-2] > 0) | (codes[1:-1] > 0) | (codes[2:] > 0))
    runs, owner = runs[inside], owner[:-2][inside]
    if size**3 <= 1 << 20:
        seen = np.flatnonzero(np.bincount(runs, minlength=1))
        column = np.zeros(size**3, np.int64)
        column[seen] = np.arange(len(seen))
        columns = column[runs]
    else:
        seen, columns = np.unique(runs, return_inverse=True)
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    for low in range(0, len(seen), PART_RUNS):
        width = min(PART_RUNS, len(seen) - low)
        mine = (columns >= low) & (columns < low + width) if len(seen) > PART_RUNS else slice(None)
        counts = np.bincount(owner[mine] * width + columns[mine] - low, minlength=len(texts) * width).reshape(len(texts), width)
        found += counts.astype(np.float32) @ _run_vectors(alphabet, seen[low : low + width])
    return found


def profiles(texts: list[str]) -> np.ndarray:
    """One unit vector for each text, or zeros for a text without letters."""
    found, low, chars = [], 0, 0
    for high, text in enumerate(texts):
        if high > low and (chars + len(text) > PART_CHARS or high - low >= 200):
            found.append(_part_profiles(texts[low:high]))
            low, chars = high, 0
        chars += len(text)
    if texts:
        found.append(_part_profiles(texts[low:]))
    vectors = np.concatenate(found) if found else np.zeros((0, DIMENSIONS), np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of every non-null language of ``labelled``, from all its texts.

    Each task sums its texts by language first, so what reaches the driver is
    one vector for each language.
    """

    @frees_memory
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = profiles([x or "" for x in batch.column(0).to_pylist()]).astype(np.float64)
            langs = np.array(batch.column(1).to_pylist(), object)
            for name in set(langs):
                total[name] = total.get(name, 0) + vectors[langs == name].sum(axis=0)
        for name, vector in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)], names=["lang", "place", "value"])

    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    parts = rows.mapInArrow(sums, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    whole = parts.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("vector"))
    found = whole.orderBy("lang").limit(MOST_LANGUAGES + 1).collect()
    if len(found) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different languages are labelled")
    vectors = {row["lang"]: np.array(row["vector"]) for row in found}
    return {name: (v / np.linalg.norm(v)).astype(np.float32) for name, v in vectors.items() if np.linalg.norm(v) > 0}


def language(prototypes: dict[str, np.ndarray], text: Column | str = "text") -> Column:
    """A struct of the closest language and its cosine (at least 0).

    Null texts, texts without letters, and all texts if there are no prototypes
    get ``und`` and 0. Of equally close languages the first by name is taken.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[name] for name in names]) if names else np.zeros((0, DIMENSIONS), np.float32)

    @frees_memory
    def closest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            vectors = profiles([x or "" for x in texts.to_pylist()])
            known = vectors.any(axis=1) & bool(names)
            cosines = vectors @ matrix.T if names else np.zeros((len(vectors), 1))
            best = cosines.argmax(axis=1)
            langs = [names[i] if k else UNKNOWN for i, k in zip(best, known)]
            scores = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return F.arrow_udf(closest, "lang string, score double")(text)


def held_out() -> Column:
    """A quarter of the documents, by a hash of doc_id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learn_documents(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes from the documents that are not held out."""
    return learn(docs.where(~held_out()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", held_out().alias("held_out"), language(learn_documents(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def documents_in_known_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents whose text is close to one of the labelled languages, with their columns unchanged.

    A language that shares many runs of letters with a labelled one can still pass.
    """
    found = language(learn_documents(docs))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")
