"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces
are then packed by best fit over a bounded number of open sequences: a bitset
has a bit for each amount of free space that some open sequence has, so the
fullest sequence in which a piece fits is found with one shift. If none fits
and the limit of open sequences is reached, the fullest one is closed. What is
still open at the end is packed once more, largest pieces first.

Each Spark partition packs its own pieces, in an order that depends only on
their keys, so a partition that is computed again gives the same sequences.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tastemill.llm.workers import frees_memory

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
END_OF_TEXT = 1

#: Short words whose ids are kept for reuse; when there are so many, those not met since the last time go.
KEPT_WORDS, KEPT_WORD_CHARS = 300_000, 40

#: Characters that are encoded together, but for longer texts.
BATCH_CHARS = 1 << 23

#: Signs that may end a word (an apostrophe can belong to it), and the marks that combine with the letter before them.
SIGNS, ACCENTS = string.punctuation.replace("'", ""), "[\u0300-\u036f]"


class WordEncoder:
    """Ids of whole texts by a tokenizer that drops white space and never merges across it.

    Words between plain spaces and line feeds can then be encoded one by one,
    each once for many texts, and most of them have been seen before.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.stands_apart = lru_cache(maxsize=None)(self._stands_apart)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; there must be no nulls."""
        # A-Z as a-z, which the tokenizer does as well; not where an accent follows, since it joins that first.
        lowered = pc.if_else(pc.match_substring_regex(texts, ACCENTS), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(pc.replace_substring(lowered, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        found = self.words(words.dictionary.to_pylist())
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, starts = np.frombuffer(b"".join(found), np.uint32), np.cumsum(lengths) - lengths
        places = words.indices.to_numpy()
        counts = lengths[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        every = ids[np.repeat(starts[places] - ends[:-1], counts) + np.arange(ends[-1])]
        return np.split(every, ends[np.cumsum(pc.list_value_length(split).to_numpy())[:-1]])

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of different words, as bytes."""
        if len(self.known) >= KEPT_WORDS:
            self.known, self.older = {}, self.known
        # Signs after a letter are encoded on their own, so a word is needed once, whatever follows it.
        apart = self.stands_apart
        stems = [stem if apart((stem := word.rstrip(SIGNS))[-1:]) else word for word in words]
        signs = [word[len(stem) :] for word, stem in zip(words, stems)]
        known, older = self.known, self.older
        new = set(stems).union(signs) - known.keys()
        met = new & older.keys()
        known.update((word, older[word]) for word in met)
        new = list(new - met)
        known.update(self.encoded(new))
        found = [known[stem] + known[sign] for stem, sign in zip(stems, signs)]
        for word in new:
            if len(word) > KEPT_WORD_CHARS:
                del known[word]
        return found

    def _stands_apart(self, last: str) -> bool:
        """Whether the tokenizer divides a word between this character and a sign after it; some letters end in an accent for it."""
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(last + "!"))[-1][0] == "!"

    def encoded(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids. Words of letters are encoded as one text, which takes half the time, and told apart by their last tokens."""
        letters = [word for word in words if word.isalpha()]
        single = [word for word in words if not word.isalpha()]
        groups = [letters[low : low + 1000] for low in range(0, len(letters), 1000)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):  # each word has at least one last token, so each has exactly one
                data = ids.tobytes()
                yield from zip(group, [data[low:high] for low, high in zip([0, *ends], ends)])
            else:
                single += group
        for word, found in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            yield word, array("I", found.ids).tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, kept between its tasks; a task has one core, so it starts no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Divide a batch into runs of texts with about BATCH_CHARS bytes each; a longer text is at most one run's last."""
    before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    borders = [0, *(np.flatnonzero(np.diff(before // BATCH_CHARS)) + 1).tolist(), len(texts)]
    yield from zip(borders, borders[1:])


def token_pieces(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts, end each with id 1, and cut those longer than ``capacity``.

    Returns the key, piece (from 0), start (tokens before it), length and ids
    (little-endian 32-bit numbers). A null or empty text is its end sign alone.
    Other columns of ``docs`` are left behind.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([docs.schema[key]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    end, step = array("I", [END_OF_TEXT]).tobytes(), 4 * capacity

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for low, high in _portions(batch.column(1)):
                keys, texts = batch.slice(low, high - low).columns
                rows, piece, start, ids = [], [], [], []
                for row, found in enumerate(encoder.encode(pc.fill_null(texts, ""))):
                    found = found.tobytes() + end
                    for number, at in enumerate(range(0, len(found), step)):
                        rows.append(row)
                        piece.append(number)
                        start.append(at // 4)
                        ids.append(found[at : at + step])
                columns = [keys.take(pa.array(rows, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


class OpenSequences:
    """Open sequences by their free space, with a bit set for each amount that occurs."""

    def __init__(self):
        self.bits, self.count = 0, 0
        self.by_free: dict[int, list[list]] = {}

    def fullest(self, least: int = 0) -> int:
        """The smallest free space of at least ``least`` tokens, or -1."""
        fitting = self.bits >> least
        return least + (fitting & -fitting).bit_length() - 1 if fitting else -1

    def take(self, free: int) -> list:
        self.count -= 1
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.bits ^= 1 << free
        return sequence

    def put(self, free: int, sequence: list) -> None:
        self.count += 1
        self.by_free.setdefault(free, []).append(sequence)
        self.bits |= 1 << free


def best_fit(rows: Iterable[tuple], capacity: int, limit: int | None) -> Iterator[list[tuple]]:
    """Group rows, whose first field is their length, into sequences; yields each when it closes.

    Without a limit all sequences stay open until the end.
    """
    opened = OpenSequences()
    for row in rows:
        length = row[0]
        free = opened.fullest(length)
        if free >= 0:
            sequence = opened.take(free)
        else:
            if opened.count == limit:
                yield opened.take(opened.fullest())
            sequence, free = [], capacity
        sequence.append(row)
        if free > length:
            opened.put(free - length, sequence)
        else:
            yield sequence
    left = [sequence for sequences in opened.by_free.values() for sequence in sequences]
    if limit is None:
        yield from left
    else:
        yield from best_fit(sorted((row for x in left for row in x), key=lambda row: -row[0]), capacity, None)


def pack(pieces: DataFrame, keys: list[str], length: str = "length", capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Give every row a sequence_id and its offset there, so that no sequence exceeds ``capacity``.

    ``keys`` identify a row and fix the order of packing. Columns named
    sequence_id or offset are replaced; a null length counts as 0, and one above
    the capacity is an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    at = pieces.columns.index(length)

    @frees_memory
    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for frame in frames:
                lengths = frame.iloc[:, at].fillna(0).astype("int64")
                if (lengths > capacity).any():
                    raise ValueError(f"a piece is longer than a sequence of {capacity} tokens")
                yield from zip(lengths.tolist(), frame.itertuples(index=False, name=None))

        sequence_id, full = TaskContext.get().partitionId() << 40, []
        for sequence in best_fit(rows(), capacity, open_sequences):
            offset = 0
            for size, row in sequence:
                full.append((*row, sequence_id, offset))
                offset += size
            sequence_id += 1
            if len(full) >= 10_000:
                yield pd.DataFrame(full, columns=schema.names)
                full = []
        yield pd.DataFrame(full, columns=schema.names)

    order = F.xxhash64(*keys)
    return pieces.repartition(order).sortWithinPartitions(order, *keys).mapInPandas(assign, schema)


def documents_packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), ["doc_id", "piece"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents of a folder of tables; see documents_packed."""
    return documents_packed(spark.read.parquet(f"{tables_dir}/documents.parquet"))
