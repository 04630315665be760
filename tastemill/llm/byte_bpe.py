"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern. Each piece is encoded by
backtracking over longest matches: take the longest vocabulary entry at the
current position and fall back to shorter ones only while it can't stand next
to the token before it. Two tokens can stand side by side if no merge across
their border would come before their own merges, and that answer is kept for
the next time. The result equals that of applying all merges in order, in time
linear in the length of the piece.

The automaton that finds the longest entries works on strings, so bytes are
mapped to the Latin-1 characters of the same numbers.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files expect a text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode's white space. A text may be cut before any lone space that follows other characters, since no match
#: of the split pattern goes across; the cheap pattern finds these chunks, and most chunks have been seen before.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Short chunks whose ids are kept for reuse, and token pairs whose verdict is kept; both start anew when full.
KEPT_CHUNKS, KEPT_CHUNK_CHARS, KEPT_PAIRS = 200_000, 40, 200_000

NEVER = 1 << 40


class Memo(dict):
    """Results of a function by its argument; starts anew when it holds ``most`` of them."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


class TokenDecoder:
    """Decodes ids with a table of ranks (token bytes to id). It takes a small part of an encoder's memory."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in a row."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.joined[places].tobytes()


class BytePairEncoder:
    """Encodes texts with a table of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            # An entry that its own merges never produce can only stand as a whole piece.
            if len(token) == 1 or self.last_merge(token):
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.longest = max(map(len, ranks))
        self.shorter = Memo(self.longest_prefix, len(ranks))
        self.pairs = Memo(lambda pair: self.fit(*pair), KEPT_PAIRS)
        self.chunks = Memo(self.encode_chunk, KEPT_CHUNKS)  # ids as bytes, which Python's garbage collector need not visit

    def last_merge(self, token: bytes) -> bool:
        """Apply the merges to a vocabulary entry and note the two halves that the last one joins, if it gets there."""
        rank = self.ranks.get
        parts = [token[i : i + 1] for i in range(len(token))]
        costs = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while len(parts) > 2:
            best = min(costs)
            if best == NEVER:
                return False
            i = costs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = rank(parts[i] + parts[i + 1], NEVER)
        self.halves[token] = (parts[0], parts[1])
        return True

    def growth(self, token: bytes, side: int) -> list[bytes]:
        """How the part at one end of the token grows, merge by merge: side 0 its start, side 1 its end."""
        parts = [token]
        while len(parts[-1]) > 1:
            parts.append(self.halves[parts[-1]][side])
        return parts[::-1]

    def fit(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side.

        They can't if, at some moment while both grow by their own merges, the
        parts that touch would merge with each other first. At equal ranks the
        leftmost merge goes first.
        """
        ends, starts, rank = self.growth(self.tokens[left], 1), self.growth(self.tokens[right], 0), self.ranks.get
        i = j = 0
        while True:
            across = rank(ends[i] + starts[j], NEVER)
            next_left = rank(ends[i + 1]) if i + 1 < len(ends) else NEVER
            next_right = rank(starts[j + 1]) if j + 1 < len(starts) else NEVER
            if across < next_left and across <= next_right and across != NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def longest_prefix(self, token: int) -> int:
        """The longest token that is a proper prefix of ``token``, or -1."""
        prefix = self.tokens[token][:-1].decode("latin-1")
        return next(self.automaton.iter_long(prefix))[1] if prefix else -1

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one match of the split pattern."""
        data = piece.encode("utf-8")
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        text, pairs = data.decode("latin-1"), self.pairs
        ids: list[int] = []
        last = None
        for _, token in self.automaton.iter_long(text):
            if last is not None and not pairs[last, token]:
                return self.backtrack(text, ids, token)
            ids.append(token)
            last = token
        return ids

    def backtrack(self, text: str, ids: list[int], token: int) -> list[int]:
        """Go on from the longest matches ``ids``, after which the longest match ``token`` does not fit."""
        tokens, pairs, longest = self.tokens, self.pairs, self.longest
        at = sum(len(tokens[i]) for i in ids)
        dead = bytearray(len(text) + 1)  # positions from which no valid rest follows
        while True:
            end = at + len(tokens[token])
            if not dead[end] and (not ids or pairs[ids[-1], token]):
                ids.append(token)
                at = end
                if at == len(text):
                    return ids
                token = next(self.automaton.iter_long(text[at : at + longest]))[1]
                continue
            token = self.shorter[token]
            if token < 0:  # nothing fits here, so the token before has to be a shorter one
                dead[at] = 1
                token = ids.pop()
                at -= len(tokens[token])

    def encode_chunk(self, chunk: str) -> bytes:
        """A chunk's ids; letters after at most one space are one match of the split pattern."""
        if chunk.removeprefix(" ").isalpha():
            return array("i", self.encode_piece(chunk)).tobytes()
        return array("i", [i for piece in self.split(chunk) for i in self.encode_piece(piece)]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        chunks = self.chunks
        parts = [chunks[c] if len(c) <= KEPT_CHUNK_CHARS else self.encode_chunk(c) for c in CHUNKS.findall(text)]
        return np.frombuffer(b"".join(parts), np.int32)


def _read_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return BytePairEncoder(_read_ranks(rank_file))


@lru_cache(maxsize=1)
def _decoder(rank_file: bytes) -> TokenDecoder:
    """One decoder for each Python worker, kept between its tasks."""
    return TokenDecoder(_read_ranks(rank_file))


class ByteBpe:
    """Column functions for one rank file, which is read here and sent to the executors (it has a fixed size)."""

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """The token ids of a text, without special tokens; a null text gives no ids."""
        ranks = self.ranks

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(ranks.value)
            for texts in batches:
                ends, values = [0], []
                for text in texts:
                    values.append(encoder.encode(text.as_py() or ""))
                    ends.append(ends[-1] + len(values[-1]))
                flat = np.concatenate(values) if values else np.array([], np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

        return F.arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that token ids stand for; null ids give no bytes."""
        ranks = self.ranks

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _decoder(ranks.value)
            for lists in batches:
                yield pa.array([decoder.decode(np.asarray(x.values) if x.is_valid else np.array([], np.int32)) for x in lists], pa.binary())

        return F.arrow_udf(decode, "binary")(ids)


def documents_encoded(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multilingual 50k vocabulary and decode it again.

    Returns doc_id, n_tokens, and the SHA-256 of the ids (decimal, joined by
    commas) and of the decoded bytes. A null text counts as an empty one, which
    has no tokens.
    """
    bpe = ByteBpe(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", bpe.encode("text").alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )
