"""Token counts of whole texts by greedy longest-match word pieces.

A word is cut from the left into the longest vocabulary pieces; the sign that
marks the start of a word belongs to its first piece. An automaton finds the
number of pieces without building them: a trie of the vocabulary in which each
node knows where matching goes on when no child fits (its failure link) and how
many pieces are complete by then (its popped pieces). Each character is read
once, so the time is linear in the length of the word, however long it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The sign with which the vocabulary marks the start of a word.
WORD_START = "▁"

#: Short words whose counts are kept for reuse; starts anew when full.
KEPT_WORDS, KEPT_WORD_CHARS = 1_000_000, 40


class PieceCounter(dict):
    """Counts the pieces of a word; as a dictionary it holds the counts of words seen before."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        #: (node, character) to child; node 0 is the root.
        self.child: dict[tuple[int, str], int] = {}
        parents, complete = [(-1, "")], [False]
        for piece in pieces:
            node = 0
            for char in piece:
                following = self.child.get((node, char))
                if following is None:
                    following = self.child[node, char] = len(parents)
                    parents.append((node, char))
                    complete.append(False)
                node = following
            complete[node] = node > 0
        # Nodes by depth, since a link depends on those of shorter prefixes.
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node][0]] + 1
        self.fail, self.popped = [-1] * len(parents), [0] * len(parents)
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            parent, char = parents[node]
            if complete[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            at, popped = self.fail[parent], self.popped[parent]
            while at >= 0 and (at, char) not in self.child:
                popped += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.child[at, char], popped

    def count(self, word: str) -> int:
        """The number of pieces; 1, for an unknown word, if pieces can't cover it."""
        node = total = 0
        child, fail, popped = self.child, self.fail, self.popped
        for char in WORD_START + word:
            while (following := child.get((node, char))) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = following
        while node > 0:
            total += popped[node]
            node = fail[node]
        return total if node == 0 else 1

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(word) <= KEPT_WORD_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    """One automaton for each Python worker, kept between its tasks."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(vocabulary.get_piece_size())
    return PieceCounter(vocabulary.id_to_piece(i) for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)))


def piece_count(spark: SparkSession, model_path: str, text: Column | str) -> Column:
    """The number of word pieces in a text; words end at white space, and null or empty texts have none.

    ``model_path`` names a sentencepiece model, which is read here and sent to
    the executors (it has a fixed size).
    """
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _counter(model.value).__getitem__
        for texts in batches:
            yield pa.array([sum(map(pieces, (text.as_py() or "").split())) for text in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every document, by the 32k piece vocabulary."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", piece_count(spark, model, "text").alias("n_tokens"))
