"""Fill-in-middle examples by rotating blocks of a text in place.

A text is cut at two line ends into prefix, middle and suffix. Sentinels are
inserted before the three segments in a bytearray, and the segments trade places
by rotations: a rotation is three reversals, which need no second copy of the
text. Since a rotation can be inverted, the exact text comes back from an example.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes that a reversal exchanges at a time.
EXCHANGED = 1 << 16

#: Bytes that continue a code point in UTF-8.
CONTINUING = bytes(range(0x80, 0xC0))

PLAIN, PSM, SPM = "plain", "psm", "spm"

EXAMPLE = "struct<units: long, form: string, prefix_chars: long, middle_chars: long, output: binary>"


def reverse(text: bytearray, start: int, end: int) -> None:
    """Reverse a part of the text in place."""
    while end - start > 1:
        size = min(EXCHANGED, (end - start) // 2)
        text[start : start + size], text[end - size : end] = text[end - size : end][::-1], text[start : start + size][::-1]
        start, end = start + size, end - size


def rotate(text: bytearray, start: int, middle: int) -> None:
    """Exchange the blocks from ``start`` to ``middle`` and from there to the end, in place."""
    reverse(text, start, middle)
    reverse(text, middle, len(text))
    reverse(text, start, len(text))


def _chars(text: bytearray) -> int:
    """Code points of UTF-8 text: all bytes but those that continue one."""
    return len(text.translate(None, CONTINUING))


@dataclass(frozen=True)
class MiddleFill:
    """How texts become examples; the choices for a text depend on its key and the seed only.

    ``rate`` percent of the texts are rearranged, and ``spm_share`` percent of
    those start with the suffix. A text that holds a sentinel stays plain.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rate: int = 100
    spm_share: int = 50
    seed: int = 7

    def __post_init__(self):
        marks = self.marks
        if not all(marks) or any(a is not b and b.startswith(a) for a in marks for b in marks) or any(a[:1] in b[1:] for a in marks for b in marks):
            raise ValueError("sentinels must not be empty, start alike as a whole, or hold another's first character further on")

    @property
    def marks(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()

    def arrange(self, key: str, text: bytes) -> tuple[int, str, int | None, int | None, bytearray]:
        """A text's line count, form, code points of prefix and middle (None if plain), and example."""
        digest = hashlib.sha256(f"{self.seed}:{key}".encode()).hexdigest()
        first, second, chance, order = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
        lines = text.count(b"\n") + (not text.endswith(b"\n") and text != b"")
        example = bytearray(text)
        if not text or chance % 100 >= self.rate or any(mark in text for mark in self.marks):
            return lines, PLAIN, None, None, example
        low, high = sorted((first % (lines + 1), second % (lines + 1)))
        one, two = self._cuts(text, low, high, lines)
        sizes = _chars(example[:one]), _chars(example[one:two])
        start, last, between = self.marks
        example[two:two] = last
        example[one:one] = between
        example[0:0] = start
        suffix = two + len(start) + len(between)
        if order % 100 < self.spm_share:
            rotate(example, 0, suffix)
            return lines, SPM, *sizes, example
        rotate(example, one + len(start), suffix)
        return lines, PSM, *sizes, example

    @staticmethod
    def _cuts(text: bytes, low: int, high: int, lines: int) -> tuple[int, int]:
        """Where the first ``low`` and the first ``high`` lines end."""
        ends = (found.end() for found in re.finditer(rb"\n", text))
        at = lambda skipped, wanted: next(islice(ends, skipped, None), len(text)) if wanted else 0
        one = at(low - 1, low)
        return one, one if low == high else at(high - low - 1, high)

    def restore(self, form: str, example: bytes) -> bytearray:
        """The exact text behind an example."""
        text = bytearray(example)
        if form == PLAIN:
            return text
        start, last, between = self.marks
        if form == SPM:
            # Back to front: the suffix returns to the end, where the prefix's sentinel divided the two.
            rotate(text, 0, text.index(start))
        else:
            at = text.index(last)
            rotate(text, at, text.index(between, at))
        one = text.index(between)
        two = text.index(last, one)
        del text[two : two + len(last)], text[one : one + len(between)], text[: len(start)]
        return text

    def examples(self, key: Column | str, text: Column | str) -> Column:
        """A struct for each text: units (its lines), form, prefix_chars, middle_chars and output (UTF-8).

        A null text counts as an empty one, which stays plain, and a null key as
        an empty one. Lines end after a line feed.
        """

        def arrange(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for keys, texts in batches:
                rows = [self.arrange(key.as_py() or "", text.as_py() or b"") for key, text in zip(keys, texts)]
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                columns = list(zip(*rows)) or [()] * len(types)
                yield pa.StructArray.from_arrays([pa.array(map(bytes, c) if t == pa.binary() else c, t) for c, t in zip(columns, types)], names=["units", "form", "prefix_chars", "middle_chars", "output"])

        key, text = (F.col(x) if isinstance(x, str) else x for x in (key, text))
        return F.arrow_udf(arrange, EXAMPLE)(key.cast("string"), text.cast("binary"))

    def texts(self, form: Column | str, output: Column | str) -> Column:
        """The texts behind examples, as UTF-8; null for a null form or output."""

        def restore(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for forms, outputs in batches:
                yield pa.array([bytes(self.restore(form.as_py(), output.as_py())) if form.is_valid and output.is_valid else None for form, output in zip(forms, outputs)], pa.binary())

        return F.arrow_udf(restore, "binary")(form, output)


def documents_rearranged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle example, and the text that comes back from it.

    Returns doc_id, n (lines), form, prefix_chars, middle_chars, and the SHA-256
    of the example and of the restored text.
    """
    fill = MiddleFill()
    examples = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", fill.examples("doc_id", "text").alias("example"))
    return examples.select(
        "doc_id", F.col("example.units").alias("n"), "example.form", "example.prefix_chars", "example.middle_chars",
        F.sha2("example.output", 256).alias("output_sha256"), F.sha2(fill.texts("example.form", "example.output"), 256).alias("restored_sha256"),
    )
