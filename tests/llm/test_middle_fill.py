"""Fill-in-middle examples against segments joined by hand, and back again."""

import hashlib
import random
import re

import pytest

from tastemill.llm.middle_fill import MiddleFill, documents_rearranged, rotate

ODD = [None, "", "\n", "\n\n\n", "one line", "one line\n", "a\r\nb\x0b\nc", "Ünï\ncödé\n中文\n😀", "x" * 300_000 + "\n" + "y" * 70_001, "a <P> b\nc", "<\nS>\n<S"]


def joined(fill, key, text):
    """The example of a text, from its lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{fill.seed}:{key}".encode()).hexdigest()
    numbers = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    one, two = sorted(n % (len(lines) + 1) for n in numbers[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:one], lines[one:two], lines[two:]))
    if not text or numbers[2] % 100 >= fill.rate or any(mark in text for mark in (fill.prefix, fill.suffix, fill.middle)):
        return len(lines), "plain", None, None, text
    if numbers[3] % 100 < fill.spm_share:
        return len(lines), "spm", len(prefix), len(middle), fill.suffix + suffix + fill.prefix + prefix + fill.middle + middle
    return len(lines), "psm", len(prefix), len(middle), fill.prefix + prefix + fill.suffix + suffix + fill.middle + middle


@pytest.mark.parametrize("fill", [MiddleFill(), MiddleFill("<|pre|>", "<|suf|>", "<|mid|>", rate=60, spm_share=20, seed=3)])
def test_examples_equal_joined_segments_and_turn_back(spark, fill):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["a", "é ", "\n", "bc\n", "<", ">"]) for _ in range(rng.randint(0, 40))) for _ in range(200)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(5, "repeated", "y"), (5, "repeated", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    examples = docs.select("doc_id", "text", fill.examples("doc_id", "text").alias("example"))
    found = examples.withColumn("back", fill.texts("example.form", "example.output")).collect()
    assert len(found) == len(rows)
    for row in found:
        units, form, prefix, middle, output = row["example"]
        assert (units, form, prefix, middle, bytes(output).decode()) == joined(fill, row["doc_id"], row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
    assert {row["example"]["form"] for row in found} == {"plain", "psm", "spm"}


def test_rotation_exchanges_two_blocks():
    for size in range(6):
        for start in range(size + 1):
            for middle in range(start, size + 1):
                text = bytearray(range(size))
                rotate(text, start, middle)
                assert list(text) == [*range(start), *range(middle, size), *range(start, middle)]


def test_sentinels_that_could_hide_in_a_text_are_refused():
    for marks in (("", "<S>", "<M>"), ("<P>", "<P>x", "<M>"), ("<P<", "<S>", "<M>")):
        with pytest.raises(ValueError):
            MiddleFill(*marks)


def test_documents_table(spark, tmp_path):
    spark.createDataFrame([(1, "a\nb\nc", 0), (2, None, 0)], "doc_id long, text string, n int").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in documents_rearranged(spark, str(tmp_path)).collect()}
    for key, text in ((1, "a\nb\nc"), (2, "")):
        *parts, output = joined(MiddleFill(), key, text)
        assert list(found[key])[1:] == [*parts, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text))]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert documents_rearranged(spark, f"{tmp_path}/none").count() == 0
