"""The mix of sources against shares computed one by one."""

import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from tastemill.llm import mixing


def shares(sizes, weights, most=3):
    """Targets of sources by resharing what is above a source's limit until nothing is."""
    limited, total = {}, sum(sizes.values())
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in limited)
        share = Fraction(total - sum(limited.values())) / open_weight if open_weight else 0
        above = [s for s, w in weights.items() if s not in limited and w * share > most * sizes[s]]
        if not above:
            return {s: limited.get(s, w * share) for s, w in weights.items()}
        limited |= {s: most * sizes[s] for s in above}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["b", "b", "b", "b", "a", "é", None, "tiny", "empty"]
    rows = [(i, source := rng.choice(sources), 0 if source == "empty" else rng.choice([0, 1, 5, 40, 300])) for i in range(900)]
    return rows + [(7, "b", 40)] * 3 + [(2000, "a", None), (2001, "a", -4), (2002, "last", 2)]


WEIGHTS = {"b": 1, "a": 7, "é": 3, None: 2, "tiny": 9, "empty": 4, "last": 50}


@pytest.mark.parametrize("range_documents", [4096, 10])
def test_sources_meet_their_budgets(spark, rows, range_documents):
    docs = spark.createDataFrame([(*row, 1.0) for row in rows], "doc_id long, source string, size int, target double")
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    found = mixing.mixed(docs.repartition(5), weights, range_documents=range_documents).collect()
    again = mixing.mixed(docs.orderBy("size"), weights, range_documents=7).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again)) and len(found) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in found:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert all(row["source_size"] == sizes[row["source"]] for row in found)
    expected = shares(sizes, WEIGHTS)
    assert target == pytest.approx({s: float(x) for s, x in expected.items()})
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in expected)
    # Within a source, documents are taken whole or not at all beyond its full epochs, but for the one at the border.
    for source in expected:
        epochs = taken[source] // sizes[source] if sizes[source] else 0
        rest = [row["taken"] - epochs * row["size"] for row in found if row["source"] == source]
        assert sum(0 < x < row["size"] for x, row in zip(rest, (r for r in found if r["source"] == source))) <= 1


def test_copies_hold_the_words_taken(spark):
    texts = {1: " a  b\nc ", 2: "d e", 3: "f", 4: None, 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("size", mixing.n_words("text"))
    mix = docs.selectExpr("doc_id", "size", "CASE doc_id WHEN 1 THEN 5L WHEN 2 THEN 4L ELSE 0L END AS taken")
    found = sorted(map(tuple, mixing.copies(docs, mix).collect()))
    assert found == [(1, 0, " a  b\nc "), (1, 1, " a  b"), (2, 0, "d e"), (2, 1, "d e")]


def test_documents_table(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(0, 30)), rng.choice(["x", "y", "z", "Z", None])) for i in range(200)] + [(900, None, "y")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.documents_mixed(spark, str(tmp_path)).collect()
    size, sizes = {i: len(re.findall(r"\S+", text or "")) for i, text, _ in rows}, defaultdict(int)
    for i, _, source in rows:
        sizes[source] += size[i]
    expected = shares(sizes, dict(zip(["Z", "x", "y", "z", None], [5, 2, 1, 5, 2])))
    source = {i: s for i, _, s in rows}
    assert {r["doc_id"]: r["size"] for r in found} == size
    assert all(r["target"] == pytest.approx(float(expected[source[r["doc_id"]]])) for r in found)
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert mixing.documents_mixed(spark, f"{tmp_path}/none").count() == 0
