"""Whitened components against a full eigendecomposition."""

import numpy as np
import pytest

from tastemill.llm import whitening


def expected(vectors, components):
    centred = vectors - vectors.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(vectors))
    return values[::-1] / values.sum(), centred @ turn[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])


def table(spark, vectors, extra=()):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in [*enumerate(vectors), *extra]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)


@pytest.mark.parametrize("width, components", [(40, 6), (12, 20)])
def test_components_equal_a_full_decomposition(spark, width, components):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, width)) * np.linspace(3, 1, width) + 1e6
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [None] * width), (904, [float("nan")] * width), (905, [float("inf")] * width)]
    df = table(spark, vectors, odd)
    found = whitening.fit(df, components=components)
    share, whitened = expected(vectors, min(width, components))
    rows = {row["vec_id"]: row["white"] for row in df.select("vec_id", found.apply("embedding").alias("white")).collect()}
    assert [rows[key] for key, _ in odd] == [None] * len(odd)
    result = np.array([rows[i] for i in range(300)])
    assert np.allclose(result * np.sign((result * whitened).sum(axis=0)), whitened, atol=1e-8)
    assert np.allclose(found.explained, share[: whitened.shape[1]]) and found.count == 300 and found.identity_error < 1e-9


def test_equal_eigenvalues_and_directions_without_variance(spark):
    alike = np.concatenate([np.eye(60), -np.eye(60)])  # all eigenvalues are equal
    found = whitening.fit(table(spark, alike), components=5)
    assert np.allclose(found.explained, 1 / 60) and found.identity_error < 1e-9
    steps = np.concatenate([2 * np.eye(60)[:3], -2 * np.eye(60)[:3], alike])  # equal ones beyond the block's end
    assert np.allclose(whitening.fit(table(spark, steps), components=5).explained[:3], 10 / (6 * 4 + 120))
    flat = np.outer(np.arange(9.0), [1, 2, 0, 1])  # one direction only
    assert len(whitening.fit(table(spark, flat), components=3).explained) == 1
    assert len(whitening.fit(table(spark, np.ones((4, 3))), components=3).explained) == 0
    assert whitening.fit(table(spark, [None, []])) is None


def test_embeddings_table(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(200, 50))
    table(spark, vectors, [(900, None), (901, [None] * 50)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    grid = np.floor(64 * vectors).astype(int) + 1_000_000
    share, whitened = expected(grid.astype(float), 32)
    result = np.array([row["whitened"] for row in rows]).reshape(200, 32)
    assert np.allclose(result * np.sign((result * whitened).sum(axis=0)), whitened, atol=1e-8)
    assert [row["deviation"] for row in rows[::32]] == ((200 * grid - grid.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([row["explained"] for row in rows[:32]], share[:32]) and rows[0]["identity_error"] < 1e-9
    table(spark, [None]).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
