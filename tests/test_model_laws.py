"""Laws of the factorisation and scoring, on small rows built here and on the test tables."""

import math
import time

import numpy as np
import pytest

from tastemill.operators import als
from tastemill.operators.ratings import valid_ratings
from tastemill.sources.tables import Tables


def test_user_vectors_solve_the_normal_equation(spark, small_dir):
    rows = valid_ratings(Tables(spark, small_dir).ratings())
    factors = als.fit(rows, als.Params(6, 0.01, 2), num_blocks=4)
    users = {r["id"]: np.array(r["features"]) for r in factors.users.collect()}
    items = {r["id"]: np.array(r["features"]) for r in factors.items.collect()}
    by_user = {}
    for r in rows.select("user_id", "item_id", "rating").collect():
        by_user.setdefault(r["user_id"], []).append((r["item_id"], r["rating"]))
    assert set(users) == set(by_user)
    for user, obs in by_user.items():
        y = np.array([items[i] for i, _ in obs])
        r = np.array([v for _, v in obs])
        lhs = (y.T @ y + 0.01 * len(obs) * np.eye(6)) @ users[user]
        rhs = y.T @ r
        assert np.linalg.norm(lhs - rhs) <= 1e-6 * max(1.0, np.linalg.norm(rhs)), user


def test_fit_is_repeatable(spark, small_dir):
    rows = valid_ratings(Tables(spark, small_dir).ratings())
    a = als.fit(rows, als.Params(), num_blocks=4).users.orderBy("id").collect()
    b = als.fit(rows.repartition(3), als.Params(), num_blocks=4).users.orderBy("id").collect()
    assert a == b


def test_blocks_follow_the_ratings(spark):
    rows = spark.range(100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, blocks in (("4", 4), ("200", als.FEW_BLOCKS)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert als.default_blocks(rows) == blocks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture()
def tiny_model(spark):
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 0.5])], "id int, features array<double>")
    items = spark.createDataFrame([(1, [1.0, 1.0]), (2, [1.0, 2.0])], "id int, features array<double>")
    # A pair rated twice, one ordinary row and a user without a vector.
    rows = spark.createDataFrame(
        [(1, 1, 4.0), (1, 1, 2.0), (2, 2, 5.0), (9, 1, 3.0)], "user_id int, item_id int, rating double"
    )
    return rows, users, items


@pytest.mark.parametrize(
    "rank,reg,its",
    [(0, 0.01, 2), (-1, 0.01, 2), (2.5, 0.01, 2), (6, 0, 2), (6, -0.1, 2), (6, 0.01, 0), (6, 0.01, 2.5)],
)
def test_invalid_parameters_are_refused(rank, reg, its):
    with pytest.raises(als.InvalidParameter):
        als.check_params(rank, reg, its)


def test_large_parameters_warn_but_pass(caplog):
    with caplog.at_level("WARNING"):
        assert als.check_params(6, 1.5, 11) == als.Params(6, 1.5, 11)
    assert len(caplog.records) == 2


def test_sinks_write_what_was_fitted(spark, small_dir):
    from pyspark.sql import functions as F

    from tastemill.plans import publish

    store, version = publish.publish_default(spark, small_dir)
    assert version == 6
    meta = store.metadata().collect()
    assert [(m["id"], m["rank"], m["reg_param"], m["max_iter"]) for m in meta] == [(6, 6, 0.01, 2)]
    models = store.models().orderBy("id", "created").collect()
    assert len(models) == 7 and models[-1]["id"] == 6
    rows = valid_ratings(Tables(spark, small_dir).ratings())
    refit = als.fit(rows, als.Params())
    for side, written in (("user", store.user_factors()), ("item", store.product_factors())):
        got = written.where(F.col("model_id") == 6).select("id", "features").orderBy("id").collect()
        want = (refit.users if side == "user" else refit.items).orderBy("id").collect()
        assert got == want, side
