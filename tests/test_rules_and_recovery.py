"""Validity and parsing rules, cursor laws, split stability, store retries and restarts."""


import datetime

import pytest
from pyspark.sql import functions as F
from tastemill.operators import als
from tastemill.operators import ratings as ops
from tastemill.session import new_run_dir
from tastemill.sources.schemas import ARRIVALS_SCHEMA, RATINGS_SCHEMA, SchemaMismatch
from tastemill.sources.tables import read_declared
from tastemill.streaming import merge, progress

NAN = float("nan")


def rows_of(spark, data):
    return spark.createDataFrame(data, RATINGS_SCHEMA)


def test_rejection_reasons_follow_rule_order(spark):
    df = rows_of(
        spark,
        [
            (1, None, 5, None, 10),  # null id wins over null rating
            (2, 3, 4, None, 10),
            (3, 3, 4, NAN, 10),
            (4, 2**31, 4, 3.0, 10),
            (5, 3, 0, 3.0, 10),
            (6, 3, 4, 9.5, None),  # ten-point import, NULL ts: still valid
        ],
    )
    got = {r["id"]: r["reason"] for r in ops.with_rejection_reason(df).collect()}
    assert got == {1: "null_id", 2: "null_rating", 3: "nan_rating", 4: "id_out_of_range", 5: "id_out_of_range"}
    assert [r["id"] for r in ops.valid_ratings(df).collect()] == [6]


def test_incremental_reads_partition_the_range(spark):
    df = rows_of(spark, [(i, 1, 1, 1.0, ts) for i, ts in enumerate([5, 10, 10, 15, 20, None, 25])])
    whole = sorted(r["id"] for r in ops.incremental_scan(df, 5, 25).collect())
    parts = sorted(r["id"] for r in ops.incremental_scan(df, 5, 15).collect()) + sorted(
        r["id"] for r in ops.incremental_scan(df, 15, 25).collect()
    )
    assert sorted(parts) == whole == [1, 2, 3, 4, 6]


def test_mark_ignores_nulls_and_empty_tables(spark):
    df = rows_of(spark, [(1, 1, 1, 1.0, 7), (2, 1, 1, 1.0, 7), (3, 1, 1, 1.0, None), (4, 1, 1, 1.0, 3)])
    assert tuple(ops.high_water_mark(df).first()) == (7, 2)
    assert tuple(ops.high_water_mark(df.limit(0)).first()) == (None, 0)


@pytest.mark.parametrize("once", [ops.once_per_id, ops.earliest_delivery, lambda df: ops.merged_ratings(df, df)], ids=["once_per_id", "earliest_delivery", "merged_ratings"])
def test_rows_are_dealt_out_by_id_before_they_are_combined(spark, once):
    df = spark.createDataFrame([(i % 50, 1, 2, 3.0, 4, datetime.datetime(2024, 7, 1)) for i in range(100)], ARRIVALS_SCHEMA)
    found = once(df)
    before_shuffle = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(id")[-1]
    assert "Scan" in before_shuffle and "Aggregate" not in before_shuffle
    assert found.count() == 50


def test_declared_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, "x")], "id bigint, user_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, RATINGS_SCHEMA)


def _factors(spark, rank, n):
    rows = [(i, [float(i)] * rank) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "id int, features array<double>")
    return als.Factors(rank, df, df)


def test_streams_ignore_batch_sizes(spark, small_dir):
    # Land the feed as files of four whole arrival days each, written in day order,
    # and stream one file per batch.
    feed = read_declared(spark, f"{small_dir}/rating_arrivals.parquet", ARRIVALS_SCHEMA)
    landing = f"{new_run_dir(spark, 'test-landing')}/feed"
    days = [r[0] for r in feed.select(F.to_date("arrived_at")).distinct().orderBy(1).collect()]
    groups = [days[k : k + 4] for k in range(0, len(days), 4)]
    for group in groups:
        feed.where(F.to_date("arrived_at").isin(group)).coalesce(1).write.mode("append").parquet(landing)
    run = new_run_dir(spark, "test-merge")
    stream = spark.readStream.schema(ARRIVALS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    ratings = read_declared(spark, f"{small_dir}/ratings.parquet", RATINGS_SCHEMA)
    merge.merge_stream(spark, stream, ratings, f"{run}/h", f"{run}/q", f"{run}/ck")
    merge.merge_stream(spark, stream, ratings, f"{run}/h", f"{run}/q", f"{run}/ck")  # restart: nothing new
    from tests.conftest import assert_same_rows
    from tastemill.sources.tables import read_or_empty

    history = read_or_empty(spark, f"{run}/h", merge.MERGED_TABLE_SCHEMA)
    assert history.select("epoch").distinct().count() == len(groups) + 1
    assert_same_rows(history.drop("epoch"), small_dir, merge.STREAMING_MERGE_ARRIVALS_SQL)
    quarantine = read_or_empty(spark, f"{run}/q", merge.QUARANTINE_SCHEMA).drop("epoch")
    assert_same_rows(quarantine, small_dir, merge.STREAMING_QUARANTINE_SQL)
    progress.progress_stream(spark, stream, ratings, f"{run}/seen", f"{run}/progress", f"{run}/ck2")
    assert_same_rows(progress.read_progress(spark, f"{run}/progress"), small_dir, progress.STREAMING_MARK_PROGRESSION_SQL)


def test_partitioned_jdbc_read_needs_bounds(spark):
    from tastemill.sources.jdbc import read_ratings_jdbc

    with pytest.raises(ValueError):
        read_ratings_jdbc(spark, "jdbc:postgresql://nowhere/db", num_partitions=8)
