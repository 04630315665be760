"""Feed rows that come again with other values, split days and cursor bounds, on rows made up here."""

import datetime

import pytest

from tastemill.operators import ratings as ratings_ops
from tastemill.plans import ratings as ratings_plans
from tastemill.sources.jdbc import within_bounds
from tastemill.sources.schemas import ARRIVALS_SCHEMA, RATINGS_SCHEMA
from tastemill.streaming import merge, progress

DAY = datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc)


def _feed(spark, rows):
    """Rows of id, user, item, rating, ts and hours after the first day began."""
    order = ["id", "user_id", "item_id", "rating", "ts", "arrived_at"]
    schema = [next(f for f in ARRIVALS_SCHEMA.fields if f.name == name) for name in order]
    return spark.createDataFrame([(*r[:5], DAY + datetime.timedelta(hours=r[5])) for r in rows], type(ARRIVALS_SCHEMA)(schema))


def test_an_old_first_copy_does_not_hide_a_newer_one(spark):
    feed = _feed(spark, [(1, 1, 1, 3.0, None, 0), (1, 1, 1, 3.0, 200, 1), (2, 1, 2, 3.0, 50, 0), (2, 1, 2, 4.0, 300, 2), (3, 1, 3, 5.0, 100, 0)])
    new = ratings_ops.valid_arrivals(ratings_ops.incremental_scan(feed, after=100))
    assert sorted((r["id"], r["ts"]) for r in new.collect()) == [(1, 200), (2, 300)]


@pytest.mark.parametrize("batches", [1, 3])
def test_quarantine_keeps_the_earliest_failing_copy(spark, tmp_path, batches):
    rows = [(1, 1, 1, 3.0, 5, 0), (1, None, 1, 3.0, 5, 1), (1, 1, 1, None, 5, 2), (2, 1, 1, float("nan"), 5, 3), (3, 1, 1, 2.0, 5, 3)]
    for epoch in range(batches):
        merge.quarantine_batch(_feed(spark, rows[epoch::batches]), epoch, str(tmp_path / "q"))
    found = merge.read_quarantine(spark, str(tmp_path / "q")).collect()
    assert sorted((r["id"], r["reason"]) for r in found) == [(1, "null_id"), (2, "nan_rating")]


def test_a_day_split_over_batches_reports_like_a_whole_one(spark, tmp_path):
    rows = [(1, 1, 1, 3.0, 200, 1), (2, 1, 2, 3.0, 150, 2)]
    history = spark.createDataFrame([(9,)], "id long")

    def report(name, parts):
        seen, found = str(tmp_path / f"{name}-seen"), str(tmp_path / name)
        for epoch, part in enumerate(parts):
            progress.progress_batch(spark, _feed(spark, part), epoch, history, 100, seen, found)
        return [tuple(r) for r in progress.read_progress(spark, found).collect()]

    assert report("whole", [rows]) == report("split", [rows[:1], rows[1:]])


def test_bounds_of_fractional_timestamps_follow_whole_seconds(spark):
    times = [99.9, 100.0, 100.5, 101.0, 102.9, 103.0]
    df = spark.createDataFrame([(t,) for t in times], "t double").selectExpr("t", "timestamp_seconds(t) AS ts")
    assert [r["t"] for r in within_bounds(df, after=100, until=102).orderBy("t").collect()] == [101.0, 102.9]


def test_profile_of_an_empty_table(spark):
    row = ratings_plans.profile(spark.createDataFrame([], RATINGS_SCHEMA)).first()
    assert (row["n_rows"], row["n_ids"], row["n_valid"]) == (0, 0, 0)
