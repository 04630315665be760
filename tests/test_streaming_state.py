"""First deliveries and rating sessions: any batch sizes, restarts, late rows and bounded state."""

import random

import pytest
from pyspark.sql import functions as F

from tastemill.session import new_run_dir
from tastemill.sources.schemas import ARRIVALS_SCHEMA
from tastemill.streaming import deliveries, sessions
from tests.conftest import assert_same_rows, normalised

HOUR = 3600


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_reports_equal_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(deliveries.streaming_first_deliveries(spark, folder), folder, deliveries.STREAMING_FIRST_DELIVERIES_SQL)
    assert_same_rows(sessions.streaming_rating_sessions(spark, folder), folder, sessions.STREAMING_RATING_SESSIONS_SQL)


def land(spark, rows, folder):
    """Write rows (id, user_id, item_id, rating, ts, arrival second) as one more file of the feed."""
    table = spark.createDataFrame(rows, "id long, user_id long, item_id long, rating double, ts long, at long")
    table.select("*", F.timestamp_seconds("at").alias("arrived_at")).drop("at").coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(ARRIVALS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_redeliveries_are_dropped_while_remembered(spark):
    run, big = new_run_dir(spark, "deliveries-test"), 2**60 + 1
    times = {1: [1, 24, 47, 72], 2: [2], 3: [3, 27, 28], 4: [50, 50, 60]}  # hours at which ids are delivered
    rows = sorted((hour * HOUR, i, (i, big, None, float("nan"), None, hour * HOUR)) for i, hours in times.items() for hour in hours)
    rows += [(hour * HOUR, 100 + hour, (100 + hour, 1, 1, None, 1, hour * HOUR)) for hour in range(73, 400, 24)]
    kept = []
    for low in range(0, len(rows), 4):
        land(spark, [row for _, _, row in rows[low : low + 4]], f"{run}/feed")
        if low % 8 == 0 or low + 4 >= len(rows):  # restarted every other file
            query = deliveries.deliver(stream(spark, f"{run}/feed"), f"{run}/rows", f"{run}/checkpoint")
            kept += [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    found = spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{run}/rows")
    hours = sorted((r["id"], int(r["at"]) // HOUR) for r in found.select("id", F.unix_seconds("arrived_at").alias("at")).collect())
    assert hours == [(1, 1), (1, 72), (2, 2), (3, 3), (4, 50)] + [(100 + hour, hour) for hour in range(73, 400, 24)]
    assert found.where(f"user_id = {big} AND item_id IS NULL AND isnan(rating) AND ts IS NULL").count() == 5
    assert kept[-1] <= 4  # ids of the last day, not all of them


@pytest.mark.parametrize("batch_rows", [25, 1000])
def test_sessions_do_not_depend_on_batches(spark, batch_rows):
    rng, rows = random.Random(6), []
    for i in range(160):
        made = rng.randrange(0, 6 * 24 * HOUR, 600)
        late = rng.choice([0, 5, HOUR, 20 * HOUR, 24 * HOUR, 24 * HOUR + 1, 90 * HOUR, -7])
        rows.append((i, rng.randint(1, 3), rng.randint(1, 5), 1.0, None if i % 50 == 0 else made, max(0, made + late)))
    rows += [(i, u, item, 5.0, ts, at + 3 * HOUR) for i, u, item, _, ts, at in rows[::9]]  # delivered again with another rating
    rows.sort(key=lambda row: row[5])
    run = new_run_dir(spark, "sessions-test")
    for low in range(0, len(rows), batch_rows * 2):
        for start in (low, low + batch_rows):
            if rows[start : start + batch_rows]:
                land(spark, rows[start : start + batch_rows], f"{run}/feed")
        sessions.session_stream(stream(spark, f"{run}/feed"), run, f"{run}/checkpoint")
    sessions.session_stream(stream(spark, f"{run}/feed"), run, f"{run}/checkpoint")

    first = {}
    for row in rows:
        first.setdefault(row[0], row)
    on_time = [r for r in first.values() if r[4] is not None and 0 <= r[5] - r[4] <= 24 * HOUR]
    expected = []
    for user in (1, 2, 3):
        own = sorted((r[4], r[2], r[3]) for r in on_time if r[1] == user)
        groups = [[own[0]]]
        for before, row in zip(own, own[1:]):
            groups[-1].append(row) if row[0] - before[0] <= 1800 else groups.append([row])
        expected += [(user, g[0][0], g[-1][0], len(g), len({x[1] for x in g}), sum(x[2] for x in g) / len(g)) for g in groups]
    assert normalised(map(tuple, sessions.read_sessions(spark, run).collect())) == normalised(expected)
    assert spark.read.parquet(f"{run}/set_aside").count() == len(first) - len(on_time)
    # What the last batch left open can still be reached by a rating that is on time.
    state = spark.read.schema(f"{sessions.SESSION}, epoch long").parquet(f"{run}/open").where(F.col("epoch") == spark.read.parquet(f"{run}/done").agg(F.max("epoch")).first()[0])
    assert all(row["last_ts"] + 1800 >= rows[-1][5] - 24 * HOUR for row in state.collect())
