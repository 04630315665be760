"""Batch refresh (timestamp cursor) against streaming retrain (source position) on hand-built arrivals."""

import datetime
import threading

import pytest
from tastemill.plans import feed
from tastemill.session import new_run_dir
from tastemill.sources.schemas import ARRIVALS_SCHEMA
from tastemill.sources.tables import Tables
from tests.conftest import assert_same_rows

# (id, user_id, item_id, rating, ts) arriving in five steps; step 3 holds a row at the
# mark and a late row, step 4 a re-rating of (user 1, item 1).
STEPS = [
    [(1, 1, 1, 5.0, 100), (2, 1, 2, 1.0, 110), (3, 2, 1, 4.0, 120)],
    [],
    [(4, 2, 2, 2.0, 120), (5, 3, 1, 3.0, 90)],
    [(6, 3, 2, 4.0, 130), (7, 1, 1, 2.0, 140)],
    [],
]


def arrivals(spark, steps):
    rows = []
    for k, step in enumerate(steps):
        at = datetime.datetime(2024, 7, 1 + k, 12, 0, 0)
        rows += [(*r, at) for r in step]
    return spark.createDataFrame(rows, ARRIVALS_SCHEMA)


def test_merging_the_feed_again_changes_nothing(spark, odd_dir):
    t, path = Tables(spark, odd_dir), f"{new_run_dir(spark, 'merge-test')}/history"
    for _ in range(2):
        merged = feed.merge_into_history(spark, path, t.ratings(), t.arrivals())
        assert_same_rows(merged, odd_dir, feed.MERGE_ARRIVALS_INTO_HISTORY_SQL)
