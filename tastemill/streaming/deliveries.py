"""Pass each row of the feed on once, remembering ids for a limited time.

The ids delivered lately are keyed state of the stream, kept with its checkpoint:
ids are dealt into buckets, and each bucket holds its ids with the time of their
last delivery, so that a task handles many ids at once. An id is forgotten when
the watermark says that its memory has run out. The state therefore grows with
the traffic of one memory period and not with the length of the feed, and no
stored history is read.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tastemill.session import new_run_dir
from tastemill.sources.feed import arrivals_stream
from tastemill.sources.schemas import ARRIVALS_SCHEMA
from tastemill.sources.tables import Tables

#: How long an id is remembered after a delivery, and how far the stream may be out of order.
MEMORY = datetime.timedelta(hours=24)
DISORDER = datetime.timedelta(minutes=10)

#: Buckets of ids. A checkpoint belongs to one number; many more than cores keep tasks even.
BUCKETS = 1024

#: A time before all others, in microseconds.
NEVER = -(2**62)

# Values travel as text, so that long ids, NULL and NaN come back exactly as they were.
VALUES = ["user_id", "item_id", "rating", "ts"]
TRAVEL_SCHEMA = "id long, user_id string, item_id string, rating string, ts string, micros long"


def _times_before(ids: np.ndarray, times: np.ndarray, known: np.ndarray, last: np.ndarray) -> np.ndarray:
    """When the id of each row (sorted by id and time) was delivered before; ``known`` ids are sorted, too."""
    before = np.full(len(ids), NEVER)
    if len(known):
        places = np.minimum(np.searchsorted(known, ids), len(known) - 1)
        before = np.where(known[places] == ids, last[places], NEVER)
    before[1:] = np.where(ids[1:] == ids[:-1], np.maximum(before[1:], times[:-1]), before[1:])
    return before


def first_deliveries(feed: DataFrame, memory: datetime.timedelta = MEMORY, buckets: int = BUCKETS) -> DataFrame:
    """The deliveries of a stream whose id wasn't delivered within ``memory`` before them, columns unchanged.

    A dropped delivery renews the memory of its id as well. Rows equal in id and
    arrived_at are one delivery. Micro-batches may be of any size, but have to
    follow each other in the order of arrived_at, to within ten minutes. Rows
    without an id are left out.
    """
    remembered = memory // datetime.timedelta(microseconds=1)

    def pass_on(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known, last = (np.frombuffer(x, np.int64) for x in (state.get if state.exists else (b"", b"")))
        rows = pd.concat(frames).drop(columns=["bucket", "arrived_at"]).drop_duplicates(["id", "micros"]).sort_values(["id", "micros"])
        ids, times = rows["id"].to_numpy(), rows["micros"].to_numpy()
        yield rows[times - _times_before(ids, times, known, last) > remembered]

        known, last = np.concatenate([known, ids]), np.concatenate([last, times])
        order = np.lexsort((last, known))
        known, last = known[order], last[order]
        latest = np.append(known[1:] != known[:-1], True) & (last + remembered >= state.getCurrentWatermarkMs() * 1000)
        state.update((known[latest].tobytes(), last[latest].tobytes()))
        state.setTimeoutTimestamp(max((int(last.max()) + remembered) // 1000, state.getCurrentWatermarkMs()) + 1)

    text = [F.col(c).cast("string").alias(c) for c in VALUES]
    timed = feed.withWatermark("arrived_at", f"{DISORDER // datetime.timedelta(seconds=1)} seconds")
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")
    travelling = timed.where("id IS NOT NULL").select("id", *text, F.unix_micros("arrived_at").alias("micros"), bucket, "arrived_at")
    passed = travelling.groupBy("bucket").applyInPandasWithState(pass_on, TRAVEL_SCHEMA, "ids binary, times binary", "append", GroupStateTimeout.EventTimeTimeout)
    back = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ARRIVALS_SCHEMA.fields if f.name in VALUES]
    return passed.select("id", *back, F.timestamp_micros("micros").alias("arrived_at"))


def deliver(feed: DataFrame, path: str, checkpoint: str, memory: datetime.timedelta = MEMORY, trigger: dict | None = None) -> StreamingQuery:
    """Write the first deliveries of a stream to the table at ``path`` until the trigger ends it; returns the ended query.

    The file sink and the checkpoint go together, so a restart neither repeats
    nor loses a row.
    """
    query = (
        first_deliveries(feed, memory).writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )
    query.awaitTermination()
    return query


def streaming_first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed without what is delivered again within 24 hours."""
    run = new_run_dir(spark, "first_deliveries")
    deliver(arrivals_stream(spark, Tables(spark, tables_dir).path("rating_arrivals")), f"{run}/rows", f"{run}/checkpoint")
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{run}/rows")


STREAMING_FIRST_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT ON (id, arrived_at) * FROM rating_arrivals),
p AS (SELECT *, lag(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at) AS before FROM d)
SELECT id, user_id, item_id, rating, ts, arrived_at FROM p WHERE before IS NULL OR arrived_at - before > INTERVAL 24 HOURS
"""
