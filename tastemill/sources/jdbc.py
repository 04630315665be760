"""Ratings from a SQL database through Spark's JDBC reader.

The scan is split into ``num_partitions`` range queries on a numeric column so
that executors read in parallel. Timestamp bounds are expressed as DataFrame
filters on the raw column; Catalyst pushes them into each range query's WHERE
clause. A ``ts`` stored as a SQL timestamp is converted to epoch seconds after
the bounds are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemill.sources.schemas import RATINGS_SCHEMA, SchemaMismatch, check_schema


def within_bounds(df: DataFrame, after: int | None = None, until: int | None = None) -> DataFrame:
    """Rows with ``after < ts <= until`` in whole epoch seconds.

    The raw column is compared, before any cast, so that a database evaluates
    the bounds. SQL timestamps are rounded down to seconds later, so 100.5 s
    counts as 100: not after 100, but until 100.
    """
    if isinstance(df.schema["ts"].dataType, (T.TimestampType, T.TimestampNTZType)):
        if after is not None:
            df = df.where(F.col("ts") >= F.timestamp_seconds(F.lit(after + 1)))
        if until is not None:
            df = df.where(F.col("ts") < F.timestamp_seconds(F.lit(until + 1)))
        return df
    if after is not None:
        df = df.where(F.col("ts") > F.lit(after))
    if until is not None:
        df = df.where(F.col("ts") <= F.lit(until))
    return df


def read_ratings_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "ratings",
    properties: dict | None = None,
    partition_column: str = "id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 16,
    after: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Read the ratings table, optionally only rows with ``after < ts <= until``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    missing = [f.name for f in RATINGS_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{url} {table}: missing columns {missing}")
    is_timestamp = isinstance(df.schema["ts"].dataType, (T.TimestampType, T.TimestampNTZType))
    df = within_bounds(df, after, until)
    ts = F.unix_seconds(F.col("ts")) if is_timestamp else F.col("ts")
    out = df.select(
        *[F.col(f.name).cast(f.dataType) for f in RATINGS_SCHEMA.fields if f.name != "ts"],
        ts.cast("bigint").alias("ts"),
    )
    check_schema(out.schema, RATINGS_SCHEMA, f"{url} {table}")
    return out


def latest_timestamp_jdbc(
    spark: SparkSession, url: str, table: str = "ratings", properties: dict | None = None
) -> DataFrame:
    """The newest timestamp, computed by the database (one row, column ``latest_ts``).

    The JDBC reader does not push ORDER BY ... LIMIT down, so the aggregate is
    sent as a query and only one row crosses the wire.
    """
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT max(ts) AS latest_ts FROM {table}"
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(F.col("latest_ts").cast("bigint"))
