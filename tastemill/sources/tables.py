"""A folder of Parquet tables, one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tastemill.sources.schemas import (
    ARRIVALS_SCHEMA,
    FACTORS_SCHEMA,
    MODELS_SCHEMA,
    PARAM_GRID_SCHEMA,
    RATINGS_SCHEMA,
    TUNING_RESULTS_SCHEMA,
    check_schema,
)


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema, failing on a mismatch instead of coercing.

    The file schema is read from the footer (no data is scanned) and compared
    with the declaration; the scan itself then uses the declared schema so that
    column pruning and filter pushdown reach the reader.
    """
    found = spark.read.format(fmt).load(path).schema
    check_schema(found, schema, path)
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty table if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class Tables:
    """The service's tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_declared(self.spark, self.path(name), schema, self.fmt)

    def ratings(self) -> DataFrame:
        return self.read("ratings", RATINGS_SCHEMA)

    def arrivals(self) -> DataFrame:
        return self.read("rating_arrivals", ARRIVALS_SCHEMA)

    def models(self) -> DataFrame:
        return self.read("models", MODELS_SCHEMA)

    def user_factors(self) -> DataFrame:
        return self.read("user_factors", FACTORS_SCHEMA)

    def product_factors(self) -> DataFrame:
        return self.read("product_factors", FACTORS_SCHEMA)

    def param_grid(self) -> DataFrame:
        return self.read("param_grid", PARAM_GRID_SCHEMA)

    def tuning_results(self) -> DataFrame:
        return self.read("tuning_results", TUNING_RESULTS_SCHEMA)
