"""Readers with declared schemas: Parquet folders, JDBC tables and the arrival stream."""

from tastemill.sources.schemas import (
    ARRIVALS_SCHEMA,
    FACTORS_SCHEMA,
    MODELS_SCHEMA,
    PARAM_GRID_SCHEMA,
    RATINGS_SCHEMA,
    TUNING_RESULTS_SCHEMA,
    SchemaMismatch,
)
from tastemill.sources.tables import Tables, read_declared
from tastemill.sources.jdbc import read_ratings_jdbc, latest_timestamp_jdbc

__all__ = [
    "ARRIVALS_SCHEMA",
    "FACTORS_SCHEMA",
    "MODELS_SCHEMA",
    "PARAM_GRID_SCHEMA",
    "RATINGS_SCHEMA",
    "TUNING_RESULTS_SCHEMA",
    "SchemaMismatch",
    "Tables",
    "read_declared",
    "read_ratings_jdbc",
    "latest_timestamp_jdbc",
]
