"""The scan and publishing steps on their own: read the ratings, type them, and write a
version's metadata and factor tables to the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import als
from tastemill.operators import ratings as ratings_ops
from tastemill.plans.sql import VALID
from tastemill.plans.train import publish_fit, store_over
from tastemill.session import new_run_dir
from tastemill.sinks.model_store import ModelStore
from tastemill.sources.tables import Tables


def ratings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ratings table, read with its declared schema (no rows dropped)."""
    return Tables(spark, tables_dir).ratings()


RATINGS_SCAN_SQL = "SELECT id, user_id, item_id, rating, ts FROM ratings"


def typed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating row with ids narrowed to int and the rating as double."""
    return ratings_ops.to_training_rows(Tables(spark, tables_dir).ratings())


TYPED_RATINGS_SQL = f"""
SELECT id, user_id::INT AS user_id, item_id::INT AS item_id, rating, ts FROM ratings WHERE {VALID}
"""


def publish_default(spark: SparkSession, tables_dir: str) -> tuple[ModelStore, int]:
    """Fit the valid ratings (each id once) with the default parameters and publish the
    next version to a fresh store continuing the folder's store."""
    t = Tables(spark, tables_dir)
    store = store_over(spark, t, f"{new_run_dir(spark, 'publish')}/store")
    version = publish_fit(store, ratings_ops.valid_ratings(t.ratings()), als.Params())
    return store, version


def model_metadata_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a version; return the store's metadata rows, the appended one last in id order."""
    store, _ = publish_default(spark, tables_dir)
    return store.models()


def user_factors_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a version; return its user factor rows as written (model_id, id, features)."""
    store, version = publish_default(spark, tables_dir)
    return store.user_factors().where(F.col("model_id") == F.lit(version))


def item_factors_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a version; return its item factor rows as written (model_id, id, features)."""
    store, version = publish_default(spark, tables_dir)
    return store.product_factors().where(F.col("model_id") == F.lit(version))
