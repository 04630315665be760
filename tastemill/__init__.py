"""tastemill: train, tune, publish and refresh ALS recommenders on Spark.

The package reads user-item ratings (Parquet files, JDBC tables or a stream of
files), fits explicit-feedback matrix-factorisation models with
``pyspark.ml.recommendation.ALS``, scores and tunes them on a seeded hash
split, and publishes versioned user and item factor tables to a model store.
Every step is a DataFrame transformation, so the work is planned by Catalyst
and spread over the cluster; nothing but scalars and small parameter lists
passes through the Spark driver.

Sub-packages:

* ``functions``  column expressions (validity rules, split hash, dot product,
  parameter parsing)
* ``sources``    declared schemas and readers for ratings, the feed and the store
* ``operators``  DataFrame -> DataFrame building blocks
* ``sinks``      the versioned model store and the history / quarantine tables
* ``plans``      batch jobs and reports over a folder of tables
* ``streaming``  Structured Streaming jobs over the arrival feed
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
