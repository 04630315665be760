"""Declared schemas of the service's tables.

Ratings keep 64-bit ids as they arrive; training rows narrow them to int only
after the validity rules have checked the range.
"""

from __future__ import annotations

from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A source does not carry the declared columns and types."""


RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

# The feed: ratings plus the time each row landed.
ARRIVALS_SCHEMA = T.StructType(RATINGS_SCHEMA.fields + [T.StructField("arrived_at", T.TimestampType())])

# Training rows after validation.
TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

MODELS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("created", T.TimestampType()),
    ]
)

FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

PARAM_GRID_SCHEMA = T.StructType(
    [
        T.StructField("grid", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("rank", T.StringType()),
        T.StructField("reg_param", T.StringType()),
        T.StructField("max_iter", T.StringType()),
    ]
)

TUNING_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("grid_pos", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("n_scored", T.LongType()),
    ]
)


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with the declared type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))
