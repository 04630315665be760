"""Vectors for users that a model was not trained on, from their ratings of known items.

With the item vectors fixed, a user's vector solves one small linear system. Its
sums are packed into one array for each rating and added up by user with a
partial aggregate, so a heavy rater is summed where the ratings lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _solve(counts: np.ndarray, sums: np.ndarray, reg_param: float) -> np.ndarray:
    """Solve (Y'Y + lambda n I) x = Y'r for each row of packed sums."""
    # n (n + 1) values: the n x n products of the vectors, then their products with the ratings.
    rank = (int(np.sqrt(4 * sums.shape[1] + 1)) - 1) // 2
    squares = sums[:, : rank * rank].reshape(-1, rank, rank)
    ridge = reg_param * counts[:, None, None] * np.eye(rank)
    return np.linalg.solve(squares + ridge, sums[:, rank * rank :, None])[:, :, 0]


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg_param: float) -> DataFrame:
    """One vector for each user of ``ratings`` who rated an item with a vector: (id, n_rows, features).

    ``ratings`` has user_id, item_id and rating, every row one observation;
    ratings of other items are left out. The vector solves the equation that
    user vectors satisfy after training with the same ``reg_param``.
    """
    y = F.col("features")
    products = F.flatten(F.transform(y, lambda a: F.transform(y, lambda b: a * b)))
    packed = F.concat(products, F.transform(y, lambda a: a * F.col("rating")))
    known = ratings.join(item_factors.select(F.col("id").alias("item_id"), "features"), "item_id")
    sums = known.select("user_id", array_to_vector(packed).alias("packed")).groupBy("user_id").agg(
        F.count("*").alias("n_rows"), vector_to_array(Summarizer.sum(F.col("packed"))).alias("sums")
    )

    def solve(counts: pa.Array, packed: pa.Array) -> pa.Array:
        values = packed.flatten().to_numpy(zero_copy_only=False).reshape(len(packed), -1)
        return pa.array(list(_solve(counts.to_numpy(zero_copy_only=False), values, reg_param)), pa.list_(pa.float64()))

    solve = F.arrow_udf(solve, "array<double>")
    return sums.select(F.col("user_id").alias("id"), "n_rows", solve("n_rows", "sums").alias("features"))
