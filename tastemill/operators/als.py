"""Explicit-feedback ALS on training rows, with the service's parameter rules.

Uses ``pyspark.ml.recommendation.ALS``: a distributed block solver whose
lambda is scaled by each user's and item's rating count (ALS-WR). Users are
solved last in every iteration, so each user vector x satisfies
``(Y'Y + lambda * n * I) x = Y'r`` over the item vectors Y of that user's n
rows; duplicate (user, item) rows count separately.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

DEFAULT_RANK = 6
DEFAULT_REG_PARAM = 0.01
DEFAULT_MAX_ITER = 2
DEFAULT_SEED = 42

# Above these values the service warns but still trains.
MAX_ITER_WARN = 10
REG_PARAM_WARN = 1.0


class InvalidParameter(ValueError):
    """A rank, lambda or iteration count the service refuses to train with."""


@dataclass(frozen=True)
class Params:
    """Model parameters."""

    rank: int = DEFAULT_RANK
    reg_param: float = DEFAULT_REG_PARAM
    max_iter: int = DEFAULT_MAX_ITER


def _positive_whole(name: str, value) -> int:
    try:
        number = float(value)
    except (TypeError, ValueError):
        raise InvalidParameter(f"{name} must be a positive integer, got {value!r}") from None
    if not math.isfinite(number) or number != int(number) or number <= 0:
        raise InvalidParameter(f"{name} must be a positive integer, got {value!r}")
    return int(number)


def check_params(rank, reg_param, max_iter) -> Params:
    """Validate and normalise parameters; warn on slow or unusual values."""
    rank = _positive_whole("rank", rank)
    max_iter = _positive_whole("max_iter", max_iter)
    try:
        reg = float(reg_param)
    except (TypeError, ValueError):
        raise InvalidParameter(f"reg_param must be a number above 0, got {reg_param!r}") from None
    if not math.isfinite(reg) or reg <= 0:
        raise InvalidParameter(f"reg_param must be a number above 0, got {reg_param!r}")
    if max_iter > MAX_ITER_WARN:
        log.warning("max_iter=%d: many iterations make the fit slow", max_iter)
    if reg > REG_PARAM_WARN:
        log.warning("reg_param=%g: useful values usually lie in (0, 1)", reg)
    return Params(rank, reg, max_iter)


def checked(params: Params) -> Params:
    """``check_params`` applied to a Params value."""
    return check_params(params.rank, params.reg_param, params.max_iter)


@dataclass
class Factors:
    """Fitted vectors: ``users`` and ``items`` as (id int, features array<double>)."""

    rank: int
    users: DataFrame
    items: DataFrame


#: Ratings for each block of users and of items, and the fewest blocks that a large shuffle setting is cut to.
RATINGS_PER_BLOCK, FEW_BLOCKS = 20_000_000, 12


def default_blocks(triples: DataFrame, n_ratings: int | None = None) -> int:
    """Block count for users and items: as many as the ratings need, up to ``spark.sql.shuffle.partitions``.

    ALS cuts the ratings into blocks x blocks pieces and sends a vector to every
    block that needs it, so more blocks than needed cost time and shuffles. The
    count doesn't depend on how many executors are there yet, so a rerun with
    the same setting repeats the factors. Counts the ratings if that can matter
    and ``n_ratings`` isn't given: best cached, or read from a table.
    """
    most = int(triples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if most <= FEW_BLOCKS:
        return most
    return min(most, max(FEW_BLOCKS, math.ceil((triples.count() if n_ratings is None else n_ratings) / RATINGS_PER_BLOCK)))


#: Models fitted at the same time at most, and the ratings that they may have together.
MOST_FITS, RATINGS_AT_ONCE = 4, 60_000_000


def fits_at_once(n_ratings: int) -> int:
    """How many models of so many ratings to fit at the same time; the factors don't depend on it.

    A small fit leaves cores idle between its short stages. A large one keeps
    them busy, and several would fill memory and disks with their blocks and
    shuffle files.
    """
    return max(1, min(MOST_FITS, RATINGS_AT_ONCE // max(1, n_ratings)))


def fit(
    triples: DataFrame,
    params: Params = Params(),
    seed: int = DEFAULT_SEED,
    num_blocks: int | None = None,
) -> Factors:
    """Fit ALS on (user_id int, item_id int, rating double) rows.

    ``num_blocks`` sets both user and item blocks; it decides the parallelism
    of every iteration's shuffle and the exact factor values, so it is pinned
    rather than left to the input's partitioning. Runs of more than ten
    iterations checkpoint the factors to the session's checkpoint folder every
    ten iterations (ALS's default interval), which keeps the lineage short.
    """
    params = checked(params)
    blocks = num_blocks or default_blocks(triples)
    als = ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        seed=seed,
        implicitPrefs=False,
        nonnegative=False,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    model = als.fit(triples.select("user_id", "item_id", "rating"))

    def widen(factors: DataFrame) -> DataFrame:
        return factors.select(F.col("id").cast("int"), F.col("features").cast("array<double>").alias("features"))

    return Factors(params.rank, widen(model.userFactors), widen(model.itemFactors))


def factor_rows(factors: Factors) -> DataFrame:
    """(side, id, features) with side 'user' or 'item'."""
    return factors.users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        factors.items.select(F.lit("item").alias("side"), "id", "features")
    )
