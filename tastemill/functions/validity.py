"""Validity rules for rating rows.

ALS needs non-NULL 32-bit ids and a rating that is neither NULL nor NaN. Rows
breaking a rule are not dropped silently: ``rejection_reason`` names the first
rule a row fails so that it can be sent to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids ALS accepts: positive values that fit a signed 32-bit integer.
ID_MIN = 1
ID_MAX = 2147483647

# Rejection reasons, in the order the rules are checked.
NULL_ID = "null_id"
NULL_RATING = "null_rating"
NAN_RATING = "nan_rating"
ID_OUT_OF_RANGE = "id_out_of_range"


def _in_id_range(column: Column) -> Column:
    return (column >= ID_MIN) & (column <= ID_MAX)


def rejection_reason(
    user: str = "user_id", item: str = "item_id", rating: str = "rating"
) -> Column:
    """First rule the row fails, or NULL for a valid row."""
    u, i, r = F.col(user), F.col(item), F.col(rating)
    return (
        F.when(u.isNull() | i.isNull(), F.lit(NULL_ID))
        .when(r.isNull(), F.lit(NULL_RATING))
        .when(F.isnan(r), F.lit(NAN_RATING))
        .when(~(_in_id_range(u) & _in_id_range(i)), F.lit(ID_OUT_OF_RANGE))
    )


def is_valid_rating(
    row_id: str | None = "id",
    user: str = "user_id",
    item: str = "item_id",
    rating: str = "rating",
) -> Column:
    """True for rows ALS can train on: ids present and in range, rating a number.

    The rating's scale is not checked; a ten-point import stays as it is.
    Never NULL: every comparison on a nullable column is ANDed with that
    column's NOT NULL test. Kept as a plain conjunction so that the NOT NULL
    and range predicates are pushed into the Parquet scan.
    """
    u, i, r = F.col(user), F.col(item), F.col(rating)
    valid = (
        u.isNotNull()
        & i.isNotNull()
        & r.isNotNull()
        & ~F.isnan(r)
        & _in_id_range(u)
        & _in_id_range(i)
    )
    if row_id is not None:
        valid = F.col(row_id).isNotNull() & valid
    return valid
