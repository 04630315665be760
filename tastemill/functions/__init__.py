"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from tastemill.functions.validity import (
    ID_MAX,
    ID_MIN,
    is_valid_rating,
    rejection_reason,
)

__all__ = [
    "ID_MAX",
    "ID_MIN",
    "is_valid_rating",
    "rejection_reason",
]
