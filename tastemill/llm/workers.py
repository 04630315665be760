"""Memory of the Python workers that Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def free_memory() -> None:
    """Hand memory that is no longer used back to the system; Arrow and the C library keep much of it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library's
    if trim is not None:
        trim(0)


def frees_memory(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Make a function over a task's batches free memory when it is through.

    Its worker lives on, and would hold some hundred MB while other steps of a
    job need them.
    """

    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        free_memory()

    return run
