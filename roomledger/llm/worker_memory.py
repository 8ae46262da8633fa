"""Giving memory back between tasks.

Spark keeps Python workers for later tasks.  What one task freed stays with its worker, as
the C library and Arrow hold on to it, and counts against the executor while other workers
run.  So tasks over texts hand it back when they end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

# Smaller groups aren't worth the time.
LARGE_GROUP = 4_000_000


def release() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def frugal(run: Callable) -> Callable:
    """``run`` for ``mapInArrow``, releasing memory at the end of each task."""
    @wraps(run)
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release()
    return released


def frugal_group(run: Callable) -> Callable:
    """``run`` for ``applyInArrow``, releasing memory after each large group."""
    def released(table: pa.Table) -> pa.Table:
        try:
            return run(table)
        finally:
            if table.nbytes > LARGE_GROUP:
                release()
    return released
