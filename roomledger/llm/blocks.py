"""Splitting large groups into blocks that separate tasks compare pair by pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_pairs(key: str, blocks: str) -> Column:
    """The tasks (low, high, side) of a row, if its group is cut into ``blocks`` blocks by the hash of ``key``.

    Every pair of blocks is a task, each block with itself too.  ``side`` is 1 for the
    rows of the higher of two different blocks.
    """
    own = f"pmod(xxhash64({key}), {blocks})"
    return F.expr(f"""transform(sequence(0, {blocks} - 1), other -> named_struct(
        'low', least(other, {own}), 'high', greatest(other, {own}), 'side', int({own} > other)))""")
