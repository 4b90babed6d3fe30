"""Repeatable uniform draws keyed by row content.

``rand(seed)`` depends on how rows happen to be partitioned; a hash of the
row's key does not. Each operator passes its own tag so that two draws with
the same seed stay independent (the training split must not follow from the
sample that produced its rows).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform_draw(tag: str, seed: int, *keys: str | Column) -> Column:
    """A double in [0, 1) fixed by (tag, seed, key columns)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(f"{tag}:{seed}"), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)
