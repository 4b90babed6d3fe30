"""Seeded sampling that does not depend on partitioning.

Every draw is a hash of (operator tag, seed, row key) mapped to [0, 1), so a
row's fate is fixed by its content. Different operators use different tags:
the training split is independent of the sample that produced its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.functions.draws import uniform_draw
from urbangrid.operators.cells import PIXEL_KEY
from urbangrid.operators.selection import first_n

_DRAW = "_draw"


def random_first_n(df: DataFrame, n: int, seed: int, tag: str,
                   key: Sequence[str] = tuple(PIXEL_KEY), materialized: bool = False) -> DataFrame:
    """``min(n, rows)`` distinct rows, each n-subset equally likely."""
    drawn = df.withColumn(_DRAW, uniform_draw(tag, seed, *key))
    return first_n(drawn, n, [_DRAW, *key], materialized=materialized).drop(_DRAW)


def capped_sample(df: DataFrame, n: int = 3_000_000, seed: int = 42,
                  key: Sequence[str] = tuple(PIXEL_KEY)) -> DataFrame:
    """At most ``n`` rows drawn uniformly without replacement; all when fewer."""
    return random_first_n(df, n, seed, "capped_sample", key)


def assign_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                 key: Sequence[str] = tuple(PIXEL_KEY)) -> DataFrame:
    """Add ``split`` = 'train' or 'test', each row independently."""
    train_share = float(weights[0]) / float(sum(weights))
    draw = uniform_draw("train_test_split", seed, *key)
    return df.withColumn("split", F.when(draw < F.lit(train_share), "train").otherwise("test"))


def bernoulli_sample(df: DataFrame, fraction: float = 0.05, seed: int = 42,
                     key: Sequence[str] = tuple(PIXEL_KEY)) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.filter(uniform_draw("bernoulli_sample", seed, *key) < F.lit(float(fraction)))
