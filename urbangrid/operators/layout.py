"""Stored intermediate tables, size-checked broadcasts and repeatable partition layouts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.session import checkpoint_root


def canonical_layout(df: DataFrame, order: Sequence[str], rows_per_partition: int = 128_000,
                     rows: int | None = None) -> DataFrame:
    """Hash-partition on ``order`` and sort inside each partition.

    MLlib samples per partition (k-means initialisation, forest bootstrap and
    binning), so a fit is repeatable only when every partition holds the same
    rows in the same order. Hash placement and an in-partition sort give that
    whatever the input layout; the partition count follows the row count.
    """
    rows = df.count() if rows is None else rows
    parts = max(1, -(-rows // rows_per_partition))
    return df.repartition(parts, *order).sortWithinPartitions(*order)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and read it from there.

    Operators that scan their input several times (histogram passes, a count
    before a fit) would otherwise recompute the whole upstream plan, from the
    raw pixel scan on, for every pass. A reliable checkpoint also survives the
    loss of the executors that computed it.
    """
    return df.checkpoint(eager=True)


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as a compressed Parquet table in a folder of its own.

    Suited to wide or large intermediate tables: they take a fraction of a checkpoint's
    space, and later steps read only the columns they use. Column names must differ in
    more than case. Unlike a checkpoint, the folder stays until the user clears it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Most rows of a small side that may be broadcast (a few tens of MB of summaries).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when its known row count is at most ``limit``.

    Beyond the limit the join stays a shuffle join, where adaptive execution
    splits skewed partitions; a broadcast of an unbounded table is never forced.
    """
    return F.broadcast(df) if rows <= limit else df
