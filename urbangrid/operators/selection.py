"""Exact first-n selection without a global sort or a single-task merge.

``orderBy(...).limit(n)`` keeps ``n`` rows per partition and merges them in
one task, which grows with the partition count; a full sort shuffles every
row. Here the cut is found from histograms instead: each pass aggregates the
still-undecided rows into a fixed number of buckets of the leading order
column (map-side combined, so a partition emits at most one row per bucket),
keeps the buckets wholly below the cut, and narrows to the one bucket that
holds it. Once the undecided rows are at most about as many as the wanted
ones, both are stored, and the exact boundary row is found among them by a
bounded top-k. The rest of the input is never written. Only bucket counts and
one boundary row reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.operators.layout import materialize


def _lex_le(cols: Sequence[str], values: Sequence) -> Column:
    """Row tuple ``cols`` is lexicographically at most ``values``."""
    expr = F.col(cols[-1]) <= F.lit(values[-1])
    for name, value in zip(reversed(cols[:-1]), reversed(values[:-1])):
        expr = (F.col(name) < F.lit(value)) | ((F.col(name) == F.lit(value)) & expr)
    return expr


def first_n(df: DataFrame, n: int, order: Sequence[str], *, final_rows: int | None = None,
            buckets: int = 16_384, materialized: bool = False) -> DataFrame:
    """The ``n`` rows of ``df`` that come first in ascending ``order``.

    ``order`` must identify rows (end it with a unique key) and hold no nulls.
    For descending order, pass a negated column. Returns all rows when there
    are at most ``n``. The result does not depend on how ``df`` is partitioned.
    ``df`` is computed once per pass, so it must give the same rows each time. At most
    ``n + final_rows`` rows are checkpointed (``final_rows`` is ``n``, at least 1,000,
    by default), and none if ``materialized`` says that ``df`` already is.
    """
    cols = list(order)
    final_rows = max(n, 1_000) if final_rows is None else final_rows
    if n <= 0:
        return df.limit(0)
    first = df.agg(F.count(F.lit(1)).alias("rows"), F.min(cols[0]).alias("lo"),
                   F.max(cols[0]).alias("hi")).first()
    if first["rows"] <= n:
        return df
    certain = F.lit(False)
    boundary = F.lit(True)
    need, remaining, level = n, first["rows"], 0
    lo, hi = first["lo"], first["hi"]
    while remaining > final_rows:
        name = cols[level]
        if lo == hi:
            boundary = boundary & (F.col(name) == F.lit(lo))
            level += 1
            if level == len(cols):
                raise ValueError("order columns do not identify rows")
            nxt = df.filter(boundary).agg(F.min(cols[level]).alias("lo"),
                                          F.max(cols[level]).alias("hi")).first()
            lo, hi = nxt["lo"], nxt["hi"]
            continue
        width = (float(hi) - float(lo)) / buckets
        if width > 0.0 and width == width:
            bucket = F.least(F.floor((F.col(name) - F.lit(float(lo))) / F.lit(width))
                             .cast("long"), F.lit(buckets - 1).cast("long"))
        else:
            # The range is too narrow to divide; split the lowest value off.
            bucket = F.when(F.col(name) == F.lit(lo), F.lit(0)).otherwise(F.lit(1)).cast("long")
        hist = sorted(df.filter(boundary).groupBy(bucket.alias("b"))
                      .agg(F.count(F.lit(1)).alias("c"), F.min(name).alias("lo"),
                           F.max(name).alias("hi")).collect(), key=lambda r: r["b"])
        below = 0
        for row in hist:
            if below + row["c"] >= need:
                break
            below += row["c"]
        certain = certain | (boundary & (bucket < F.lit(row["b"])))
        boundary = boundary & (bucket == F.lit(row["b"]))
        need -= below
        remaining, lo, hi = row["c"], row["lo"], row["hi"]
    if not materialized:
        df = materialize(df.filter(certain | boundary))
    last = (df.filter(boundary).orderBy(*cols).select(*cols)
            .offset(need - 1).limit(1).first())
    return df.filter(certain | (boundary & _lex_le(cols, [last[c] for c in cols])))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      range_rows: int = 1_000_000) -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order).

    The table is cut into ranges of about ``range_rows`` rows, each range is
    numbered on its own, and the ranges' sizes give the offsets. The ranged
    table is checkpointed so that both uses see the same ranges.
    """
    order = list(order)
    df = materialize(df)
    rows = df.count()
    parts = max(1, -(-rows // range_rows))
    ranged = (df.repartitionByRange(parts, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = sorted((r["_part"], r["c"]) for r in
                   ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    numbered = ranged.join(F.broadcast(offset_df), "_part").withColumn(
        name, (F.row_number().over(Window.partitionBy("_part").orderBy(*order))
               + F.col("_offset")).cast("int"))
    return numbered.drop("_part", "_offset")
