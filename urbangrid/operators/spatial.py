"""Exact nearest-centre search with an additive weight per centre.

For a point p the search finds the centre c with the least
``(p.lat - c.lat)^2 + (p.lon - c.lon)^2 + c.w``, ties to the smaller id, optionally leaving
out the point's own centre.

The centres form a tree of nested cells, each split 8 x 8, with the box of its centres and
the range of their weights. Points of the same fine cell go down the tree together: a node
stays open only if its least possible value is no more than the greatest possible value of
some other node. The few centres left are then compared with each point. Every level is a
join on the open nodes, so neither the tree nor a cell's points must fit into one task, and
the same search serves a dozen centres or millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.operators.layout import broadcast_if_small, materialize

#: Each level has 2^3 x 2^3 cells for one of the level above; positions have 30 bits.
SPLIT_BITS, POSITION_BITS = 3, 30
#: Cells are split further while any holds more centres than this.
LEAF_CENTRES = 32
#: Rows of centre lists that may be broadcast; each list holds a handful of centres.
BROADCAST_LISTS = 50_000
#: Centre lists up to this length are compared without a loop.
SHORT_LIST = 12


def nearest(rows, own: Column | None = None) -> Column:
    """``(v, id)`` of the nearest centre in an array of ``id, other, lat, lon, w``.

    ``other`` is another centre of the same place and weight, or the same id again.
    """
    def score(c: Column) -> Column:
        value = (F.col("lat") - c["lat"]) ** 2 + (F.col("lon") - c["lon"]) ** 2 + c["w"]
        number = c["id"] if own is None else F.when(c["id"] == own, c["other"]).otherwise(c["id"])
        return F.struct(value.alias("v"), number.alias("id"))

    found = F.transform(rows, score)
    return F.array_min(found if own is None else F.filter(found, lambda x: x["id"] != own))


def without_own(keyed_lists: DataFrame, own: str) -> DataFrame:
    """Leave only other centres than ``own`` in each ``_near``, and add their number ``_n_near``."""
    other = F.filter("_near", lambda c: F.when(c["id"] == F.col(own), c["other"]).otherwise(
        c["id"]) != F.col(own))
    return keyed_lists.withColumn("_near", other).withColumn("_n_near", F.size("_near"))


def least_value() -> Column:
    """The least value of the centres in ``_near``.

    Short lists are compared in compiled code, which array functions with lambdas never are.
    """
    def value(c: Column) -> Column:
        return (F.col("lat") - c["lat"]) ** 2 + (F.col("lon") - c["lon"]) ** 2 + c["w"]

    short = F.least(*[value(F.get("_near", F.lit(k))) for k in range(SHORT_LIST)])
    return F.when(F.col("_n_near") <= SHORT_LIST, short).otherwise(
        F.array_min(F.transform("_near", value)))


def inline_nearest(points: DataFrame, rows) -> DataFrame:
    """``best_id, best_value`` from a short list of centres (dicts with id, lat, lon, w)."""
    table = F.array(*[F.struct(
        F.lit(r["id"]).alias("id"), F.lit(r["id"]).alias("other"),
        *[F.lit(float(r[name])).alias(name) for name in ("lat", "lon", "w")]) for r in rows])
    return _with_best(points.withColumn("_near", table), None)


def nearest_weighted(points: DataFrame, centres: DataFrame, own: str | None = None) -> DataFrame:
    """Add ``best_id`` and ``best_value`` to every point.

    ``points`` needs ``lat`` and ``lon``; ``centres`` has columns ``id, lat, lon, w``. With
    ``own``, the centre whose id equals that point column is left out. Points without a
    position or an eligible centre get nulls; centres without a position are ignored.
    """
    points = materialize(points)
    keyed, lists, keys = reachable_centres(points, centres, own)
    lists = materialize(lists)
    joined = keyed.join(broadcast_if_small(lists, lists.count(), BROADCAST_LISTS), keys, "left")
    return _with_best(joined, own).select(*points.columns, "best_id", "best_value")


def _with_best(points: DataFrame, own: str | None) -> DataFrame:
    best = nearest(F.col("_near"), F.col(own) if own else None)
    return points.withColumn("_best", best).withColumn("best_id", F.col("_best.id")).withColumn(
        "best_value", F.col("_best.v")).drop("_best", "_near")


def reachable_centres(points: DataFrame, centres: DataFrame,
                      own: str | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """The points with cell keys, ``_near`` by those keys, and the keys' names.

    ``_near`` lists all centres that can be the nearest of some point with these keys.
    """
    places = materialize(_known(centres).groupBy("lat", "lon", "w").agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.max("id").alias("other")))
    frame = places.agg(F.count("*").alias("n"), *[f(c).alias(f"{name}_{c}") for c in ("lat", "lon")
                                                  for name, f in (("min", F.min), ("max", F.max))]
                       ).first()
    span = max((frame[f"max_{c}"] - frame[f"min_{c}"] for c in ("lat", "lon")), default=0.0) \
        if frame.n else 0.0

    def position(c: str) -> Column:
        share = (F.col(c) - F.lit(frame[f"min_{c}"] or 0.0)) / F.lit(span or 1.0)
        return F.floor(share * ((1 << POSITION_BITS) - 1))

    places = places.withColumns({"_x": position("lat"), "_y": position("lon")})
    levels = _tree(places, frame.n)
    fine = POSITION_BITS - SPLIT_BITS * (len(levels) - 1)
    keys = ["_x", "_y", *([own] if own else [])]
    keyed = points.withColumns({name: F.shiftright(position(c), fine)
                                for name, c in (("_x", "lat"), ("_y", "lon"))})
    units = materialize(_known(keyed).groupBy(*keys).agg(
        *[f(c).alias(f"{c}_{name}") for c in ("lat", "lon")
          for name, f in (("low", F.min), ("high", F.max))]))
    units = units.withColumn("node", F.struct(F.lit(0).cast("long").alias("x"),
                                              F.lit(0).cast("long").alias("y")))
    for nodes, rows in levels:
        units = _open_nodes(units, broadcast_if_small(nodes, rows), keys, own)
    centre = F.struct("id", "other", F.col("lat0").alias("lat"), F.col("lon0").alias("lon"),
                      F.col("w0").alias("w"))
    return keyed, units.groupBy(*keys).agg(F.collect_list(centre).alias("_near")), keys


def _known(rows: DataFrame) -> DataFrame:
    """Rows with a position; NaN counts as missing."""
    return rows.where("lat is not null and lon is not null and not isnan(lat) and not isnan(lon)")


def _tree(places: DataFrame, rows: int) -> list[tuple[DataFrame, int]]:
    """The nodes of each level below the root with their number, the centres last."""
    def cell(bits: int) -> Column:
        return F.struct(*[F.shiftright(c, bits).alias(k) for c, k in (("_x", "x"), ("_y", "y"))])

    levels, crowded, bits = [], rows, POSITION_BITS
    while not levels or crowded > LEAF_CENTRES and bits:
        bits -= SPLIT_BITS
        nodes = places.groupBy(cell(bits + SPLIT_BITS).alias("parent"), cell(bits).alias("cell")).agg(
            *[f(c).alias(f"{c}{k}") for c in ("lat", "lon", "w") for k, f in ((0, F.min), (1, F.max))],
            F.sum("n").alias("n"), F.min("id").alias("id"), F.max("other").alias("other"),
            F.count("*").alias("places"))
        found = nodes.agg(F.max("places").alias("most"), F.count("*").alias("n")).first()
        crowded = found.most or 0
        levels.append((nodes.drop("places"), found.n))
    leaves = places.select(
        cell(bits).alias("parent"), cell(bits).alias("cell"),
        *[F.col(c).alias(f"{c}{k}") for c in ("lat", "lon", "w") for k in (0, 1)],
        "n", "id", "other")
    return [*levels, (leaves, rows)]


def _open_nodes(units: DataFrame, nodes: DataFrame, keys: list[str], own: str | None) -> DataFrame:
    """The units with those children of their nodes that may hold a nearest centre."""
    found = units.select(*keys, "lat_low", "lat_high", "lon_low", "lon_high",
                         F.col("node").alias("parent")).join(nodes, "parent")
    if own:
        found = found.where((F.col("n") > 1) | (F.col("id") != F.col(own)))
    apart = [F.greatest(F.lit(0.0), F.col(f"{c}0") - F.col(f"{c}_high"),
                        F.col(f"{c}_low") - F.col(f"{c}1")) for c in ("lat", "lon")]
    reach = [F.greatest(F.col(f"{c}1") - F.col(f"{c}_low"), F.col(f"{c}_high") - F.col(f"{c}0"))
             for c in ("lat", "lon")]
    least = apart[0] ** 2 + apart[1] ** 2 + F.col("w0")
    most = reach[0] ** 2 + reach[1] ** 2 + F.col("w1")
    # The slack keeps ties that rounding would part.
    bound = F.min(most).over(Window.partitionBy(*keys))
    return found.withColumns({"_least": least, "_bound": bound}).where(
        F.col("_least") <= F.col("_bound") + F.abs("_bound") * 1e-9 + 1e-15).withColumn(
        "node", F.col("cell")).drop("parent", "cell", "_least", "_bound")
