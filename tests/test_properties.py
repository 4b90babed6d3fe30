"""Property tests of count parsing and rounding against plain restatements of their rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from urbangrid.functions.numbers import round_half_up
from urbangrid.operators import census as CE

BLANK = " \t\r\n"


def expected(text):
    if text is None:
        return None
    plain = text.replace(",", "").strip(BLANK)
    if not re.fullmatch(r"[+-]?[0-9]+", plain):
        return None
    value = int(plain)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


# Made-up fragments of printed totals, joined at random into dirty count text.
pieces = st.sampled_from([" ", "\t", "\n", "\u00a0", ",", "-", "+", ".", "7", "12", "0",
                          "3,000", "999999999999", "(provisional)", "x"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_counts_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "total_pop string")
    got = [r["total_pop"] for r in CE.parse_counts(df).collect()]
    assert got == [expected(v) for v in values]


def test_rounding_equals_that_of_the_decimal_text(spark):
    halves = spark.range(-20_000, 20_000).select((F.col("id") / 2000).alias("x"))
    others = spark.range(20_000).select(((F.rand(5) - 0.5) * 360).alias("x"))
    odd = spark.createDataFrame([(x,) for x in (31.115, -0.001, -0.0, 1e300, float("nan"),
                                                float("inf"), None)], "x double")
    values = halves.union(others).union(odd)
    for decimals in (1, 2, 5):
        got, want = round_half_up("x", decimals), F.round("x", decimals)
        assert values.where(~got.cast("string").eqNullSafe(want.cast("string"))).isEmpty()
