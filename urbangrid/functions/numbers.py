"""Numeric expressions: 32-bit thresholds, decimal rounding, text-to-count parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def above_f32(value: Column | str, threshold: float) -> Column:
    """``value > threshold`` for a float column, compared in 32-bit.

    The threshold is narrowed to float so a stored 0.1 does not pass a 0.1 cut,
    and NaN (which Spark orders above every number) and null are excluded.
    """
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & ~F.isnan(value) & (value > F.lit(float(threshold)).cast("float"))


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round half away from zero on the shortest decimal form of a double.

    Spark's ``round`` on doubles already works on the decimal text of the
    value, so 31.115 gives 31.12 even though its binary value lies below. That takes most
    of the time in a scan of all cells. Only values near the middle of two results need it;
    for all others the nearest whole multiple gives the same double.
    """
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    scale = float(10 ** decimals)
    scaled = value * F.lit(scale)
    plain = (F.abs(scaled) < F.lit(1e9)) & (
        F.abs(scaled - F.floor(scaled) - F.lit(0.5)) > F.lit(1e-4))
    return F.when(plain, F.floor(scaled + F.lit(0.5)) / F.lit(scale)).otherwise(
        F.round(value, decimals))


def growth_factor(rate: float, years: int) -> float:
    """Compound growth multiplier ``(1 + rate) ** years``."""
    return float((1.0 + rate) ** years)


# Outer characters a printed count may carry: spaces, tabs and line breaks.
_OUTER_BLANKS = "[ \\t\\r\\n]"
_WHOLE_NUMBER = f"^{_OUTER_BLANKS}*[+-]?[0-9]+{_OUTER_BLANKS}*$"


def parse_whole_number(text: Column | str) -> Column:
    """Printed count to ``bigint``: commas removed, outer blanks trimmed.

    Anything other than an optional sign and digits (decimals, trailing words,
    non-breaking spaces, dashes) and values beyond 64 bits give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    plain = F.regexp_replace(text, ",", "")
    trimmed = F.regexp_replace(plain, f"^{_OUTER_BLANKS}+|{_OUTER_BLANKS}+$", "")
    return F.when(plain.rlike(_WHOLE_NUMBER), trimmed.try_cast("bigint"))
