"""Display formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(value: Column | str) -> Column:
    """Exactly one decimal, rounded half away from zero (30.25 gives '30.3')."""
    value = F.col(value) if isinstance(value, str) else value
    return F.format_string("%.1f", F.round(value, 1))


def thousands(value: Column | str) -> Column:
    """Truncate toward zero and group digits with commas ('65,996')."""
    value = F.col(value) if isinstance(value, str) else value
    whole = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return F.format_number(whole, 0)
