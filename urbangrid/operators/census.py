"""Census sheet: tidy names, parse counts, derive the sex split, sum and project.

Every function takes the sheet as read (all text) or after ``parse_counts``.
Aggregations are global or per administrative code; Spark combines them
map-side, so a province holding half of the units costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.functions.numbers import growth_factor, parse_whole_number

MALE = "Total_male_population"
FEMALE = "Total_female_population"
# Administrative levels of the roll-up and the code column that keys each.
LEVELS = [("district", "admin2_pcode"), ("province", "admin1_pcode"),
          ("country", "admin0_pcode")]


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from every column name; rows are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def parse_counts(df: DataFrame, columns=("total_pop",)) -> DataFrame:
    """Printed counts to ``bigint``; unreadable values become null."""
    return df.withColumns({c: parse_whole_number(c) for c in columns if c in df.columns})


def sex_split(df: DataFrame, male: float = 0.51, female: float = 0.49,
              total: str = "total_pop") -> DataFrame:
    """Male and female population as doubles.

    With neither column present both come from the total by the ratios; with one present
    the other is the total minus it; with both, they are kept. Printed counts are parsed
    like totals, and unreadable ones become null.
    """
    t = F.col(total).cast("double")
    given = {c: (parse_whole_number(c) if dict(df.dtypes)[c] == "string" else F.col(c))
             .cast("double") for c in (MALE, FEMALE) if c in df.columns}
    if not given:
        return df.withColumns({MALE: t * F.lit(male), FEMALE: t * F.lit(female)})
    return df.withColumns({c: given[c] if c in given else t - next(iter(given.values()))
                           for c in (MALE, FEMALE)})


def census_totals(split: DataFrame, total: str = "total_pop") -> DataFrame:
    """Country sums of total, male and female population; nulls skipped."""
    return split.agg(F.sum(total).cast("bigint").alias("total_pop"),
                     F.sum(MALE).alias("male_pop"), F.sum(FEMALE).alias("female_pop"))


def project_totals(totals: DataFrame, rate: float = 0.024, years: int = 5) -> DataFrame:
    """Three rows (total, male, female): actual and projected, both truncated.

    The projection grows the unrounded sum, so the sexes need not add up to
    the total.
    """
    factor = F.lit(growth_factor(rate, years))

    def row(metric, exact, value):
        return F.struct(F.lit(metric).alias("metric"), exact.alias("actual"), value.alias("v"))

    long = totals.select(F.explode(F.array(
        row("total", F.col("total_pop").cast("bigint"), F.col("total_pop").cast("double")),
        row("male", F.floor("male_pop").cast("bigint"), F.col("male_pop")),
        row("female", F.floor("female_pop").cast("bigint"), F.col("female_pop")))).alias("m"))
    return long.select(F.col("m.metric").alias("metric"),
                       F.col("m.actual").alias("actual_2017"),
                       F.floor(F.col("m.v") * factor).cast("bigint").alias("projected_2022"))


def admin_rollup(parsed: DataFrame, rate: float = 0.024, years: int = 5,
                 levels=LEVELS) -> DataFrame:
    """Units, population and projection per district, province and country."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(code).alias("code")) for level, code in levels
    ])).alias("p")
    long = parsed.select(pairs, "total_pop").select("p.level", "p.code", "total_pop")
    agg = (long.filter(F.col("code").isNotNull()).groupBy("level", "code")
           .agg(F.count(F.lit(1)).alias("units"), F.sum("total_pop").alias("population")))
    factor = F.lit(growth_factor(rate, years))
    return agg.withColumn("projected_2022",
                          F.floor(F.col("population").cast("double") * factor).cast("bigint"))


def validation_reasons(census: DataFrame, total: str = "total_pop") -> DataFrame:
    """Rows whose total does not parse, with ``reason``.

    'blank_row' when every column is null, 'missing_total' for a null, empty,
    blank or '-' total, 'unparsable_total' for anything else that fails.
    """
    all_null = F.lit(True)
    for c in census.columns:
        all_null = all_null & F.col(c).isNull()
    stripped = F.regexp_replace(F.regexp_replace(F.col(total), ",", ""),
                                "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")
    parsed = parse_whole_number(total)
    reason = (F.when(all_null, "blank_row")
              .when(F.col(total).isNull() | (stripped == "") | (stripped == "-"), "missing_total")
              .otherwise("unparsable_total"))
    return census.filter(parsed.isNull()).withColumn("reason", reason)
