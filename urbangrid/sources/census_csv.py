"""Census sheets delivered as delimited text.

Every column is read as text (counts are parsed later, with their own rules),
padding inside values is kept, quoted fields may hold commas, quotes inside a
field are doubled, and an empty unquoted field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbangrid.sources.files import read_matching


# Only an empty unquoted field means null. Spark maps fields equal to its
# null text to null, and its default null text is the empty string, which a
# quoted empty field also yields; a control character never printed in a
# sheet keeps quoted empty values as empty strings.
_NO_NULL_TEXT = "\u0000"


# Tool folders that may sit beside the data and never hold census sheets.
SKIPPED_FOLDERS = ("venv", ".git")


def read_census_csv(spark: SparkSession, root: str, pattern: str = "*.csv",
                    exclude=SKIPPED_FOLDERS) -> DataFrame:
    """Read every census file below ``root`` matching ``pattern``; fail when none does."""
    return read_matching(
        spark, root, pattern, "csv", recursive=True, exclude=exclude,
        header="true", inferSchema="false", quote='"', escape='"',
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        multiLine="true", mode="FAILFAST", nullValue=_NO_NULL_TEXT)
