"""Stage collected rows as CSV files while the warehouse is unreachable, and read them back losslessly.

Null is written as ``\\N``. In string columns, characters that could be mistaken for the null marker or a line
ending are percent-encoded. This keeps every record on one line, so Spark can split large files across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from quotemill.functions.numbers import finite_or_null
from quotemill.schemas import ddl

_ESCAPES = (("%", "%25"), ("\\", "%5C"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00"))
_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_staged_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder of CSV files with headers. Fails if the folder already exists."""
    encoded_columns = {
        name: _apply_replacements(name, _ESCAPES)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    df.withColumns(encoded_columns).write.options(**_OPTIONS).csv(folder)


def read_staged_csv(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read staged files with the declared schema. Malformed dates and numbers, NaN and infinities become null."""
    df = (
        spark.read.schema(ddl(columns))
        .options(**_OPTIONS, mode="PERMISSIVE")
        .csv(folder)
    )
    unescapes = [(code, character) for character, code in reversed(_ESCAPES)]
    string_cols = {
        name: _apply_replacements(name, unescapes)
        for name, dtype in columns.items()
        if dtype == "string"
    }
    double_cols = {
        name: finite_or_null(name)
        for name, dtype in columns.items()
        if dtype == "double"
    }
    return df.withColumns({**string_cols, **double_cols})


def _apply_replacements(
    column_name: str, replacements: Iterable[tuple[str, str]]
) -> Column:
    text = col(column_name)
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
