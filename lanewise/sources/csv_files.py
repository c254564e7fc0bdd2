"""Headerless CSV reader and writer that round-trip values losslessly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_OPTIONS = {
    "header": "false",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
# Only needed on write: Spark parses this format by default, and does so faster without an explicit pattern.
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Characters escaped on write. This keeps each row on one line, so large files are splittable across tasks, and
# prevents string values from being misread as the null marker or a byte order mark.
_ESCAPES = {"\\": "\\x5c", "\n": "\\n", "\r": "\\r", "\0": "\\0", "\ufeff": "\\ufeff"}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV to the new directory `path`. Sort order is preserved across files in filename order."""
    escaped_df = rows.withColumns(
        {name: _escape(F.col(name)) for name in _text_columns(rows)}
    )
    # Quote single-column output, or a blank value would be skipped as an empty line.
    escaped_df.write.options(
        **_OPTIONS, timestampFormat=_TIME_FORMAT, quoteAll=len(rows.columns) == 1
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`, failing on any line that does not match `schema`."""
    df = spark.read.schema(schema).options(**_OPTIONS, mode="FAILFAST").csv(path)
    return df.withColumns({name: _unescape(F.col(name)) for name in _text_columns(df)})


def _text_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def _escape(column: Column) -> Column:
    escaped = column
    for char, escape_seq in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(escape_seq))
    return escaped


def _unescape(column: Column) -> Column:
    unescaped = column
    for char, escape_seq in reversed(_ESCAPES.items()):
        unescaped = F.replace(unescaped, F.lit(escape_seq), F.lit(char))
    return F.when(column.contains("\\"), unescaped).otherwise(column)
