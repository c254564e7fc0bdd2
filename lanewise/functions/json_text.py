"""Strict JSON parsing with Spark's built-in parser.

By default, `from_json` accepts single quotes and NaN, ignores trailing content and does not distinguish the number 7
from the string "7". These helpers handle those cases while still parsing each input only once.

One parser limitation remains: input containing a number with more than 1,000 digits is rejected.
"""

from __future__ import annotations

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

_WHITE_SPACE = " \t\r\n"
_EMPTY_OBJECT_PATTERN = r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{STRING_CONTENT}")*+)(-?\d[\d.eE+-]*+)'
_SERIALIZED_DOUBLE_PATTERN = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
# Internal field names are randomized per process so that producers cannot spoof them.
_END, _ITEMS, _CORRUPT = (
    f"_{role}_{secrets.token_hex(8)}" for role in ("end", "items", "corrupt")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}


def with_json_object(
    df: DataFrame, text: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse `text` with `schema` into the struct column `output_col`; null unless it is exactly one JSON object.

    To detect trailing content, a sentinel field is inserted before the last brace. The parser only reaches it if
    that brace closes the first object.
    """
    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.rtrim(text, F.lit(_WHITE_SPACE))
    )
    # Slice as binary to avoid counting UTF-8 characters.
    unclosed = F.substring(trimmed.cast("binary"), 1, F.octet_length(trimmed) - 1).cast(
        "string"
    )
    with_sentinel = F.when(
        trimmed.endswith("}") & text.contains('"'),
        F.concat(unclosed, F.lit(f',"{_END}":""}}')),
    )
    with_sentinel = with_sentinel.when(
        text.rlike(_EMPTY_OBJECT_PATTERN), F.lit(f'{{"{_END}":""}}')
    )
    # The generator acts as an optimizer barrier, so downstream filters reuse the parsed value instead of reparsing.
    parsed_df = df.withColumn(
        output_col, F.explode(F.array(_parse_strict(with_sentinel, schema)))
    )
    return parsed_df.withColumn(
        output_col, F.when(_is_fully_parsed(F.col(output_col)), F.col(output_col))
    )


def is_json(text: Column) -> Column:
    """Check that `text` is exactly one JSON value: wrapped in an array, an appended sentinel must be at index 1."""
    wrapped = F.concat(
        F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',"{_END}"],"{_END}":""}}')
    )
    parsed = _parse_strict(wrapped, f"{_ITEMS} array<string>")
    return _is_fully_parsed(parsed) & F.get(parsed[_ITEMS], 1).eqNullSafe(_END)


def string_value(variant: Column) -> Column:
    """Return the value of `variant` if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def integer_value(variant: Column) -> Column:
    """Return the value of `variant` if it is a JSON integer, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def with_string_members(
    df: DataFrame, json_col: str, *names: str, printed: bool = False
) -> DataFrame:
    """Extract the named top-level string fields of `json_col` into columns, using '' for missing or non-string values.

    Set `printed` for JSON serialized by Spark's parser, which is valid and has no extra whitespace or escaped letters.
    Such input needs no revalidation, and no variants to distinguish strings from other types.
    """
    key_pattern = rf'"(?:{"|".join(map(re.escape, names))})"'
    # Variants reject objects with duplicate keys. Nested values are not strings anyway, so rename their keys to skip them.
    text = F.col(json_col)
    nested_field_pattern = rf"{key_pattern}(?=\s*:\s*[\[{{])"
    renamed = F.regexp_replace(text, nested_field_pattern, f'"{_ITEMS}"')
    values = [F.col("_members")[name] for name in names]
    if printed:
        # Slice as binary before searching to avoid counting UTF-8 characters.
        text = F.when(
            F.substr(text.cast("binary"), F.lit(2)).cast("string").contains("{"),
            renamed,
        ).otherwise(text)
        # Move non-string, non-null values to an empty key: "id":7 becomes "id":null,"":7.
        text = F.regexp_replace(text, f'":(?!["n])(?<={key_pattern}:)', '":null,"":')
        parsed_df = df.withColumn(
            "_members",
            F.from_json(text, ", ".join(f"`{name}` string" for name in names)),
        )
    else:
        text = F.when(F.locate("{", text, 2) > 0, renamed).otherwise(text)
        prepared_df = df.withColumn("_flat", F.explode(F.array(text)))
        parsed_df = with_json_object(
            prepared_df,
            F.col("_flat"),
            ", ".join(f"`{name}` variant" for name in names),
            "_members",
        )
        values = [string_value(value) for value in values]
    columns = {name: F.coalesce(value, F.lit("")) for name, value in zip(names, values)}
    return parsed_df.withColumns(columns).drop("_members", "_flat")


def preserve_number_literal(
    parsed_value: Column, text: Column, field_name: str
) -> Column:
    """Return `parsed_value`, the string parsed from top-level `field_name` of `text`, with its original digits.

    The parser round-trips fractional numbers through a double, which can make distinct IDs collide. Only potentially
    affected rows are reparsed, with their numbers quoted.
    """
    reparsed_value = F.get_json_object(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'), f"$.{field_name}"
    )
    return F.when(
        parsed_value.rlike(_SERIALIZED_DOUBLE_PATTERN), reparsed_value
    ).otherwise(parsed_value)


def _parse_strict(text: Column, schema: str) -> Column:
    return F.from_json(
        text, f"{schema}, {_END} string, {_CORRUPT} string", _STRICT_JSON_OPTIONS
    )


def _is_fully_parsed(parsed: Column) -> Column:
    return parsed[_END].isNotNull() & parsed[_CORRUPT].isNull()
