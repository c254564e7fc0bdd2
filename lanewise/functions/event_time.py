"""Event timestamp parsing for the supported source formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported formats. Each must match the entire string. Year 0 is invalid, although a cast accepts it.
_YEAR = r"(?!0000)\d{4}"
_ISO_TIME = rf"^{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_UTC = rf"{_ISO_TIME}Z?\z"
_ISO_OFFSET = rf"{_ISO_TIME}[+-]\d\d:\d\d\z"
_DATE_ONLY = rf"^{_YEAR}-\d\d-\d\d\z"
_EPOCH_SECONDS = r"^\d{10}\z"
_COMPACT = rf"^({_YEAR})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
_DAY_FIRST = rf"^(\d\d)/(\d\d)/({_YEAR}) (\d\d:\d\d:\d\d)\z"
_HTTP_DATE = rf"^[A-Za-z]{{3}}, (\d\d) [A-Z][a-z][a-z] ({_YEAR}) (\d\d:\d\d:\d\d) GMT\z"
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


def parse_event_time(
    raw_time: Column | str, keep_millis: Column | None = None
) -> Column:
    """Parse `raw_time` as a timestamp, truncated to seconds unless `keep_millis` is true; return null if invalid.

    Accepts ISO 8601 and SQL timestamps, date-only strings, ten-digit epoch seconds, `yyyyMMddHHmmss`,
    `dd/MM/yyyy HH:mm:ss` and HTTP dates. Values without a time zone are treated as UTC. Date strings are normalized
    to ISO 8601 with an explicit zone first, since a plain cast would parse `12:00:00` as today in the session zone.
    """
    text = F.trim(raw_time)
    local_datetime = F.substring(text, 1, 19)
    if keep_millis is not None:
        local_datetime = F.concat_ws(
            "",
            local_datetime,
            F.when(keep_millis, F.regexp_extract(text, r"\.\d{1,3}", 0)),
        )
    month = F.find_in_set(F.substring(text, 9, 3), F.lit(_MONTHS))
    iso_string = (
        F.when(text.rlike(_ISO_UTC), F.concat(local_datetime, F.lit("Z")))
        .when(
            text.rlike(_ISO_OFFSET), F.concat(local_datetime, F.substring(text, -6, 6))
        )
        .when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(_COMPACT), F.regexp_replace(text, _COMPACT, "$1-$2-$3T$4:$5:$6Z")
        )
        .when(
            text.rlike(_DAY_FIRST), F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1T$4Z")
        )
        .when(
            text.rlike(_HTTP_DATE),
            F.regexp_replace(
                text, _HTTP_DATE, F.format_string("$2-%02d-$1T$3Z", month)
            ),
        )
    )
    return F.coalesce(
        iso_string.try_cast("timestamp_ltz"),
        F.when(
            text.rlike(_EPOCH_SECONDS), F.timestamp_seconds(text.try_cast("bigint"))
        ),
    )
