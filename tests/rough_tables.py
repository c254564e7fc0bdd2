"""Generate dirty copies of the input tables with extra nulls, duplicates, ties, and empty or edge-case strings.

All corruption is synthetic and exists only for testing.
"""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lanewise.sources.datasets import SCHEMAS

EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    'a,"b"',
    "line\nbreak\r\n",
    "back\\slash\\n",
    "\\N",
    "#x",
    "ÉLEVÉ",
    "￮",
    "😀",
)
EDGE_CASE_PAYLOADS = (
    '{"service": 7}',
    '{"service": ""}',
    '{"service": {"service": "basket-api"}}',
    '{"service": "basket-api"} trailing',
    "{'service': 'basket-api'}",
    ' { "servic\\u0065" : "basket\\u002dapi", "env": " PROD " }\n',
    '{"repo": " SHOP/search-api", "ticket_id": "7", "commit_sha": true}',
    '{"host": "BASKETAPI"}',
    '"service"',
)

# Table name -> (columns to inject nulls into, columns to inject edge-case strings into, whether to add duplicate rows).
_COLUMNS_TO_CORRUPT = {
    "parsed_events": (
        ["severity", "status", "message", "payload_json"],
        ["ns", "event_id", "severity", "status"],
        True,
    ),
    "lane_messages": (["body"], ["body"], False),
    "cdc_records": (["record_key", "body"], ["record_key"], False),
    "parsed_commits": (["ticket_id", "author"], ["ticket_id", "commit_sha"], True),
    "parsed_tickets": (["status", "service"], ["ticket_id", "ns", "service"], True),
    "ticket_texts": (["embedding"], [], False),
    "team_comments": ([], [], True),
    "surprisal_scores": ([], [], True),
    "dim_service": (
        ["team", "tier", "repo", "host_prefix"],
        ["team", "repo", "host_prefix"],
        False,
    ),
}


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    """Corrupt each table in `source_dir` and write it to `target_dir` as two Parquet files in random row order."""
    rng = random.Random(1)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        nullable_columns, text_columns, add_duplicates = _COLUMNS_TO_CORRUPT.get(
            name, ([], [], False)
        )
        rows = [
            _corrupt_row(row, nullable_columns, text_columns, rng)
            for row in table.to_pylist()
        ]
        if add_duplicates:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], table.schema),
                target_dir / f"{name}.parquet/{part}.parquet",
            )


def _corrupt_row(
    row: dict, nullable_columns: list[str], text_columns: list[str], rng: random.Random
) -> dict:
    if not nullable_columns:
        return row
    for column, value in row.items():
        # Truncate timestamps to the half hour to create ties and hit window and range boundaries exactly.
        if isinstance(value, datetime) and rng.random() < 0.3:
            row[column] = value.replace(
                minute=value.minute // 30 * 30, second=0, microsecond=0
            )
        elif column in nullable_columns and rng.random() < 0.03:
            row[column] = None
        elif column in text_columns and rng.random() < 0.03:
            row[column] = rng.choice(EDGE_CASE_STRINGS)
        elif column == "payload_json" and rng.random() < 0.05:
            row[column] = rng.choice(EDGE_CASE_PAYLOADS)
    return row
