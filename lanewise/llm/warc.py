"""Read and write `.warc.zst` web archives compressed with a shared Zstandard dictionary.

Each record is a separate frame, which allows random access by offset. Small frames compress poorly on their own, so a
dictionary trained on the records and stored in a skippable frame at the start of each file recovers most of the loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanewise.llm.batches import SLICE_BYTES, slice_batches, encode_utf8
from lanewise.llm.staging import staged
from lanewise.llm.warc_format import (
    DICTIONARY_MAGIC,
    format_message,
    format_record,
    parse_message,
    parse_record,
    read_frames,
    sha1_digest,
    skippable_frame,
)
from lanewise.operators.skew import lookup_join

ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 110 << 10
SAMPLE_BYTES = 32 << 20
EXTENSION = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MIN_TRAINING_SAMPLES = 32
_PIECE_BYTES = 64 << 10
# Upper bound on the header size of a response record, excluding its URL.
_HEADER_BYTES = 512
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> None:
    """Write a record per row of `pages` (page_id, url, html) into archives of about `archive_bytes` in a new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a response and
    the others as revisits that refer to it. The dictionary is trained on at most `SAMPLE_BYTES` of records, sampled
    uniformly from distinct payloads of all sizes. Records are timestamped with `captured_at`, which defaults to now.

    Null HTML becomes an empty payload. Invalid URI characters are percent-encoded, and a null or empty URL becomes
    'about:blank'. Duplicate rows are written as identical records. A row with a null id is always a response and is
    never referenced by a revisit. Other columns are ignored, and empty input produces a folder with no archives.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payloads = rows.groupBy("content", F.length("payload").alias("size"))
    payloads = staged(
        payloads.agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    duplicates = payloads.where(
        (F.col("copies") > 1) & (F.col("size") >= min_revisit_bytes)
    ).select("content", "original")

    dictionary = _train_dictionary(rows, payloads, date, level)
    pack = partial(
        _pack_archives,
        dictionary=dictionary,
        date=date,
        archive_bytes=archive_bytes,
        level=level,
    )
    archives = (
        lookup_join(rows, staged(duplicates), ["content"])
        .drop("content")
        .mapInArrow(pack, "archive binary")
    )
    _write_files(archives, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the `.warc.zst` files in `folder`. Each task loads one file at a time.

    Columns: page_id, url, record_type, payload (null for a revisit), payload_bytes and payload_digest (both for the
    full payload), refers_to, and the record's location (archive, offset, frame_bytes). The job fails if a file is
    corrupt or a payload does not match its declared SHA-1.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        _unpack_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _train_dictionary(
    rows: DataFrame, payloads: DataFrame, date: str, level: int
) -> bytes:
    records = [
        _build_warcinfo_record(date, 0),
        *(_build_page_record(chunk, date) for chunk in _sample_pieces(rows, payloads)),
    ]
    # The trainer fails with too few samples, so repeat them for very small crawls.
    records *= _MIN_TRAINING_SAMPLES // len(records) + 1
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, records, k=256, d=8, level=level
    ).as_bytes()


def _sample_pieces(rows: DataFrame, payloads: DataFrame) -> list[dict]:
    """Sample chunks of the distinct payloads in hash order, up to a total record size of `SAMPLE_BYTES`.

    Sampling by chunk lets any part of a large page be selected, even if the whole page exceeds the budget.
    """
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(_PIECE_BYTES)
    )
    chunks = payloads.select(
        "content", "size", "original.*", F.explode(offsets).alias("start")
    )
    # Percent-encoding can triple the length of a URL.
    header_bytes = _HEADER_BYTES + 3 * F.length(encode_utf8("url"))
    size = header_bytes + F.least(F.col("size") - F.col("start"), F.lit(_PIECE_BYTES))
    sort_key = F.xxhash64("content", "start")
    chunks = chunks.select(
        "content",
        F.col("page_id").alias("owner"),
        "start",
        size.alias("cost"),
        sort_key.alias("draw"),
    )
    candidates = (
        chunks.orderBy("draw")
        .limit(SAMPLE_BYTES // _HEADER_BYTES)
        .toArrow()
        .sort_by("draw")
    )
    selected = rows.sparkSession.createDataFrame(
        candidates[: (candidates["cost"].to_numpy().cumsum() <= SAMPLE_BYTES).sum()]
    )

    pages = rows.join(F.broadcast(selected), "content").where(
        F.col("page_id").eqNullSafe(F.col("owner"))
    )
    sample = pages.withColumn(
        "payload", F.substring("payload", F.col("start") + 1, _PIECE_BYTES)
    )
    sample = sample.select("draw", "page_id", "url", "payload").dropDuplicates(["draw"])
    return sample.toArrow().sort_by("draw").to_pylist()


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page.get("original")
    digest = sha1_digest(payload)
    is_revisit = original is not None and page["page_id"] not in (
        None,
        original["page_id"],
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return format_record(
        headers,
        format_message("HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload),
    )


def _build_warcinfo_record(date: str, archive_key: object) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, archive_key),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: lanewise\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_id(*parts: object) -> str:
    """Derive a deterministic id from a record's content, so a revisit can reference a record from another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _as_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_SAFE_CHARS)


def _pack_archives(
    batches: Iterable[pa.RecordBatch],
    dictionary: bytes,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Compress pages into archives and yield the content of each archive file as one row."""
    dict_frame = skippable_frame(
        zstandard.ZstdCompressor(write_checksum=True).compress(dictionary),
        DICTIONARY_MAGIC,
    )
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    records = (
        _build_page_record(page, date)
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_record in records:
        archive = bytearray(
            dict_frame
            + compressor.compress(
                _build_warcinfo_record(date, sha1_digest(first_record))
            )
        )
        archive += compressor.compress(first_record)
        while len(archive) < archive_bytes and (record := next(records, None)):
            archive += compressor.compress(record)
        yield pa.record_batch({"archive": pa.array([archive], pa.binary())})


def _write_files(archives: DataFrame, folder: str) -> None:
    """Write each row as a file using Spark's text writer, which commits each task once on any file system.

    The writer always appends a line separator, so each archive ends with an empty skippable frame whose last byte
    serves as that separator.
    """
    trailer = skippable_frame(b"")
    content = archives.select(F.concat("archive", F.lit(trailer[:-1])).cast("string"))
    content.write.options(maxRecordsPerFile=1).text(
        folder, compression="none", lineSep=trailer[-1:].decode()
    )

    spark = archives.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(folder)):
        name = status.getPath().getName()
        if name.endswith(".txt") and status.getLen():
            if not fs.rename(
                status.getPath(),
                hadoop_path(folder, name.removesuffix(".txt") + EXTENSION),
            ):
                raise OSError(f"could not give {name} in {folder} its final name")


def _unpack_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, frame_bytes, record in read_frames(content.as_py()):
                headers, block = parse_record(record)
                if headers["warc-type"] in ("response", "revisit"):
                    rows.append(
                        _record_to_row(headers, block)
                        | dict(archive=path, offset=offset, frame_bytes=frame_bytes)
                    )
                    buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = parse_message(block)
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers["warc-type"] == "revisit":
        fields = {
            "payload_bytes": _parse_optional_int(http_headers.get("content-length")),
            "payload_digest": digest,
        }
    else:
        fields = {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_digest(payload),
        }
        if algorithm == "sha1" and digest != fields["payload_digest"]:
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its digest"
            )
    return fields | {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
    }


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
