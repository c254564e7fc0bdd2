"""Exact substring deduplication using a distributed, sparse suffix array.

Shuffling every suffix would multiply the corpus size by the window length, so only suffixes at anchors are sorted (see
`anchors`). Each is stored as its anchor prefix (`lead`), the bytes `after` it and the reversed bytes `before` it,
limited to the range that its windows cover.

1. Drop suffixes whose anchor prefix occurs only once in the corpus, since they cannot be part of a repeat.
2. Range-partition the rest by their leading bytes, using sampled bounds. Ties are broken by corpus position to avoid
   skew: a passage shared by a third of all documents is spread over many buckets.
3. Sort each bucket with multikey quicksort and find repeated windows from the longest common prefix (LCP) of adjacent
   suffixes.
4. Resolve matches across buckets. Only a window that shares its prefix with the first or last suffix of its bucket can
   match across the boundary. One representative of each such window goes to a second sort by the bytes before the
   anchor prefix and, if it is on a boundary there too, to a direct comparison.

Hashes are only used to select anchors and prune suffixes. Every match is verified on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.anchors import Anchors, find_anchors, anchor_prefix_length
from lanewise.llm.batches import lengths, slice_batches, encode_utf8
from lanewise.llm.staging import staged
from lanewise.llm.string_sort import sort_strings
from lanewise.operators.skew import lookup_join

MIN_REPEAT_BYTES = 200
BUCKET_SUFFIXES = 100_000
SEGMENT_BYTES = 1 << 20

# A row is either a candidate suffix or, if its string columns are null, a confirmed repeated range.
_LOCATION_COLUMNS = ("owner", "checksum", "start", "end")
_STRING_COLUMNS = ("lead", "before", "after")
_SUFFIX_SCHEMA = "owner long, checksum long, start long, end long, lead binary, before binary, after binary"
# Matches a truncated UTF-8 sequence at the start or end of a string decoded as one character per byte.
_PARTIAL_UTF8_PATTERN = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Remove from each `text` every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Adds or replaces
    `spans` (the maximal removed UTF-8 byte ranges as sorted (start, end) pairs), `kept` (the remaining bytes) and
    `kept_text` (the remaining text, without characters split by a span boundary). Other columns are preserved.
    `bucket_suffixes` and `segment_bytes` only limit per-task memory.

    Null text is treated as empty. Duplicate rows count as repeats of each other and are all returned. Rows with a
    duplicate or null `doc_id` are processed like any other. Empty input produces an empty result.
    """
    ranges = _find_repeated_ranges(docs, min_bytes, bucket_suffixes, segment_bytes)
    text_spans = ranges.groupBy("owner", "checksum").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    df = docs.drop("spans", "kept", "kept_text").select(
        F.struct("*").alias("row"), *_text_keys()
    )
    df = lookup_join(df, staged(text_spans), ["owner", "checksum"])
    df = df.withColumns(
        {
            "spans": F.sort_array(F.coalesce("spans", F.array())),
            "bytes": encode_utf8("row.text"),
        }
    )

    text = F.col("bytes")
    gap_starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
    gap_ends = F.array_append(F.col("spans.start"), F.length(text).cast("long"))

    def concat_gaps(transform: Callable[[Column], Column]) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            return transform(F.substring(text, start + 1, end - start)).cast("string")

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), "")

    kept_text = F.when(F.size("spans") == 0, text.cast("string")).otherwise(
        concat_gaps(_trim_partial_utf8)
    )
    df = df.withColumns(
        {"kept": concat_gaps(lambda gap: gap).cast("binary"), "kept_text": kept_text}
    )
    return df.select("row.*", "spans", "kept", "kept_text")


def _text_keys() -> tuple[Column, Column]:
    """Return the two hash columns that form a text's join key. `owner` depends on both `doc_id` and the text."""
    text = encode_utf8("text")
    return F.xxhash64(F.length(text), "doc_id", text).alias("owner"), F.xxhash64(
        text
    ).alias("checksum")


def _trim_partial_utf8(part: Column) -> Column:
    return F.encode(
        F.regexp_replace(
            F.decode(part, _SINGLE_BYTE_CHARSET), _PARTIAL_UTF8_PATTERN, ""
        ),
        _SINGLE_BYTE_CHARSET,
    )


def _find_repeated_ranges(
    docs: DataFrame, window: int, bucket_suffixes: int, segment_bytes: int
) -> DataFrame:
    """Return the maximal byte ranges of each text that are covered by repeated windows."""
    if window < 1:
        raise ValueError("a repeat must be at least one byte long")
    segments = _split_into_segments(docs, window, segment_bytes)
    candidates = segments.join(
        _find_unique_prefixes(segments, window), ["owner", "offset"], "left"
    )
    passes = [
        staged(
            candidates.mapInArrow(
                partial(_extract_candidate_suffixes, window=window), _SUFFIX_SCHEMA
            )
        )
    ]
    for near, far in (("after", "before"), ("before", "after")):
        suffixes = passes[-1].where(F.col("lead").isNotNull())
        n_buckets = max(
            suffixes.count() // bucket_suffixes + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        # Spark samples the range bounds only once, so a retried task sees the same partitioning.
        buckets = suffixes.repartitionByRange(n_buckets, "lead", near, "owner", "start")
        passes.append(
            staged(
                buckets.mapInArrow(
                    partial(_compare_bucket, window=window, near=near, far=far),
                    _SUFFIX_SCHEMA,
                )
            )
        )
    range_dfs = [
        df.where(F.col("lead").isNull()).select(*_LOCATION_COLUMNS) for df in passes
    ]
    return _merge_ranges(
        reduce(
            DataFrame.union, range_dfs, _compare_boundary_suffixes(passes[-1], window)
        )
    )


def _split_into_segments(docs: DataFrame, window: int, segment_bytes: int) -> DataFrame:
    """Split texts into size-limited segments that overlap so that each window is fully contained in exactly one."""
    texts = docs.select(*_text_keys(), encode_utf8("text").alias("text")).where(
        F.length("text") >= window
    )
    offsets = F.sequence(F.lit(0), F.length("text") - window, F.lit(segment_bytes))
    segments = texts.withColumn("offset", F.explode(offsets))
    return segments.withColumn(
        "text",
        F.substring("text", F.col("offset") + 1, F.lit(segment_bytes + window - 1)),
    )


def _iter_anchor_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, bytes, Anchors]]:
    for segments in slice_batches(batches, "text"):
        buffer = b"".join(segments["text"].to_pylist())
        yield segments, buffer, find_anchors(buffer, lengths(segments["text"]), window)


def _find_unique_prefixes(segments: DataFrame, window: int) -> DataFrame:
    """Return, for each segment, the anchor prefix hashes that occur only once in the corpus."""
    keys = ["owner", "offset"]

    def extract_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, anchors in _iter_anchor_batches(batches, window):
            yield batch.select(keys).take(anchors.text).append_column(
                "lead", pa.array(anchors.lead_hash)
            )

    prefix_hashes = segments.drop("checksum").mapInArrow(
        extract_hashes, "owner long, offset int, lead long"
    )
    counts = prefix_hashes.groupBy("lead").agg(
        *(F.min(key).alias(key) for key in keys), F.count("*").alias("n")
    )
    return staged(
        counts.where("n = 1")
        .groupBy(keys)
        .agg(F.collect_list("lead").alias("unique_leads"))
    )


def _extract_candidate_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate suffixes, deduplicated per batch, and the repeated ranges that those duplicates confirm."""
    prefix_len = anchor_prefix_length(window)
    for segments, buffer, anchors in _iter_anchor_batches(batches, window):
        is_unique = pc.is_in(anchors.lead_hash, segments["unique_leads"].flatten())
        anchors = anchors.where(~is_unique.to_numpy(zero_copy_only=False))
        seen: dict[bytes, int] = {}
        ranges = enumerate(zip(anchors.start, anchors.end))
        first_idx = np.fromiter(
            (seen.setdefault(buffer[start:end], i) for i, (start, end) in ranges),
            np.int64,
        )
        counts = np.bincount(first_idx, minlength=len(first_idx))
        yield _as_ranges(
            _places(
                segments,
                _merge_overlapping_anchors(anchors.where(counts[first_idx] > 1)),
            )
        )

        distinct_anchors = anchors.where(counts > 0)
        splits = list(
            zip(seen, (distinct_anchors.place - distinct_anchors.start).tolist())
        )
        yield _with_strings(
            _places(segments, distinct_anchors),
            lead=[text[offset : offset + prefix_len] for text, offset in splits],
            before=[text[:offset][::-1] for text, offset in splits],
            after=[text[offset + prefix_len :] for text, offset in splits],
        )


def _merge_overlapping_anchors(anchors: Anchors) -> Anchors:
    """Merge each run of overlapping ranges into its first anchor, extended to the end of the run."""
    is_run_start = anchors.start >= np.append(0, anchors.end)[:-1]
    return anchors.where(is_run_start)._replace(
        end=anchors.end[np.roll(is_run_start, -1)]
    )


def _places(segments: pa.RecordBatch, anchors: Anchors) -> pa.RecordBatch:
    """Return the anchors' ranges as byte offsets from the start of their documents."""
    sizes = lengths(segments["text"])
    shift = (segments["offset"].to_numpy() - (np.cumsum(sizes) - sizes))[anchors.text]
    keys = segments.select(["owner", "checksum"]).take(anchors.text)
    return pa.record_batch(
        [*keys.columns, anchors.start + shift, anchors.end + shift],
        list(_LOCATION_COLUMNS),
    )


def _compare_bucket(
    batches: Iterable[pa.RecordBatch], window: int, near: str, far: str
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges and boundary suffixes of one bucket, range-partitioned by (`lead`, `near`).

    A window consists of the anchor prefix, `extent` bytes from the near side and the remainder from the far side.
    Two windows are equal if, in both sort orders, their suffixes are in the same run of sufficiently long LCPs.
    """
    if not (bucket_batches := list(batches)):
        return
    prefix_len = anchor_prefix_length(window)
    context_len = window - prefix_len
    table = pa.Table.from_batches(bucket_batches)
    order, near_lcp = sort_strings(
        pc.binary_join_element_wise(table["lead"], table[near], b"")
    )
    far_order, far_lcp = sort_strings(table[far])
    far_rank = np.argsort(far_order)[order]
    near_size = lengths(table[near])[order]
    far_size = lengths(table[far])[order]

    # Track the [min, max] extent of each suffix's flagged windows; min > max means there are none.
    repeated, on_boundary = np.tile([context_len + 1, -1], (2, table.num_rows, 1))
    for extent in range(context_len + 1):
        near_run = np.cumsum(near_lcp < prefix_len + extent)
        far_run = np.cumsum(far_lcp < context_len - extent)
        valid_idx = np.flatnonzero(
            (near_size >= extent) & (far_size >= context_len - extent)
        )
        window_keys = (
            near_run[valid_idx] * (table.num_rows + 1) + far_run[far_rank[valid_idx]]
        )
        _, first_idx, inverse, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        boundary_idx = valid_idx[first_idx][
            np.isin(near_run[valid_idx[first_idx]], near_run[[0, -1]])
        ]
        for extents, idx in (
            (repeated, order[valid_idx[counts[inverse] > 1]]),
            (on_boundary, order[boundary_idx]),
        ):
            extents[idx, 0] = np.minimum(extents[idx, 0], extent)
            extents[idx, 1] = extent

    yield _as_ranges(
        _trim_ranges(table, {near: repeated[:, 1], far: context_len - repeated[:, 0]})
    )
    sizes = {near: on_boundary[:, 1], far: context_len - on_boundary[:, 0]}
    mask = sizes[near] >= 0
    boundary_rows = table.filter(mask)
    sides = {
        side: [
            text[:n]
            for text, n in zip(boundary_rows[side].to_pylist(), sizes[side][mask])
        ]
        for side in sizes
    }
    yield _with_strings(
        _trim_ranges(table, sizes), lead=boundary_rows["lead"].combine_chunks(), **sides
    )


def _trim_ranges(table: pa.Table, sizes: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Return suffix locations with both sides trimmed to `sizes`, dropping rows with negative sizes."""
    start = table["start"].to_numpy() + lengths(table["before"]) - sizes["before"]
    end = table["end"].to_numpy() - lengths(table["after"]) + sizes["after"]
    locations = pa.record_batch(
        [table["owner"].to_numpy(), table["checksum"].to_numpy(), start, end],
        list(_LOCATION_COLUMNS),
    )
    return locations.filter(sizes["after"] >= 0)


def _with_strings(
    locations: pa.RecordBatch, **strings: Iterable[bytes]
) -> pa.RecordBatch:
    columns = [pa.array(strings[name], pa.binary()) for name in _STRING_COLUMNS]
    return pa.record_batch(
        [*locations.select(_LOCATION_COLUMNS).columns, *columns],
        [*_LOCATION_COLUMNS, *_STRING_COLUMNS],
    )


def _as_ranges(locations: pa.RecordBatch) -> pa.RecordBatch:
    return _with_strings(
        locations,
        **dict.fromkeys(_STRING_COLUMNS, pa.nulls(locations.num_rows, pa.binary())),
    )


def _compare_boundary_suffixes(suffixes: DataFrame, window: int) -> DataFrame:
    """Find repeated windows by directly comparing the remaining boundary suffixes (only a few per bucket)."""
    context_len = window - anchor_prefix_length(window)
    extents = F.sequence(context_len - F.length("before"), F.length("after"))
    windows = suffixes.where(F.col("lead").isNotNull()).withColumn(
        "reach", F.explode(extents)
    )
    before_len = context_len - F.col("reach")
    by_content = Window.partitionBy(
        "lead",
        F.substring("after", 1, F.col("reach")),
        F.substring("before", 1, before_len),
    )
    start = F.col("start") + F.length("before") - before_len
    repeated = windows.withColumn("n", F.count("*").over(by_content)).where("n > 1")
    return repeated.select(
        "owner", "checksum", start.alias("start"), (start + window).alias("end")
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each text."""
    window_spec = Window.partitionBy("owner", "checksum").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = ranges.distinct().withColumn("after_gap", F.col("start") > prev_max_end)
    runs = gaps.withColumn("run", F.count_if("after_gap").over(window_spec))
    return runs.groupBy("owner", "checksum", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
