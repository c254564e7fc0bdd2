"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing needs only their counts (Krell et al., "Efficient
Sequence Packing", 2021). The plan's size depends on the sequence length, not on the corpus size. Each piece is then
assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanewise.llm.batches import slice_batches, encode_utf8
from lanewise.llm.ordering import with_exclusive_prefix_sum
from lanewise.llm.staging import staged
from lanewise.llm.tokens import ID_TYPE, TextEncoder

SEQUENCE_LENGTH = 4096

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class SlotRange(NamedTuple):
    """Maps pieces of `length` with ranks in [`first_rank`, `end_rank`) to consecutive sequences, `each` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split documents longer than `sequence_length` into pieces.

    Output columns: doc_id, piece (zero-based), start (token offset in the document), length, and `ids` as little-endian
    uint32 values. A null or empty text yields one piece containing only `eos_id`. Duplicate rows and null ids are
    processed like any other row; other columns are ignored. The tokenizer file is read on the driver and broadcast.
    """
    # Each worker loads a broadcast once, so the encoder's word cache is reused across all tasks on that worker.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text("utf-8"), [])
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(*encoder_broadcast.value)
        for batch in slice_batches(batches, "text"):
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids += eos_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // bytes_per_id, sequence_length)
                ):
                    piece_bytes = ids[
                        start * bytes_per_id : (start + sequence_length) * bytes_per_id
                    ]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_bytes) // bytes_per_id,
                            piece_bytes,
                        )
                    )
            yield pa.record_batch(list(map(list, zip(*pieces))), schema=_PIECE_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def assign_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset` within that sequence, both zero-based and gapless.

    `pieces` must have doc_id, piece and a `length` from 1 to `sequence_length`; any other length, including null,
    raises ValueError. Pieces of equal length are ranked by a hash of doc_id and piece, so the result is independent of
    input order. Duplicate rows each get a slot. Other columns are preserved, and empty input gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    rank_keys = [
        F.col("length").cast("long"),
        F.xxhash64("doc_id", "piece").alias("turn"),
        "doc_id",
        "piece",
    ]
    keyed_pieces = staged(pieces.select(F.struct("*").alias("row"), *rank_keys))
    histogram = dict(keyed_pieces.groupBy("length").count().take(sequence_length + 1))
    plan = [
        slot_range._asdict() for slot_range in plan_slots(histogram, sequence_length)
    ]
    plan = spark.createDataFrame(
        pa.Table.from_pylist(
            plan, pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
        )
    )

    ranked = with_exclusive_prefix_sum(
        keyed_pieces, "length", ["turn", "doc_id", "piece"], F.lit(1), "rank"
    )
    assigned_pieces = ranked.join(F.broadcast(plan), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned_pieces.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, `ids`, and the pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.array_join(F.col("parts.ids").cast("array<string>"), "")
            .cast("binary")
            .alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def plan_slots(histogram: Mapping[int, int], sequence_length: int) -> list[SlotRange]:
    """Run best-fit-decreasing on a length histogram, using the same number of sequences as per-piece packing.

    Sequences with the same layout form a contiguous id range and are filled together. Each length creates at most two
    new ranges, and a sequence holds fewer than sqrt(2 * sequence_length) distinct lengths, which bounds the plan size.
    """
    if not all(
        length is not None and 0 < length <= sequence_length for length in histogram
    ):
        raise ValueError(f"every piece must have a length from 1 to {sequence_length}")
    # (free space, first sequence id, sequence count), sorted by free space. Starts with one empty sequence per piece.
    open_ranges = [(sequence_length, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        assigned = 0
        while assigned < count:
            free_space, first_seq, available = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            per_seq = min(free_space // length, count - assigned)
            used = min(available, (count - assigned) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    assigned,
                    assigned + used * per_seq,
                    first_seq,
                    per_seq,
                    sequence_length - free_space,
                )
            )
            assigned += used * per_seq
            insort(open_ranges, (free_space - per_seq * length, first_seq, used))
            if used < available:
                insort(open_ranges, (free_space, first_seq + used, available - used))
    return plan
