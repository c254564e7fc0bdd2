"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 4 << 20


def encode_utf8(text: Column | str) -> Column:
    """Encode `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def map_texts(
    func: Callable[..., object],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func` to UTF-8 encoded `text` and `extra_cols` in an Arrow UDF, converting one row to Python at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def for_each_text(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(for_each_text, spark_type)(encode_utf8(text), *extra_cols)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty slices containing at most `SLICE_BYTES` of `text_col`, plus one row."""
    for batch in batches:
        sizes = lengths(batch[text_col])
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace into binary tokens. Leading or trailing whitespace yields an empty token."""
    return pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string())).cast(
        pa.list_(pa.binary())
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
