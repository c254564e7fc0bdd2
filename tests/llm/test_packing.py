"""Test the packing plan against per-chunk best-fit, and packed sequences against the tokenizer's ids."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm import plans, tokens
from lanewise.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_sequences,
    plan_slots,
)
from lanewise.llm.tokens import TextEncoder
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.support import collect_multiset, data_dir, make_df, collect_rows

FRAGMENTS = [
    *" \t\n\x0b\xa0\x1c\x01 '.,!1aΣİ漢😀\u0301",
    "word",
    "'s",
    "'re",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = plans.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            n for n, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_fills(placements: list[tuple[int, int, int]]) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@pytest.fixture(scope="module", params=[plans.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TextEncoder(Path(path).read_text("utf-8"), []), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=2,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    with mock.patch.object(tokens, "MAX_CACHED_WORDS", 200):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts, pa.binary())[1:])
        ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
    ]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + n // slots.each,
            slots.first_offset + n % slots.each * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 24)
        for n in range(slots.end_rank - slots.first_rank)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_contiguous_fills(placements) == compute_best_fit_fills(
        list(Counter(histogram).elements()), 24
    )


def test_plan_stays_small_for_a_trillion_chunks():
    assert (
        len(
            plan_slots(
                {length: 10**11 // length + length for length in range(1, 4097)}, 4096
            )
        )
        < 100_000
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = (
        [generate_text(n, 3 * n) for n in range(40)]
        + [None, "a " * 63, "a " * 64, generate_text(99, 3000)]
        + ["same"] * 60
    )
    assigned_df = assign_sequences(
        tokenize_and_split(documents(spark, texts), get_tokenizer_path(), 1, 64), 64
    )
    sequences = dict(
        collect_rows(assemble_sequences(assigned_df), "sequence_id", "ids")
    )
    token_ids = defaultdict(list)
    for doc_id, chunk_index, start, length, sequence_id, offset in sorted(
        collect_rows(assigned_df.drop("ids"))
    ):
        assert start == len(token_ids[doc_id]) == 64 * chunk_index
        token_ids[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert list(token_ids.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    chunks_df = make_df(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, 3)] * 5 + [(None, 0, 2)] * 2,
    )
    chunks_df = add_conflicting_columns(chunks_df, "offset rank turn row each")
    assigned_df = assign_sequences(chunks_df, 8)
    assert get_contiguous_fills(
        collect_rows(assigned_df, "sequence_id", "offset", "length")
    ) == [3, 8, 8]
    assert collect_multiset(assigned_df, "rank") == {("extra",): 7}
    assert (
        assign_sequences(
            tokenize_and_split(documents(spark, []), get_tokenizer_path(), 1)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        assign_sequences(chunks_df, 2)


def test_documents_table_layout_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in collect_rows(
        plans.read_corpus_table(spark, input_dir, "documents"), "doc_id", "text"
    ):
        token_ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    rows = collect_rows(plans.pack_documents(spark, input_dir))
    assert sorted(row[:5] for row in rows) == sorted(expected)
    fills = get_contiguous_fills(
        [
            (sequence_id, offset, length)
            for _, _, _, length, _, sequence_id, offset in rows
        ]
    )
    assert fills == compute_best_fit_fills(
        [length for _, _, _, length, _ in expected], 4096
    )
