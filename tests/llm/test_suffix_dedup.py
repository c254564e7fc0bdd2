"""Test substring deduplication against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import plans
from lanewise.llm.anchors import find_anchors
from lanewise.llm.string_sort import sort_strings
from lanewise.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.support import collect_multiset, data_dir, make_df, collect_rows


def deduplicate_brute_force(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        encoded[i : i + window]
        for encoded in encoded_texts
        for i in range(len(encoded) - window + 1)
    )
    results = []
    for encoded in encoded_texts:
        duplicate_mask = bytearray(len(encoded))
        for i in range(len(encoded) - window + 1):
            if counts[encoded[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(encoded, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], kept_bytes)
        )
    return results


def run_suffix_dedup(spark, texts, window, **size_limits):
    rows = sorted(
        collect_rows(
            remove_repeats(documents(spark, texts), window, **size_limits),
            "doc_id",
            "spans",
            "kept",
        )
    )
    return [
        ([(span["start"], span["end"]) for span in spans], kept_bytes)
        for _, spans, kept_bytes in rows
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=20).map(bytes),
        min_size=1,
        max_size=40,
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_lengths(strings):
    order, lcp_lengths = sort_strings(pa.array(strings, pa.binary()))
    expected = sorted(strings)
    assert [strings[n] for n in order] == expected
    assert lcp_lengths[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


@pytest.mark.parametrize("window", [1, 7, 200])
def test_each_window_has_one_anchor_and_equal_windows_share_anchor_offset(window):
    texts = [
        generate_text(1, 9000).encode(),
        b"a" * 500,
        (generate_text(2, 40) + generate_text(1, 9000)).encode(),
        b"z" * window,
    ]
    concatenated = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    anchors = find_anchors(concatenated, sizes, window)
    offsets, starts = {}, []
    for anchor_pos, start, end in zip(anchors.place, anchors.start, anchors.end):
        for i in range(start, end - window + 1):
            starts.append(i)
            assert (
                offsets.setdefault(concatenated[i : i + window], anchor_pos - i)
                == anchor_pos - i
            )
    ends = np.cumsum(sizes)
    assert starts == [
        i for end, size in zip(ends, sizes) for i in range(end - size, end - window + 1)
    ]


def test_repeat_detection_at_minimum_length_boundary(spark):
    passage = generate_text(0, 100).encode("ascii", "ignore").decode()
    texts = [
        f"A{passage[:200]}B",
        f"C{passage[:200]}D",
        f"E{passage[250:449]}F",
        f"G{passage[250:449]}H",
        "x" * 200,
        "y" * 201,
        "é" + "漢" * 67 + "à",
        "©" + "漢" * 67 + "á",
        None,
        "",
    ]
    result = run_suffix_dedup(spark, texts, 200)
    assert result == deduplicate_brute_force(texts, 200)
    assert [kept_bytes for _, kept_bytes in result[:2]] == [b"AB", b"CD"]
    assert [len(spans) for spans, _ in result] == [1, 1, 0, 0, 0, 1, 1, 1, 0, 0]


def test_kept_text_drops_partial_utf8_characters(spark):
    result_df = remove_repeats(
        documents(spark, ["ü\ufffdé-same-😀ñ", "x©-same-😁y", None]), 6
    )
    assert [
        text for _, text in sorted(collect_rows(result_df, "doc_id", "kept_text"))
    ] == ["ü\ufffdñ", "xy", ""]


@pytest.mark.parametrize(
    "window, alphabet", [(12, "ab"), (7, "a\0é"), (25, "aaaaaaaaab")]
)
def test_finds_matches_across_bucket_boundaries(spark, window, alphabet):
    rng = random.Random(window)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 70))) for _ in range(20)]
    assert run_suffix_dedup(
        spark, texts, window, bucket_suffixes=7, segment_bytes=16
    ) == deduplicate_brute_force(texts, window)


def test_handles_high_frequency_passage_and_long_text(spark):
    line = generate_text(1, 24)
    passage = generate_text(2, 70)
    texts = [
        f"{generate_text(n % 40, 9)} {line} {generate_text(100 + n % 47, 9)}{passage[n % 3 :]}{n}"
        for n in range(120)
    ]
    texts += [
        f"{generate_text(200 + n // 2, 20)} {line} {generate_text(300 + n, 20)}"
        for n in range(80)
    ]
    texts += [generate_text(3, 30_000) + passage + "ab" * 3000]
    assert run_suffix_dedup(
        spark, texts, 200, bucket_suffixes=40, segment_bytes=5000
    ) == deduplicate_brute_force(texts, 200)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "abcdefgh"),
        (1, "abcdefgh"),
        (1, "12345678"),
        (None, "12345678"),
        (2, "zabcdefz"),
    ]
    rows += [(None, "y345678y"), (None, "no repeat"), (1, "nor is this")]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "spans kept row checksum offset start",
    )
    assert collect_multiset(
        remove_repeats(docs_df, 6), "doc_id", "kept", "checksum"
    ) == {
        (1, b"", "extra"): 3,
        (1, b"nor is this", "extra"): 1,
        (None, b"", "extra"): 1,
        (None, b"yy", "extra"): 1,
        (None, b"no repeat", "extra"): 1,
        (2, b"zz", "extra"): 1,
    }
    assert remove_repeats(docs_df.limit(0)).count() == 0


def test_handles_skewed_string_and_null_ids(spark):
    texts = [
        f"{generate_text(n, 40)} {generate_text(1000 + n % 70, 40)}" for n in range(120)
    ]
    ids = [[None, "unknown", f"page-{n}"][n % 3] for n in range(120)]
    result_df = remove_repeats(
        make_df(spark, "doc_id string, text string", zip(ids, texts))
    )
    assert collect_multiset(result_df, "doc_id", "kept") == Counter(
        zip(ids, (kept_bytes for _, kept_bytes in deduplicate_brute_force(texts, 200)))
    )


def test_documents_table_summary_matches_reference(spark):
    input_dir = data_dir("sf0.001")
    ids, texts = zip(
        *collect_rows(
            plans.read_corpus_table(spark, input_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, deduplicate_brute_force(texts, 200)
        )
    ]
    assert sorted(
        collect_rows(plans.summarize_repeated_passages(spark, input_dir))
    ) == sorted(expected)
