"""Test SimHash clustering against bit-by-bit reference fingerprints and an all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import plans
from lanewise.llm.components import find_connected_components
from lanewise.llm.simhash import (
    find_similar_fingerprints,
    deduplicate_by_simhash,
    fingerprint,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    generate_text,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import collect_multiset, data_dir, make_df, collect_rows


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@settings(deadline=None)
@given(st.text("aAbÉé \n\x0c\xa0", max_size=40))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"word " * 200_000) % 2**64 == reference_simhash(
        "word word word"
    )


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_hamming_ball_search_yields_same_components_as_all_pairs(spark, radius):
    rng = random.Random(radius)
    values = {0}
    while len(values) < 120:
        flipped_bits = rng.sample([*range(14), 62, 63], rng.randint(1, radius + 3))
        values.add(rng.choice(sorted(values)) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted(value - 2**64 * (value >> 63) for value in values)
    pairs = collect_rows(
        find_similar_fingerprints(
            make_df(spark, "fingerprint long", zip(values)), radius
        )
    )
    true_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]
    assert len(pairs) == len(set(pairs)) and set(pairs) <= set(true_pairs)
    assert reference_connected_components(
        values, pairs
    ) == reference_connected_components(values, true_pairs)
    assert (
        1
        < len(set(reference_connected_components(values, pairs).values()))
        < len(values)
    )


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(0).sample(range(-99, 99), 60)
    edges = [*zip(nodes[:40], nodes[1:40]), *((nodes[40], node) for node in nodes[40:])]
    components_df = find_connected_components(
        make_df(spark, "a long, b long", edges).repartition(4), links_per_task=10
    )
    roots = reference_connected_components(nodes, edges)
    assert dict(collect_rows(components_df)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_handles_edge_cases_and_many_duplicates(spark):
    text = generate_text(0, 50)
    rows = [
        (5, None),
        (3, ""),
        (4, " \n"),
        (7, "two words"),
        (7, "two words"),
        (None, "TWO  words"),
        (None, "alone"),
    ]
    rows += [(100 + n, text) for n in range(500)]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "fingerprint component_id root row leads",
    )
    expected = {
        (5, 3): 1,
        (3, 3): 1,
        (4, 3): 1,
        (7, 7): 2,
        (None, 7): 1,
        (None, None): 1,
    }
    assert collect_multiset(
        cluster_by_simhash(docs_df), "doc_id", "component_id"
    ) == expected | {(100 + n, 100): 1 for n in range(500)}
    deduplicated_df = deduplicate_by_simhash(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "root") == {
        (doc_id, "extra"): 1 for doc_id in (3, 7, 100, None)
    }
    assert deduplicate_by_simhash(docs_df.limit(0)).count() == 0


def test_keeps_one_row_per_cluster_when_different_texts_share_an_id(spark):
    a, b, c = sorted(generate_text(seed, 50) for seed in range(3))
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(1, c), (2, c), (2, a), (2, b), (2, f"{b} "), (3, a)],
    )
    assert sorted(collect_rows(deduplicate_by_simhash(docs_df))) == [
        (1, c),
        (2, a),
        (2, f"{b} "),
    ]


def test_keeps_one_row_for_cluster_with_only_null_ids(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(None, a), (None, f"{a} "), (None, b), (None, f"{c} "), (1, c)],
    )
    assert collect_multiset(deduplicate_by_simhash(docs_df)) == {
        (None, f"{a} "): 1,
        (None, b): 1,
        (1, c): 1,
    }


def test_documents_table_clusters_match_reference(spark):
    input_dir = data_dir("sf0.001")
    texts = collect_rows(
        plans.read_corpus_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        collect_rows(plans.find_near_duplicate_texts(spark, input_dir))
    ) == sorted(expected)
