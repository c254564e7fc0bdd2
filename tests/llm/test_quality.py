"""Test base quality metrics against their definitions, and the divergence filter against labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import plans
from lanewise.llm.quality import DivergenceLimits, evaluate_quality, measure_text
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import collect_multiset, data_dir, make_df, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
FRAGMENTS = ["a ", "a ", "A ", "b\n", "\n", "\r", "\x0b", "\xa0", "\x1c", "😀#", "<|"]
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60))
def test_base_metrics_match_reference(fragments):
    text = "".join(fragments)
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for n in range(5)
    }
    assert measure_text(text.encode(), None)[:5] == (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


def test_rejects_language_outliers_even_when_duplicates_of_one_are_a_third_of_rows(
    spark,
):
    # Synthetic texts, deliberately corrupted.
    corrupted_texts = [
        generate_text(100, 200).upper(),
        generate_text(101, 200).replace(" ", "### "),
        " ".join(word for word in generate_text(102, 400).split() if len(word) > 4),
        " ".join(str(n * 7919) for n in range(200)),
    ]
    texts = (
        [generate_text(n, 15 + 10 * n) for n in range(60)]
        + corrupted_texts
        + corrupted_texts[1:2] * 30
    )
    quality_df = evaluate_quality(
        make_df(
            spark, DOCUMENTS_SCHEMA, [(n, text, "xx") for n, text in enumerate(texts)]
        )
    )
    assert sorted(collect_rows(quality_df, "doc_id", "base_failed", "kept")) == [
        (n, False, n < 60) for n in range(len(texts))
    ]


def test_character_distance_is_jensen_shannon_distance(spark):
    def make_text(letters: str) -> str:
        return "".join(f"{a}{b}{letters[0]} " for a in letters for b in letters)

    texts = [make_text("abcdefghij"[: 4 + n]) for n in range(5)] + [
        make_text("abcd").upper()
    ]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(n, text, None) for n, text in enumerate(texts)]
    )
    quality_df = evaluate_quality(docs_df, DivergenceLimits(min_characters=64))
    distances = [
        distance
        for _, distance in sorted(
            collect_rows(quality_df, "doc_id", "character_distance")
        )
    ]
    assert distances == pytest.approx([0] * 5 + [math.sqrt(0.75)], abs=1e-6)


def test_base_thresholds_divergence_guards_and_edge_cases(spark):
    def make_text_with_repeated_ngram(n_words: int) -> str:
        return (
            "a b c d e " + " ".join(f"w{n}" for n in range(n_words - 10)) + " a b c d e"
        )

    rows = [
        (1, "1 2 3 4 5 6 7 8 9", "aa"),
        (2, "1 2 3 4 5 6 7 8 9 0", "aa"),
        (2, "1 2 3 4 5 6 7 8 9 0", "aa"),
        (3, make_text_with_repeated_ngram(50), None),
        (4, make_text_with_repeated_ngram(49), None),
        (5, None, "bb"),
        (6, "", "bb"),
        (None, generate_text(0, 100_000), "cc"),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "kept n_words common counts words"
    )
    assert collect_multiset(
        evaluate_quality(docs_df),
        "doc_id",
        "n_words",
        "base_failed",
        "kept",
        "word_distance",
    ) == {
        (1, 9, True, False, None): 1,
        (2, 10, False, True, None): 2,
        (3, 50, False, True, None): 1,
        (4, 49, True, False, None): 1,
        (5, 0, True, False, None): 1,
        (6, 0, True, False, None): 1,
        (None, 100_000, False, True, None): 1,
    }
    assert evaluate_quality(docs_df.limit(0)).count() == 0


def test_quality_filter_agrees_with_corpus_labels(spark):
    input_dir = data_dir("sf0.1")
    labeled_df = plans.evaluate_document_quality(spark, input_dir).join(
        plans.read_corpus_table(spark, input_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(labeled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
