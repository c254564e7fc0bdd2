"""Test toxicity scoring on held-out rows and on term interactions that a linear model cannot learn."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lanewise.llm import plans
from lanewise.llm.factorization import FactorizationMachine
from lanewise.llm.toxicity import fit_toxicity, hash_terms, score_toxicity
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, make_df, collect_rows

# Synthetic XOR labels: each word is toxic for one fictional group and non-toxic for the other.
WORD_PAIR_LABELS = {
    ("gnomes", "tiny"): 1,
    ("gnomes", "huge"): 0,
    ("giants", "tiny"): 0,
    ("giants", "huge"): 1,
}


def labels(spark, label_rows):
    return make_df(spark, "doc_id long, toxic int", label_rows)


@pytest.fixture(scope="module")
def paired(spark):
    cases = list(WORD_PAIR_LABELS.items()) * 150
    docs_df = documents(
        spark,
        [
            f"{group} {generate_text(n, 6)} {word}"
            for n, ((group, word), _) in enumerate(cases)
        ],
    )
    return docs_df, [(n, toxic) for n, (_, toxic) in enumerate(cases)]


def test_factorization_machine_sums_pairwise_dot_products():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(6, 3)))
    terms = [0, 2, 3, 5]
    interaction_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(terms, 2)
    )
    expected = 1 / (1 + np.exp(1 - model.weights[terms].sum() - interaction_sum))
    assert model.probability(np.array(terms)) == pytest.approx(expected)


def test_learns_interactions_where_linear_model_fails(spark, paired):
    docs_df, label_rows = paired

    def compute_held_out_accuracy(rank: int) -> float:
        model = fit_toxicity(docs_df, labels(spark, label_rows[:400]), rank=rank)
        predictions = dict(
            collect_rows(score_toxicity(docs_df, model), "doc_id", "predicted")
        )
        return np.mean(
            [predictions[doc_id] == toxic for doc_id, toxic in label_rows[400:]]
        )

    assert compute_held_out_accuracy(rank=8) > 0.98
    assert compute_held_out_accuracy(rank=0) < 0.7


def test_learns_interactions_with_large_vocabulary_and_detects_them_in_long_texts(
    spark,
):
    cases = list(WORD_PAIR_LABELS.items()) * 800
    n_train = 3000
    lengths = [40] * (len(cases) - 100) + [2000] * 100
    texts = [
        f"{group} {generate_text(n, lengths[n])} {word}"
        for n, ((group, word), _) in enumerate(cases)
    ]
    feature_counts = Counter(
        feature
        for text in texts[:n_train]
        for feature in hash_terms(text.encode()).tolist()
    )
    assert sum(n > 1 for n in feature_counts.values()) > 20_000

    docs_df = documents(spark, texts)
    label_rows = [(n, toxic) for n, (_, toxic) in enumerate(cases)]
    model = fit_toxicity(docs_df, labels(spark, label_rows[:n_train]))
    predictions = dict(
        collect_rows(score_toxicity(docs_df, model), "doc_id", "predicted")
    )
    assert (
        np.mean(
            [predictions[doc_id] == toxic for doc_id, toxic in label_rows[n_train:]]
        )
        > 0.98
    )


def test_generalizes_to_unseen_form_of_known_word(spark):
    # The forms of "grümbl" are placeholders for a toxic term.
    suffixes = ["er", "ers", "ing", "ed"]
    texts = [
        generate_text(n, 8) + f" grümbl{suffixes[n % 4]}" * (n % 5 == 0)
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, texts),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(200)]),
    )
    unseen_df = documents(
        spark,
        [f"{generate_text(500, 8)} {word}" for word in ("Grümblesome", "grün", "gr")],
    )
    assert dict(
        collect_rows(score_toxicity(unseen_df, model), "doc_id", "predicted")
    ) == {0: 1, 1: 0, 2: 0}


def test_recall_and_precision_on_held_out_corpus_documents(spark):
    input_dir = data_dir("sf0.1")
    true_labels = dict(
        collect_rows(
            plans.read_corpus_table(spark, input_dir, "labels"), "doc_id", "toxic"
        )
    )
    rows = collect_rows(plans.score_document_toxicity(spark, input_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in rows
    )
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.8
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9


def test_handles_edge_cases_and_toxic_term_at_end_of_long_text(spark):
    # "grumbler" is a placeholder for a toxic term.
    rows = [(n, generate_text(n, 8) + " grumbler" * (n % 5 == 0)) for n in range(100)]
    label_rows = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "quiet " * 300_000 + "GRUMBLER!"),
        (None, "grumbler"),
        rows[0],
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "score predicted toxic terms"
    )
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels(spark, label_rows), max_training_rows=80)
    )
    predictions = dict(collect_rows(scored_df, "doc_id", "predicted"))
    assert [predictions[doc_id] for doc_id in (0, 1, 100, 101, 102, None)] == [
        1,
        0,
        0,
        0,
        1,
        1,
    ]
    assert scored_df.count() == len(rows)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_assigns_constant_low_score_without_labels(spark):
    docs_df = documents(spark, ["one text", None])
    model = fit_toxicity(docs_df.limit(0), labels(spark, []))
    assert (
        collect_rows(score_toxicity(docs_df, model), "score", "predicted")
        == [(pytest.approx(0.1), 0)] * 2
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0
