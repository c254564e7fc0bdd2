"""Tests for hierarchical budgets and document sampling, against hand-computed values and a sequential reference."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from lanewise.llm import plans
from lanewise.llm.budgets import Mixture, compute_leaf_budgets, allocate_budgets
from lanewise.llm.mixing import mix_sources
from tests.llm.corpus import get_physical_plan, add_conflicting_columns
from tests.support import collect_multiset, data_dir, make_df, collect_rows

A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "de", "c")
D = ("books", "en", "d")
UNIFORM_MIXTURE = Mixture(total_tokens=800)


def collect_leaf_budgets(spark, supply, mixture):
    leaves_df = make_df(
        spark,
        "leaf array<string>, tokens long",
        [(list(leaf), n) for leaf, n in supply.items()],
    )
    return {
        tuple(leaf): budget
        for leaf, budget in collect_rows(
            compute_leaf_budgets(leaves_df, mixture), "leaf", "budget"
        )
    }


def compute_exact_shares(
    budget: int, siblings: dict[int, tuple[int, int]]
) -> dict[int, Fraction]:
    """Split `budget` by weight across `siblings` (node -> (weight, capacity)), redistributing any excess over capacity."""
    tokens_per_weight = Fraction(
        budget, sum(weight for weight, _ in siblings.values()) or 1
    )
    for node, (weight, capacity) in siblings.items():
        if capacity <= tokens_per_weight * weight:
            remaining = {
                other: params for other, params in siblings.items() if other != node
            }
            return {node: capacity} | compute_exact_shares(budget - capacity, remaining)
    return {node: tokens_per_weight * weight for node, (weight, _) in siblings.items()}


@pytest.mark.parametrize(
    "supply, expected",
    [
        ((999, 999, 999, 999), (100, 100, 200, 400)),
        ((10, 999, 999, 999), (10, 190, 200, 400)),
        ((10, 40, 999, 999), (10, 40, 350, 400)),
        ((10, 40, 50, 999), (10, 40, 50, 700)),
        ((10, 40, 50, 0), (10, 40, 50, 0)),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark, supply, expected
):
    assert collect_leaf_budgets(
        spark, dict(zip((A, B, C, D), supply)), UNIFORM_MIXTURE
    ) == dict(zip((A, B, C, D), expected))


def test_applies_weights_overrides_and_max_epochs(spark):
    mixture = replace(
        UNIFORM_MIXTURE,
        weights={"domain": {"web": 3}, "lang": {"de": 0}},
        overrides={A: 2},
        max_epochs=2.5,
    )
    assert collect_leaf_budgets(spark, {A: 100, B: 999, C: 999, D: 999}, mixture) == {
        A: 250,
        B: 350,
        C: 0,
        D: 200,
    }
    with pytest.raises(ValueError):
        Mixture(weights={"lang": {"en": -1}})


def test_sibling_budgets_sum_exactly_and_are_within_one_token_of_exact_shares(spark):
    rng, rows, expected = random.Random(0), [], []
    for parent in range(3000):
        max_capacity, max_weight = rng.choice([(5, 2), (50, 9), (10**14, 10**9)])
        nodes = range(10 * parent, 10 * parent + rng.randint(1, 9))
        siblings = {
            node: (rng.randint(1, max_weight), rng.randint(0, max_capacity))
            for node in nodes
        }
        parent_budget = rng.randint(0, 4 * max_capacity)
        rows += [
            (node, parent, parent_budget, *params) for node, params in siblings.items()
        ]
        expected.append(compute_exact_shares(parent_budget, siblings))
    nodes_df = make_df(
        spark, "node long, parent long, to_share long, weight long, capacity long", rows
    )
    budgets = dict(collect_rows(allocate_budgets(nodes_df)))
    for shares in expected:
        assert sum(budgets[node] for node in shares) == sum(shares.values())
        assert all(abs(budgets[node] - share) < 1 for node, share in shares.items())


@pytest.mark.parametrize("total", [0, 7, 9001, 10**12])
def test_budgets_sum_to_total_and_respect_capacity(spark, total):
    rng = random.Random(total)
    supply = {
        leaf: rng.randint(0, 50)
        for leaf in rng.sample(list(product([*"stuvwxy", None], repeat=3)), 250)
    }
    mixture = Mixture(
        weights={"lang": {"x": 1 / 3, None: 5}}, total_tokens=total, max_epochs=2
    )
    budgets = collect_leaf_budgets(spark, supply, mixture)
    assert sum(budgets.values()) == min(total, 2 * sum(supply.values()))
    assert all(0 <= budgets[leaf] <= 2 * tokens for leaf, tokens in supply.items())


def test_scales_to_250k_sources_under_one_parent(spark):
    docs_df = spark.range(250_000).selectExpr("id AS doc_id", "id AS source")
    mixed_df = mix_sources(docs_df, Mixture(levels=["source"], share=0.4), F.lit(1))
    assert collect_rows(mixed_df.agg(F.count("*"), F.count_distinct("source"))) == [
        (100_000, 100_000)
    ]


def test_selects_shortest_prefix_across_epochs_that_meets_each_leaf_budget(spark):
    rng = random.Random(0)
    leaves = [A] * 8 + [B, C, D, (None, None, None)]
    rows = [(i, *rng.choice(leaves), rng.randint(1, 90)) for i in range(400)]
    docs_df = make_df(
        spark, "doc_id long, domain string, lang string, source string, size long", rows
    )
    mixture = Mixture(share=0.9, max_epochs=3.5, seed=7)
    supply = Counter()
    for _, *leaf, size in rows:
        supply[tuple(leaf)] += size

    remaining_budgets = collect_leaf_budgets(spark, supply, mixture)
    expected = []
    for epoch in range(4):
        ordered_df = docs_df.orderBy(
            F.xxhash64(F.lit(7), F.lit(epoch).cast("long"), "doc_id")
        )
        for doc_id, *leaf, size in collect_rows(ordered_df):
            if remaining_budgets[tuple(leaf)] > 0:
                remaining_budgets[tuple(leaf)] -= size
                expected.append((doc_id, epoch))
    mixed_df = mix_sources(docs_df, mixture, F.col("size"))
    assert collect_multiset(mixed_df, "doc_id", "epoch") == Counter(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2, 3}
    assert "hashpartitioning" not in get_physical_plan(mixed_df)


def test_preserves_input_columns_for_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, None, "x " * 200_000),
        (3, "empty", ""),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", rows),
        "epoch leaf row last tokens",
    )
    two_epoch_mixture = Mixture(levels=["source"], share=2, max_epochs=2)
    expected = Counter(
        (doc_id, epoch, "extra") for doc_id in (1, 1, None, 2) for epoch in (0, 1)
    )
    assert (
        collect_multiset(
            mix_sources(docs_df, two_epoch_mixture), "doc_id", "epoch", "leaf"
        )
        == expected
    )
    assert mix_sources(docs_df.limit(0), two_epoch_mixture).count() == 0


def test_corpus_mixture_matches_target_weights(spark):
    mixed_df = plans.build_source_mixture(spark, data_dir("sf0.1"))
    tokens_by_domain = dict(
        collect_rows(mixed_df.groupBy("domain").agg(F.sum("n_tokens")))
    )
    shares = {
        domain: n / sum(tokens_by_domain.values())
        for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx(plans.MIXTURE.weights["domain"], abs=0.01)
