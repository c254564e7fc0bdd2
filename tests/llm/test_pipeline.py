"""Test each pipeline stage on a synthetic corpus with known cases, and the full run on the documents table."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from lanewise.llm.staging import staged
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import collect_multiset, data_dir, make_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(999, 60)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    # "grumbler" is a placeholder for a toxic term.
    texts = {n: generate_text(n, 30) + " grumbler" * (n % 4 == 0) for n in range(200)}
    texts |= {200: texts[1], 201: texts[2].replace(" ", "\n"), 202: None}
    texts |= {
        203: f"{generate_text(203, 30)} é{PASSAGE}",
        204: f"{generate_text(204, 30)} ©{PASSAGE}",
        205: "la " * 200,
    }
    rows = [
        (n, text, ["en", "de", None][n % 3], f"src{n % 5}", text and len(text))
        for n, text in texts.items()
    ]
    input_dir = tmp_path_factory.mktemp("corpus")
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(160)]
    )
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[3], (None, generate_text(300, 30), None, None, None)],
    )
    return (
        add_conflicting_columns(
            docs_df, "score kept spans kept_text others domain epoch document"
        ),
        texts,
        str(input_dir),
    )


def test_each_stage_processes_previous_stage_output(spark, planted):
    docs_df, texts, input_dir = planted
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], input_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    non_toxic, deduplicated, trimmed, sampled = (
        dict(collect_rows(result, "doc_id", "text")) for result in results[1:-1]
    )

    assert set(non_toxic) == {n for n in texts if n % 4 or n >= 200} | {None}
    assert set(deduplicated) == set(non_toxic) - {200, 201} and results[
        2
    ].count() == len(deduplicated)
    expected_trimmed = {
        203: f"{generate_text(203, 30)} ",
        204: f"{generate_text(204, 30)} ",
    }
    assert (
        trimmed
        == {n: text for n, text in deduplicated.items() if n != 205} | expected_trimmed
    )
    # The null-id row has a null n_chars in the input, and untrimmed rows pass through unchanged.
    assert collect_rows(
        results[3].where("NOT n_chars <=> length(text)"), "doc_id", "n_chars"
    ) == [(None, None)]
    assert results[3].where("kept != 'extra'").isEmpty()
    assert (
        sampled.items() < trimmed.items() and 0.75 < len(sampled) / len(trimmed) < 0.9
    )
    assert collect_multiset(results[-1], "doc_id") == Counter(zip(sampled))


def test_every_stage_handles_empty_input(spark, planted):
    docs_df, _, input_dir = planted
    assert [
        stage(spark, docs_df.limit(0), input_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_end_to_end_run_packs_sequences_near_capacity(spark):
    layout_df = corpus_pipeline.run(spark, data_dir("sf0.01"))
    fills = [
        fill for _, fill in collect_rows(layout_df.groupBy("sequence_id").sum("length"))
    ]
    assert max(fills) <= 4096 and sum(fills) > 0.98 * 4096 * len(fills)
