"""Test approximate, learned and heuristic results against exact values, brute force or synthetic ground truth."""

import hashlib
import hmac
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise.functions.text import pseudonym, extract_ticket_ids
from lanewise.models import incident_forecast
from lanewise.operators import causes, embeddings, sketches
from lanewise.operators.similarity import nearest_neighbours
from lanewise.plans import delivery, enrichment, facts, reliability, signals, views
from lanewise.plans.expected import subquery
from lanewise.plans.inputs import events
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    collect_multiset,
    data_dir,
    make_event,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)


def collect_sql_rows(sql, input_dir):
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


def assert_rank_error_within_one_percent(estimates, lags):
    n = len(lags)
    assert list(estimates) == sorted(estimates)
    for percent, estimate in zip((50, 95, 99), estimates, strict=True):
        assert (
            lags[max((percent - 1) * n // 100 - 1, 0)]
            <= estimate
            <= lags[min((percent + 1) * n // 100 + 1, n - 1)]
        )


def test_daily_latency_estimates(spark, rough_dir):
    sql = f"""
        SELECT source, ts_ingest::DATE, list_sort(list(lag_ms)) FROM {subquery("events")} WHERE lag_ms >= 0 GROUP BY ALL
    """
    exact = {(lane, day): lags for lane, day, lags in collect_sql_rows(sql, rough_dir)}
    actual = collect_rows(facts.approx_latency_rollup(spark, rough_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(lags)) for key, lags in exact.items()
    )
    for lane, day, _, *estimates in actual:
        assert_rank_error_within_one_percent(estimates, exact[lane, day])


def test_entity_count_estimates(spark, rough_dir):
    sql = f"""
        WITH seen AS (SELECT ns, ts_ingest::DATE AS day, event_id FROM {subquery("events")} WHERE event_id <> '')
        SELECT ns, day, count(*), count(DISTINCT event_id),
            (SELECT count(DISTINCT event_id) FROM seen w
             WHERE w.ns = seen.ns AND w.day BETWEEN seen.day - 6 AND seen.day)
        FROM seen GROUP BY ns, day
    """
    actual = sorted(collect_rows(facts.approx_entity_counts(spark, rough_dir)))
    for estimated, exact in zip(
        actual, sorted(collect_sql_rows(sql, rough_dir)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    num_rows = 300_000
    events_df = spark.range(num_rows).selectExpr(
        "'app_logs' AS source",
        "'shop' AS ns",
        "string(id div 2) AS event_id",
        "timestamp_seconds(id % 86400) AS ts_ingest",
        "timestamp_millis(id % 86400 * 1000 - id) AS ts_event",
    )
    [(_, _, _, *estimates)] = collect_rows(
        sketches.daily_latency(sketches.latency_sketches(events_df))
    )
    assert_rank_error_within_one_percent(estimates, range(num_rows))
    [counts] = collect_rows(
        sketches.entity_counts(sketches.entity_sketches(events_df)),
        "entities_day",
        "entities_7d",
    )
    assert counts == pytest.approx((num_rows / 2, num_rows / 2), rel=0.05)


def normalize_vectors(vectors):
    vectors = np.array(vectors, dtype=np.float32).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_lsh_search_has_high_recall_and_returns_exact_cosine_similarity(spark):
    rng = np.random.default_rng(1)
    candidates = normalize_vectors(rng.normal(size=(3000, 32)))
    noise = rng.normal(size=(500, 32))
    orthogonal = normalize_vectors(
        noise - candidates[:500] * (noise * candidates[:500]).sum(axis=1, keepdims=True)
    )
    queries = (0.8 * candidates[:500] + 0.6 * orthogonal) * rng.uniform(
        1e-6, 1e6, size=(500, 1)
    )
    matches_df = nearest_neighbours(
        make_df(
            spark, "query int, embedding array<float>", enumerate(queries.tolist())
        ),
        make_df(
            spark, "label int, embedding array<float>", enumerate(candidates.tolist())
        ),
        "label",
        32,
        cell_rows=40,
    )
    cosines = normalize_vectors(queries) @ candidates.T
    matches = collect_rows(matches_df, "query", "label", "similarity")
    assert sorted(query for query, _, _ in matches) == list(range(500))
    assert all(
        similarity == pytest.approx(cosines[query, label], abs=1e-6)
        for query, label, similarity in matches
    )
    assert (
        np.mean(
            [
                similarity > cosines[query].max() - 1e-6
                for query, _, similarity in matches
            ]
        )
        >= 0.9
    )


def make_random_embeddings(spark, id_col, num_rows):
    vectors = np.random.default_rng(num_rows).normal(size=(num_rows, 32))
    return make_df(
        spark, f"{id_col} int, embedding array<float>", enumerate(vectors.tolist())
    )


def test_low_threshold_search_avoids_shuffle_per_hash_table_with_same_results(spark):
    queries = make_random_embeddings(spark, "query", 300)
    candidates = make_random_embeddings(spark, "label", 900)

    def search(**kwargs):
        matches_df = nearest_neighbours(
            queries,
            candidates,
            "label",
            32,
            min_similarity=0.45,
            cell_rows=40,
            **kwargs,
        )
        return "hashpartitioning(cell" in get_physical_plan(
            matches_df
        ), collect_multiset(matches_df, "query", "label", "similarity")

    shuffles_by_cell, matches = search()
    assert not shuffles_by_cell
    assert len(matches) == 300
    assert search(block_rows=200) == (False, matches)
    assert search(block_rows=1) == (True, matches)


def test_search_drops_invalid_vectors_and_deduplicates_candidates(spark):
    invalid = [
        None,
        [],
        [1.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    queries = make_df(
        spark,
        "query int, embedding array<float>",
        enumerate([[3e38, 0.0], [1e-40, 0.0], *invalid]),
    )

    def search(*vectors):
        candidates = make_df(
            spark, "label int, embedding array<float>", enumerate([*vectors, *invalid])
        )
        return sorted(
            collect_rows(
                nearest_neighbours(queries, candidates, "label", 2),
                "query",
                "label",
                "similarity",
            )
        )

    assert search([0.0, 1.0], *[[2.0, 0.0]] * 3000) == [(0, 1, 1.0), (1, 1, 1.0)]
    assert search() == [(0, None, None), (1, None, None)]


def test_comments_without_ticket_id_link_to_most_similar_ticket(spark):
    input_dir = data_dir("sf0.1")

    def read_embedded_rows(name):
        return [
            row
            for row in pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
            if any(row["embedding"] or ())
        ]

    tickets = {
        row["ticket_id"]: row["embedding"] for row in read_embedded_rows("ticket_texts")
    }
    unlinked = [
        row
        for row in read_embedded_rows("team_comments")
        if not re.search("[A-Z]{2,}-[0-9]+", row["body"] or "")
    ]
    comments = {row["comment_id"]: row["embedding"] for row in unlinked}
    cosines = dict(
        zip(
            comments,
            normalize_vectors(list(comments.values()))
            @ normalize_vectors(list(tickets.values())).T,
        )
    )
    links = collect_rows(delivery.link_by_embedding(spark, input_dir))
    assert sorted(comment for comment, _, _ in links) == sorted(comments)
    ticket_index = {ticket: i for i, ticket in enumerate(tickets)}
    for comment, ticket, similarity in filter(lambda link: link[1], links):
        assert similarity == pytest.approx(
            cosines[comment][ticket_index[ticket]], abs=1e-6
        )
    similarity_pairs = [
        (similarity or 0, cosines[comment].max()) for comment, _, similarity in links
    ]
    assert (
        np.mean(
            [
                similarity > best - 1e-6
                for similarity, best in similarity_pairs
                if best >= 0.8
            ]
        )
        >= 0.99
    )


def test_message_embeddings_reflect_token_overlap_without_truncation(spark):
    texts = [
        "outbox stalled after 18 ms",
        "Outbox stalled after 907 ms",
        "OutboxStalled",
    ]
    texts += ["coupon was issued", "?!", " "]
    texts += ["word " * 5000, "word " * 5000 + "ending"]
    ids = ["PAY-153", "see pay-153", "PAY-9", "a1b2c3d4", "a9b8c7d6"]
    messages = embeddings.tokenize_messages(
        make_df(spark, "message string", [(text,) for text in texts + ids])
    )
    vectors = dict(
        collect_rows(
            embeddings.embed(messages, embeddings.fit_idf_weights(messages)),
            "message",
            "embedding",
        )
    )
    base, renumbered, camel_case, unrelated, _, _, long, longer = (
        np.array(vectors[text]) for text in texts
    )
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)
    assert base @ renumbered == pytest.approx(1)
    assert base @ camel_case > 0.4 > base @ unrelated
    assert (long != longer).any()
    ticket, mention, other_ticket, sha, other_sha = (
        np.array(vectors[text]) for text in ids
    )
    assert ticket @ mention > 0.4 > max(ticket @ other_ticket, sha @ other_sha)


def test_each_distinct_message_has_one_embedding(spark, rough_dir):
    sql = "SELECT message, count(*) FROM parsed_events WHERE message <> '' GROUP BY ALL"
    embedded_df = enrichment.embed_event_messages(spark, rough_dir)
    assert collect_multiset(embedded_df, "message", "events") == Counter(
        collect_sql_rows(sql, rough_dir)
    )
    assert set(collect_rows(embedded_df.select(F.size("embedding")))) == {
        (embeddings.EMBEDDING_DIMENSIONS,)
    }


def test_incident_messages_link_to_similar_messages_in_other_lanes(spark):
    input_dir = data_dir("sf0.001")
    sql = "SELECT message, list(DISTINCT source) FROM parsed_events WHERE message <> '' GROUP BY ALL"
    lanes_by_message = dict(collect_sql_rows(sql, input_dir))
    links = dict(
        collect_rows(
            enrichment.link_incident_messages(spark, input_dir),
            "message",
            "linked_message",
        )
    )
    assert set(links) == {
        message
        for message in lanes_by_message
        if "desk_incidents" in lanes_by_message[message]
    }
    assert all(
        lanes_by_message[linked] != ["desk_incidents"] for linked in links.values()
    )
    assert (
        np.mean(
            [
                bool(set(message.split()) & set(linked.split()))
                for message, linked in links.items()
            ]
        )
        > 0.9
    )


def test_incident_message_links_match_brute_force_search(spark):
    input_dir = data_dir("sf0.1")
    embedded_df = enrichment.embed_event_messages(spark, input_dir)
    with mock.patch.object(
        enrichment, "embed_event_messages", return_value=embedded_df
    ):
        links = collect_rows(
            enrichment.link_incident_messages(spark, input_dir), "message", "similarity"
        )
    queries = dict(
        collect_rows(
            embedded_df.where("array_contains(sources, 'desk_incidents')"),
            "message",
            "embedding",
        )
    )
    candidates = np.stack(
        embedded_df.where("sources != array('desk_incidents')")
        .toArrow()["embedding"]
        .to_numpy()
    )
    assert (
        np.mean(
            [
                similarity > (candidates @ queries[message]).max() - 1e-5
                for message, similarity in links
            ]
        )
        >= 0.98
    )


def test_rank_causes_counts_all_events_in_window_and_keeps_all_incidents(spark):
    shop_payload = {"service": "shop"}
    lead_seconds = {
        "too-early": 1801,
        "first": 1200,
        "second": 49,
        "third": 1,
        "too-late": -1,
    }
    rows = [
        make_event(
            shop_payload,
            event_type="deploy",
            event_id=event_id,
            status="failed",
            ts_event=at(seconds=50 - lead),
        )
        for event_id, lead in lead_seconds.items()
    ]
    for event_id, payload in [
        ("hit", shop_payload),
        ("alone", {"service": "quiet"}),
        ("unnamed", {}),
    ]:
        rows.append(
            make_event(
                payload,
                event_type="incident",
                event_id=event_id,
                ts_event=at(seconds=50),
            )
        )
    ranked_df = causes.rank_causes(make_df(spark, "parsed_events", rows))
    assert collect_multiset(
        ranked_df, "event_id", "rank", "events", "cause_id", "lead_seconds"
    ) == {
        ("hit", 1, 3, "third", 1.0): 1,
        ("alone", None, None, None, None): 1,
        ("unnamed", None, None, None, None): 1,
    }


def test_injected_root_cause_outranks_background_events(spark):
    rng, rows = random.Random(2), []
    for i in range(40):
        payload = {"service": f"service-{i % 4}", "account_id": "account"}
        start = i * 400
        rows.append(
            make_event(
                payload,
                event_type="incident",
                event_id=f"incident-{i}",
                ts_event=at(start, seconds=30),
            )
        )
        for event_id, ts_event in [
            (f"culprit-{i}", at(start - 12)),
            ("too-late", at(start, seconds=31)),
        ]:
            rows.append(
                make_event(
                    payload,
                    event_type="deploy",
                    event_id=event_id,
                    status="failed",
                    ts_event=ts_event,
                )
            )
        for event_type in ("api_call", "cdc", "deploy") * 15:
            rows.append(
                make_event(
                    payload,
                    event_type=event_type,
                    status="ok",
                    ts_event=at(rng.uniform(0, 16_000)),
                )
            )
    ranked_df = causes.rank_causes(make_df(spark, "parsed_events", rows))
    top_causes = dict(collect_rows(ranked_df.where("rank = 1"), "event_id", "cause_id"))
    assert top_causes == {f"incident-{i}": f"culprit-{i}" for i in range(40)}


def test_ranked_causes_are_source_events_preceding_the_incident(spark, rough_dir):
    source_events = set(
        collect_rows(events(spark, rough_dir), "event_id", "ts_event", "ns")
    )
    ranked_pdf = (
        reliability.outage_cause_ranking(spark, rough_dir)
        .where("rank IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    assert (
        set(zip(ranked_pdf.cause_id, ranked_pdf.cause_ts, ranked_pdf.cause_ns))
        <= source_events
    )
    assert ranked_pdf.lead_seconds.between(0, 30 * 60).all()
    for _, candidates in ranked_pdf.sort_values("rank").groupby(
        ["event_id", "service"]
    ):
        assert list(candidates["rank"]) == list(range(1, len(candidates) + 1))
        assert candidates.score.is_monotonic_decreasing


def auc(scores, labels):
    ranks = scores.rank()[labels]
    return (ranks.sum() - len(ranks) * (len(ranks) + 1) / 2) / (
        len(ranks) * (~labels).sum()
    )


def test_forecast_outperforms_signal_count_baseline_on_holdout(spark):
    input_dir = data_dir("sf0.01")
    sql = f"""
        SELECT *, EXISTS (
            FROM {subquery("events")} e WHERE event_type = 'incident' AND op = 'c' AND e.service = b.service
                AND ts_event >= t_bucket + INTERVAL 5 MINUTE AND ts_event < t_bucket + INTERVAL 35 MINUTE
        ) AS label
        FROM (
            SELECT service, time_bucket(INTERVAL 5 MINUTE, ts_event) AS t_bucket, count(*) AS signals
            FROM {subquery("events")}
            WHERE service <> '' AND ts_event >= '2025-03-15'
                AND (event_type IN ('alert', 'deploy') OR event_type = 'log' AND level = 'error')
            GROUP BY ALL
        ) b
    """
    scored_df = signals.incident_forecast_model(spark, input_dir)
    assert_same_rows(scored_df.drop("probability").toArrow(), run_sql(sql, input_dir))
    pdf = scored_df.toPandas()
    exact_auc = {
        "model": auc(pdf.probability, pdf.label),
        "signals": auc(pdf.signals, pdf.label),
    }
    assert pdf.probability.between(0, 1).all()
    assert exact_auc["model"] > exact_auc["signals"] + 0.05
    assert dict(collect_rows(incident_forecast.roc_auc(scored_df))) == pytest.approx(
        exact_auc, abs=1e-12
    )


def test_forecast_features_do_not_leak_future_data(spark):
    events_df = events(spark, data_dir("sf0.001"))
    cutoff = at(days=-5)
    point_in_time_df = incident_forecast.build_examples(
        events_df.where(F.col("ts_event") < cutoff)
    )
    full_history_df = incident_forecast.build_examples(events_df).where(
        F.col("t_bucket") < cutoff
    )
    assert collect_multiset(point_in_time_df.drop("label")) == collect_multiset(
        full_history_df.drop("label")
    )


@pytest.mark.parametrize("training_days", [[], [-3, -2]])
def test_forecast_handles_training_data_without_incidents(
    spark, warehouse, training_days
):
    rows = [
        make_event({"service": "shop"}, event_type="alert", ts_event=at(days=day))
        for day in [*training_days, 1]
    ]
    scored_df = incident_forecast.train_and_score(
        warehouse, make_df(spark, "parsed_events", rows), NOON
    )
    [(probability,)] = collect_rows(scored_df, "probability")
    assert 0 <= probability <= 0.5


def test_lag_weights_match_reference_ridge_regression(spark, rough_dir):
    sql = f"""
        SELECT count(*) FILTER (event_type = 'log' AND level = 'error'), count(*) FILTER (event_type = 'deploy'),
            count(*) FILTER (event_type = 'ticket_transition' AND op = 'c')
        FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-22', INTERVAL 5 MINUTE) AS axis(bucket)
        LEFT JOIN {subquery("events")} ON time_bucket(INTERVAL 5 MINUTE, ts_event) = bucket
        GROUP BY bucket ORDER BY bucket
    """
    series = np.array(collect_sql_rows(sql, rough_dir), dtype=float)
    lagged = [
        series[6 - lag : -lag, signal] for signal in (0, 1) for lag in range(1, 7)
    ]
    design_matrix = np.vstack(
        [np.column_stack([*lagged, np.ones(len(series) - 6)]), np.eye(12, 13)]
    )
    weights = np.linalg.lstsq(
        design_matrix, np.concatenate([series[6:, 2], np.zeros(12)])
    )[0]
    keys = [
        (feature, lag) for feature in ("errors", "deploys") for lag in range(5, 35, 5)
    ] + [("intercept", 0)]
    actual = {
        (feature, lag): weight
        for feature, lag, weight in collect_rows(
            signals.ticket_lag_weights(spark, rough_dir)
        )
    }
    assert actual == pytest.approx(dict(zip(keys, weights)), abs=1e-10)


# The secrets below are dummy test values.
@pytest.mark.parametrize("secret", ["short", "long" * 40])
def test_pseudonym_is_hmac_of_id(spark, secret):
    ids_df = make_df(spark, "id string", [("ord-1",), ("é😀",), ("",)])
    for raw_id, token in collect_rows(
        ids_df.select("id", pseudonym(F.col("id"), secret))
    ):
        assert token == (
            raw_id
            and hmac.new(secret.encode(), raw_id.encode(), hashlib.sha256).hexdigest()
        )


def test_restricted_view_drops_sensitive_lanes_and_text_and_pseudonymizes_ids(
    spark, rough_dir
):
    visible_columns = (
        "ts_event",
        "ts_ingest",
        "source",
        "ns",
        "event_type",
        "op",
        "status",
        "severity",
    )
    expected = Counter(
        (
            *row,
            event_id
            and hmac.new(b"made up", event_id.encode(), hashlib.sha256).hexdigest(),
        )
        for *row, event_id in collect_rows(
            events(spark, rough_dir), *visible_columns, "event_id"
        )
        if row[2] not in ("chat_comments", "cloud_audit")
    )
    assert (
        collect_multiset(views.restricted_view(spark, rough_dir, secret="made up"))
        == expected
    )


def test_restricted_view_requires_secret(spark):
    with pytest.raises(ValueError, match=views.SECRET_SETTING):
        views.restricted_view(spark, data_dir("sf0.001"))


def test_extract_ticket_ids_returns_leftmost_longest_matches(spark):
    texts = [
        "xPAY-12y, UTF-8 and PAY-12",
        "A-1 pay-1 ÄB-1 AB-٣",
        "AB-1CD-2-3",
        "ABC-DE-4",
        "A" * 3000 + " OPS-1",
    ]
    actual = dict(
        collect_rows(
            make_df(spark, "text string", [(text,) for text in texts]).select(
                "text", extract_ticket_ids("text")
            )
        )
    )
    assert actual == {
        text: list(dict.fromkeys(re.findall("[A-Z]{2,}-[0-9]+", text)))
        for text in texts
    }
