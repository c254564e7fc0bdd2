"""Sidecar tables for event enrichment. They are refreshed on their own schedule and never block ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lanewise.operators import embeddings, surprisal
from lanewise.session import cached
from lanewise.warehouse import layers
from lanewise.warehouse.store import Warehouse


def refresh_scores(warehouse: Warehouse, parsed: DataFrame, now: datetime) -> DataFrame:
    """Score the 24 hours up to `now`, upsert the results into the scores table, and return the updated table."""
    scores_table = warehouse.table(layers.SCORES)
    stored = scores_table.scan()
    return scores_table.replace(
        surprisal.upsert_scores(stored, surprisal.score_kinds(parsed, now))
    ).read()


def refresh_message_vectors(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Store a vector for each distinct message in `parsed`, and return the table.

    All vectors are recomputed, since they are only comparable when built with the same IDF weights.
    """
    with cached(
        embeddings.tokenize_messages(embeddings.distinct_messages(parsed))
    ) as messages:
        vectors = embeddings.embed(messages, embeddings.fit_idf_weights(messages))
        return warehouse.save("enrich_message_vectors", vectors)
