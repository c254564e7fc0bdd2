"""Message embeddings for fuzzy matching across sources, computed without an external model.

Each embedding is a random projection of the message's TF-IDF weights (Achlioptas, "Database-friendly random
projections", 2003). The signs come from the bits of each token's hash, so no projection matrix is stored. The
cosine similarity of two embeddings approximates that of their TF-IDF vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.similarity import nearest_neighbours
from lanewise.operators.skew import lookup_join

EMBEDDING_DIMENSIONS = 64
# Messages from different lanes share only some tokens, so the search is tuned for a low similarity threshold.
MIN_LINK_SIMILARITY = 0.45

# A token is one of: an entire message without letters or digits, an ID such as PAY-153, a hex hash, a number,
# a lowercase or capitalized word, an acronym, a single character of a script written without spaces, or a sequence
# of characters in a caseless script.
_TOKEN_PATTERN = "|".join(
    (
        r"\A[^\p{L}\p{N}]++\z",
        r"(?<![A-Za-z])[A-Za-z]++-[0-9]++",
        r"\b(?=[a-f]*+[0-9])[0-9a-f]{7,}+\b",
        r"\p{N}++",
        r"\p{Lu}?[\p{Ll}\p{M}]++",
        r"\p{Lu}+(?!\p{Ll})",
        r"[\u3040-\u9fff]",
        r"\p{L}[\p{Lo}\p{M}]*+",
    )
)


def distinct_messages(parsed: DataFrame) -> DataFrame:
    """Return each distinct non-empty message with its event count and source lanes."""
    return (
        parsed.where(F.col("message") != "")
        .groupBy("message")
        .agg(
            F.count("*").alias("events"),
            F.sort_array(F.collect_set("source")).alias("sources"),
        )
    )


def tokenize_messages(messages: DataFrame) -> DataFrame:
    """Add `words`, an array of case-insensitive hashes of the message's tokens.

    IDs are single tokens. Standalone numbers of up to five digits are treated as measurements and share one hash.
    """

    def hash_token(token: Column) -> Column:
        return F.xxhash64(
            F.when(token.rlike(r"\A[0-9]{1,5}\z"), "0").otherwise(F.lower(token))
        )

    return messages.withColumn(
        "words",
        F.transform(
            F.regexp_extract_all("message", F.lit(_TOKEN_PATTERN), 0), hash_token
        ),
    )


def fit_idf_weights(messages: DataFrame) -> DataFrame:
    """Compute the inverse document frequency `weight` of each `word` over distinct, tokenized messages."""
    doc_freq = (
        messages.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    return doc_freq.select(
        "word",
        (F.log((1 + messages.count()) / (1 + F.col("count"))) + 1).alias("weight"),
    )


def embed(messages: DataFrame, idf_weights: DataFrame) -> DataFrame:
    """Replace the `words` of each distinct message with an L2-normalized `embedding`."""

    @F.arrow_udf("array<float>")
    def project(terms: pa.Array) -> pa.Array:
        hashes, weights = (field.to_numpy() for field in terms.flatten().flatten())
        row_indices = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        signed_weights = (
            np.where(hashes >> bit & 1, weights, -weights)
            for bit in range(EMBEDDING_DIMENSIONS)
        )
        vectors = np.column_stack(
            [np.bincount(row_indices, values, len(terms)) for values in signed_weights]
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        offsets = np.arange(len(terms) + 1, dtype=np.int32) * EMBEDDING_DIMENSIONS
        return pa.ListArray.from_arrays(offsets, vectors.astype(np.float32).ravel())

    keyed = messages.withColumn("message_id", F.unhex(F.md5("message")))
    tokens = lookup_join(
        keyed.select("message_id", F.explode("words").alias("word")),
        idf_weights,
        ["word"],
        "inner",
    )
    terms = tokens.groupBy("message_id").agg(
        F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("terms")
    )
    vectors = terms.select("message_id", project("terms").alias("embedding"))
    return keyed.join(vectors, "message_id").drop("message_id", "words")


def link_across_sources(embeddings: DataFrame, lane: str) -> DataFrame:
    """Match each embedded message in `lane` to its nearest neighbour from any other lane.

    The search is approximate, with at least 99% recall for best matches at or above `MIN_LINK_SIMILARITY`.
    """
    sources = F.col("sources")
    queries = embeddings.where(F.array_contains(sources, lane)).select(
        "message", "events", "embedding"
    )
    other_messages = embeddings.where(F.size(F.array_remove(sources, lane)) > 0)
    candidates = other_messages.select(
        F.col("message").alias("linked_message"), "embedding"
    )
    return nearest_neighbours(
        queries, candidates, "linked_message", EMBEDDING_DIMENSIONS, MIN_LINK_SIMILARITY
    ).drop("embedding")
