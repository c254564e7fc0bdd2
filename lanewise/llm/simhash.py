"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints within a given Hamming distance reach a common value by each flipping at most half that many bits,
rounded up. Each distinct fingerprint emits all such variants, and only those sharing a variant are compared. The ball
size bounds the fingerprints per variant (65 for a maximum distance of 2), so there are no hot keys.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.batches import map_texts, encode_utf8
from lanewise.llm.components import find_connected_components
from lanewise.llm.staging import staged
from lanewise.operators.skew import lookup_join, hash_repartition

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# At a distance of 7 or more, each fingerprint would emit over 600,000 variants.
_MAX_SUPPORTED_DISTANCE = 6
_VOTE_BLOCK = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, 64-bit `fingerprint` (a long), and `component_id`, the smallest doc_id in its cluster.

    Clusters are connected components of fingerprints that differ by at most `max_distance` bits. A null or blank text
    has fingerprint 0 and is clustered like any other. Duplicate rows are preserved, and rows with the same id but
    different fingerprints are clustered independently. A row with a null id gets its cluster's id, which is null if
    all ids in the cluster are null. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).drop("root")


def deduplicate_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_simhash` cluster, preserving all columns.

    Rows with the same id are clustered independently; ties within a cluster go to the lexicographically greatest text.
    A row with a null id is kept only if all ids in its cluster are null, so every cluster retains one row.
    """
    clusters = _assign_components(docs, shingle_words, max_distance)
    is_canonical = F.expr("doc_id <=> component_id")
    id_stats = clusters.groupBy("doc_id").agg(
        F.bool_or(is_canonical).alias("leads"), F.count("*").alias("n")
    )
    flagged_ids = staged(
        id_stats.where("NOT leads OR n > 1 OR doc_id IS NULL").select("doc_id", "leads")
    )
    unambiguous = docs.where(F.col("doc_id").isNotNull()).join(
        flagged_ids.select("doc_id"), "doc_id", "left_anti"
    )
    # Wrap the id in a struct to make the join key null-safe.
    id_key = F.struct("doc_id").alias("id")
    ambiguous_ids = flagged_ids.where("leads").select(id_key)
    if ambiguous_ids.isEmpty():
        return unambiguous.to(docs.schema)
    ambiguous = docs.select(id_key, F.struct("*").alias("row")).join(
        ambiguous_ids, "id", "left_semi"
    )
    # A duplicate or null id does not identify a row's cluster, so recompute fingerprints for those rows only.
    ambiguous = ambiguous.select("*", _fingerprint_column("row.text", shingle_words))
    join_keys = ["id", "fingerprint"]
    canonical = (
        clusters.where(is_canonical)
        .select(id_key, "fingerprint", "root")
        .distinct()
        .join(ambiguous_ids, "id", "left_semi")
    )
    resolved = (
        lookup_join(ambiguous, canonical, join_keys, "inner")
        .groupBy("root")
        .agg(F.max_by("row", encode_utf8("row.text")).alias("row"))
    )
    return resolved.select("row.*").unionByName(unambiguous)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Fewer than `shingle_words` words form a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BLOCK):
        bits = np.unpackbits(hashes[start : start + _VOTE_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified pairs that transitively connect all `fingerprints` within `max_distance` bits of each other.

    The input must be distinct. Fingerprints sharing a variant are paired only with the one nearest to it. This
    preserves connected components: any two matching fingerprints share a variant within `max_distance // 2` bits of
    one of them, so the fingerprint nearest to that variant matches both.
    """
    radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius + 1)
        for bits in combinations(range(64), n_flips)
    ]
    mask_array = F.expr(
        f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"
    )
    with_masks = hash_repartition(
        fingerprints.select("fingerprint"), "fingerprint"
    ).withColumn("mask", F.explode(mask_array))
    variants = with_masks.select(F.expr("fingerprint ^ mask").alias("variant"), "mask")
    nearest_mask = F.first("mask").over(
        Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    )
    collisions = variants.withColumn("nearest", nearest_mask).where("mask != nearest")
    endpoints = F.expr("variant ^ mask"), F.expr("variant ^ nearest")
    pairs = collisions.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    ).distinct()
    return pairs.where(F.expr("bit_count(low ^ high)") <= max_distance)


def _fingerprint_column(text_col: str, shingle_words: int) -> Column:
    return map_texts(
        lambda text: fingerprint(text, shingle_words), "long", text_col
    ).alias("fingerprint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the `cluster_by_simhash` columns plus `root`, a fingerprint identifying the cluster even if ids repeat."""
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}"
        )
    doc_fingerprints = staged(
        docs.select("doc_id", _fingerprint_column("text", shingle_words))
    )
    fingerprints = staged(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_connected_components(
        find_similar_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "root")

    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = lookup_join(with_roots, component_ids, ["root"]).drop("first_id")
    return lookup_join(doc_fingerprints, clusters, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "root"
    )
