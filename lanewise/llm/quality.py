"""Quality filters using base counts and the divergence of character and word distributions from a language reference.

Reference distributions are learned from the corpus, so they need no word lists and suit any space-delimited language.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.batches import map_texts, slice_batches, split_words, encode_utf8
from lanewise.llm.staging import staged
from lanewise.operators.skew import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "letter",
    "capital",
    "digit",
    "sentence_mark",
    "other",
)
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_PUNCTUATION = ".,。、，"
_METRICS_SCHEMA = f"struct<{', '.join(f'{name} long' for name in BASE_COUNTS)}, characters array<long>, words array<long>>"
_WORD_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "word": pa.binary(), "n": pa.int64()}
)
_MAX_BUFFER_BYTES = 32 << 20
# Matches common-word candidates. Longer matches would be sentences in scripts written without spaces.
_PLAIN_WORD = r"\A[\p{L}\p{M}]{1,30}\z"


@dataclass(frozen=True)
class DivergenceLimits:
    """Maximum Jensen-Shannon distances (0 to 1) from the language reference, and the minimum sample sizes to apply them.

    Short texts diverge through sampling noise, so each limit is relaxed by `noise_factor` times the expected
    divergence for the text's word count. Both use the word count, as characters within a word are not independent.
    Texts below `min_characters` or `min_words` pass the corresponding check, as do all texts in a language with fewer
    than `min_reference_texts` distinct texts.
    """

    max_character_distance: float = 0.14
    max_word_distance: float = 0.25
    noise_factor: float = 1.5
    min_characters: int = 200
    min_words: int = 30
    min_reference_texts: int = 5
    common_words: int = 32


def evaluate_quality(
    docs: DataFrame, limits: DivergenceLimits = DivergenceLimits()
) -> DataFrame:
    """Return doc_id, the `BASE_COUNTS`, base_failed, kept, character_distance and word_distance for each row.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a repeated 5-gram. A text fails the base rules if it has fewer than 10
    words or over 20% repeated words. Otherwise it is kept unless a histogram diverges too far from the reference
    distribution for its `lang`, which is built from that language's deduplicated texts that pass the base rules.

    A null text has no words and fails. A null `lang` is treated as a separate language. A distance is null if the text
    or the reference sample is too small. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input gives an empty result.
    """
    lang_key = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    texts = docs.select("doc_id", lang_key.alias("lang"), "text")
    with_vocab = lookup_join(
        texts, staged(_find_common_words(texts, limits.common_words)), ["lang"]
    )
    metrics = with_vocab.select(
        "doc_id",
        "lang",
        map_texts(measure_text, _METRICS_SCHEMA, "text", "common").alias("counts"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    metrics = staged(
        metrics.select("doc_id", "lang", "counts.*").withColumn(
            "base_failed", base_failed
        )
    )

    scored = lookup_join(
        metrics, staged(_build_reference_distributions(metrics, limits)), ["lang"]
    )
    scored = scored.withColumn(
        "n_characters", F.col("word_chars") + F.col("characters")[0]
    )
    scored = scored.withColumns(
        {
            "character_distance": _jensen_shannon_distance(
                "characters", "n_characters", limits.min_characters
            ),
            "word_distance": _jensen_shannon_distance(
                "words", "n_words", limits.min_words
            ),
        }
    )

    def is_within_limit(distance_col: str, limit: float, n_bins: int) -> Column:
        sampling_noise = F.try_divide(F.lit((n_bins - 1) / (8 * math.log(2))), n_words)
        return F.coalesce(
            F.pow(distance_col, 2) <= limit**2 + limits.noise_factor * sampling_noise,
            F.lit(True),
        )

    passes_filters = (
        ~F.col("base_failed")
        & is_within_limit(
            "character_distance", limits.max_character_distance, len(CHARACTER_CLASSES)
        )
        & is_within_limit(
            "word_distance", limits.max_word_distance, limits.common_words + 1
        )
    )
    return scored.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        passes_filters.alias("kept"),
        "character_distance",
        "word_distance",
    )


def measure_text(text: bytes, common_words: list[bytes] | None) -> tuple:
    """Return the `BASE_COUNTS`, a character-class histogram, and a word histogram (other words, then each common word)."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = _count_character_classes(text.decode(errors="replace"))
    word_counts = Counter(text.lower().split())
    common_counts = [word_counts[word] for word in common_words or []]
    base_counts = (
        len(words),
        sum(char_counts[1:]),
        char_counts[1],
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )
    return *base_counts, char_counts, [len(words) - sum(common_counts), *common_counts]


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words covered by repeated n-grams. Candidates are prefiltered by hash, then compared exactly."""
    hashes = np.fromiter(
        map(hash, zip(*(words[shift:] for shift in range(REPEAT_WINDOW)))), np.int64
    )
    sorted_hashes = np.sort(hashes)
    if not len(
        duplicate_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        return 0
    first_seen = {}
    is_repeated = np.zeros(len(hashes))
    for pos in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        if (
            first_pos := first_seen.setdefault(
                tuple(words[pos : pos + REPEAT_WINDOW]), pos
            )
        ) != pos:
            is_repeated[first_pos] = is_repeated[pos] = 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


def _classify_character(character: str) -> str:
    for name, members in (
        ("space", _SPACES),
        ("symbol", _SYMBOLS),
        ("sentence_mark", _SENTENCE_PUNCTUATION),
    ):
        if character in members:
            return name
    category = unicodedata.category(character)
    return (
        "capital"
        if category == "Lu"
        else {"L": "letter", "M": "letter", "N": "digit"}.get(category[0], "other")
    )


_LATIN_CLASSES = [_classify_character(chr(codepoint)) for codepoint in range(256)]


def _count_character_classes(text: str) -> list[int]:
    codepoints, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
    )
    totals = dict.fromkeys(CHARACTER_CLASSES, 0)
    for codepoint, count in zip(codepoints.tolist(), counts.tolist()):
        totals[
            (
                _LATIN_CLASSES[codepoint]
                if codepoint < len(_LATIN_CLASSES)
                else _classify_character(chr(codepoint))
            )
        ] += count
    return list(totals.values())


def _find_common_words(texts: DataFrame, top_k: int) -> DataFrame:
    """Return each language's `top_k` most frequent alphabetic words as `common`, over all ASCII-lowercased texts."""
    encoded_texts = texts.select("lang", encode_utf8("text").alias("text"))
    partial_counts = encoded_texts.mapInArrow(
        _count_words, "lang string, word binary, n long"
    )
    alphabetic_counts = partial_counts.where(
        F.col("word").cast("string").rlike(_PLAIN_WORD)
    )
    counts = alphabetic_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # Spark applies the top-k limit within each task before shuffling by language.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top_words = counts.withColumn("rank", rank).where(F.col("rank") <= top_k)
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language and word, flushing whenever the buffer exceeds `_MAX_BUFFER_BYTES`."""
    buffer: list[pa.Table] = []
    for batch in slice_batches(batches, "text"):
        words = split_words(
            pc.ascii_lower(batch["text"].cast(pa.binary()).view(pa.string()))
        )
        langs = batch["lang"].dictionary_encode().take(pc.list_parent_indices(words))
        occurrences = pa.table(
            {"lang": langs, "word": words.values, "n": np.ones(len(langs), np.int64)}
        )
        buffer.append(_merge_word_counts(occurrences).cast(_WORD_COUNT_SCHEMA))
        if sum(counts.nbytes for counts in buffer) > _MAX_BUFFER_BYTES:
            yield from _merge_word_counts(pa.concat_tables(buffer)).to_batches()
            buffer = []
    if buffer:
        yield from _merge_word_counts(pa.concat_tables(buffer)).to_batches()


def _merge_word_counts(counts: pa.Table) -> pa.Table:
    summed = counts.group_by(["lang", "word"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return summed.rename_columns({"n_sum": "n"}).select(_WORD_COUNT_SCHEMA.names)


def _build_reference_distributions(
    metrics: DataFrame, limits: DivergenceLimits
) -> DataFrame:
    """Build the reference character and word distributions for each language with enough texts.

    Character frequencies use the median, which is robust to junk texts. Word frequencies use the mean, because any
    given word is absent from most texts.
    """
    distinct_metrics = (
        metrics.where(~F.col("base_failed"))
        .select("lang", *BASE_COUNTS, "characters", "words")
        .distinct()
    )
    n_characters = F.col("word_chars") + F.col("characters")[0]
    # Rounding limits the number of distinct values the exact median has to track.
    medians = [
        F.median(F.round(F.get("characters", i) / n_characters, 3))
        for i in range(len(CHARACTER_CLASSES))
    ]
    means = [
        F.avg(F.get("words", i) / F.col("n_words"))
        for i in range(limits.common_words + 1)
    ]
    lang_stats = distinct_metrics.groupBy("lang").agg(
        F.count("*").alias("n_texts"),
        F.array(*medians).alias("medians"),
        F.array(*means).alias("means"),
    )
    total = F.aggregate("medians", F.lit(0.0), lambda acc, x: acc + x)
    return lang_stats.where(F.col("n_texts") >= limits.min_reference_texts).select(
        "lang",
        F.transform("medians", lambda freq: F.try_divide(freq, total)).alias(
            "usual_characters"
        ),
        F.array_compact("means").alias("usual_words"),
    )


def _jensen_shannon_distance(
    histogram_col: str, total_col: str, min_total: int
) -> Column:
    """Return a histogram's base-2 Jensen-Shannon distance from its reference, or null below `min_total` items."""

    def bin_divergence(count: Column, ref_freq: Column) -> Column:
        freq = count / F.col(total_col)
        return (
            sum(
                F.when(p > 0, p * F.log2(2 * p / (freq + ref_freq))).otherwise(0.0)
                for p in (freq, ref_freq)
            )
            / 2
        )

    divergence = F.aggregate(
        F.zip_with(histogram_col, f"usual_{histogram_col}", bin_divergence),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.col(total_col) >= max(min_total, 1), F.round(F.sqrt(F.abs(divergence)), 9)
    )
