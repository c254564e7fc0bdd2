"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as per-term weights. An insult combined with the name of a group
can therefore score high while either alone scores low, which a linear model cannot express in general.

Terms include words and their stems, so the model generalizes to word forms that are missing from the training data.
"""

from __future__ import annotations

import re
import tempfile
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import map_texts
from lanewise.llm.factorization import FactorizationMachine, fit_factorization_machine
from lanewise.llm.staging import staged

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000
MIN_STEM_LENGTH, MAX_STEM_LENGTH = 4, 8

_WORD = re.compile(r"\w+")
_SLOT_BITS = 20
# Stems use a polynomial hash of their code points; the multipliers are powers of the 64-bit golden ratio constant.
_STEM_HASH_MULTIPLIERS = np.cumprod(
    np.full(MAX_STEM_LENGTH, 0x9E3779B97F4A7C15, np.uint64)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. `slots` holds the sorted hash slots with nonzero parameters; `slots[i]` is `machine` term i."""

    slots: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored using only the bias."""
        return map_texts(
            lambda raw: self.machine.probability(_known(self.slots, hash_terms(raw))),
            "double",
            text,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Reads only `text` and requires no shuffle. All rows, including duplicates, are returned with their other columns.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    rank: int = 8,
    penalty: float = 0.3,
    steps: int = 1500,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the `text` of `docs` whose `doc_id` has a `toxic` label (0 or 1) in `labels`.

    Uses a seeded sample of at most `max_training_rows` labelled documents. Spark hashes their terms into 2^20 slots,
    each with a weight and `rank` factors. There is no feature selection, since a term that is uninformative alone can
    still matter in an interaction.

    Null ids and null labels are ignored, an id with conflicting labels counts as toxic, and examples are deduplicated.
    Unless both classes are present, the model gives every text the same score.
    """
    doc_labels = labels.where(F.col("toxic").isNotNull()).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
        max_training_rows
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(staged(sample)), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    terms = map_texts(lambda raw: hash_terms(raw).tobytes(), "binary", "text")

    with tempfile.TemporaryFile() as file:
        examples = _TrainingExamples(
            staged(texts.select(terms.alias("terms"), "toxic")), file
        )
        model = fit_factorization_machine(
            examples, examples.labels, 1 << _SLOT_BITS, rank, penalty, steps, seed
        )
    # All-zero slots do not affect any score, so prune them before the model is sent to executors.
    slots = np.flatnonzero((model.weights != 0) | model.factors.any(axis=1)).astype(
        np.int32
    )
    weights = model.weights[slots].astype(float)
    factors = model.factors[slots].astype(float)
    return ToxicityModel(slots, FactorizationMachine(model.bias, weights, factors))


def hash_terms(text: bytes) -> np.ndarray:
    """Return the sorted, distinct hash slots of a text's lowercased words and their stems."""
    words = list(set(_WORD.findall(text.decode(errors="replace").lower())))
    word_slots = np.fromiter(
        map(zlib.crc32, map(str.encode, words)), np.uint32, len(words)
    ) % (1 << _SLOT_BITS)
    slots = np.sort(np.concatenate([word_slots, _hash_stems(words)]).astype(np.int32))
    return slots[np.diff(slots, prepend=-1) > 0]


def _hash_stems(words: list[str]) -> np.ndarray:
    """Hash every word prefix within the stem length limits to a slot, as a language-independent form of stemming."""
    code_points = (
        np.array(words, f"U{MAX_STEM_LENGTH}")
        .view(np.uint32)
        .reshape(-1, MAX_STEM_LENGTH)
    )
    hashes = np.cumsum(code_points * _STEM_HASH_MULTIPLIERS, axis=1)[
        :, MIN_STEM_LENGTH - 1 :
    ]
    return hashes[code_points[:, MIN_STEM_LENGTH - 1 :] > 0] >> (64 - _SLOT_BITS)


def _known(slots: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the indices of `terms` in `slots`, skipping terms that are not present."""
    indices = np.searchsorted(slots, terms)
    in_bounds = indices < len(slots)
    return indices[in_bounds][slots[indices[in_bounds]] == terms[in_bounds]]


class _TrainingExamples(Sequence):
    """Training term sets and `labels` in a deterministic order. Terms can be numerous, so they spill to `file`."""

    def __init__(self, rows: DataFrame, file: BinaryIO) -> None:
        keyed_rows = rows.select(
            F.xxhash64("terms", "toxic"), "toxic", "terms"
        ).toLocalIterator()
        self._file = file
        self._index = sorted(
            (key, label, file.tell(), file.write(terms))
            for key, label, terms in keyed_rows
        )
        self.labels = np.array([label for _, label, _, _ in self._index])

    def __len__(self) -> int:
        return len(self._index)

    def __getitem__(self, idx: int) -> np.ndarray:
        _, _, offset, size = self._index[idx]
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), np.int32)
