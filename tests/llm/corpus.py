"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ka lo mi ne ru sa te vo wi zu bré ñu".split()
_COMMON_WORDS = "the of and to in is it on".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with about a third drawn from a short stop word list."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a three-partition DataFrame with one document per text and IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("extra")))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component, using naive label propagation."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
