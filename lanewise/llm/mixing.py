"""Mix sources to target weights using hierarchical token budgets.

The corpus forms a tree, such as domain, language, source, over which `budgets` allocates tokens top-down. Each leaf
then fills its budget by taking documents in a seeded order, epoch by epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.budgets import Mixture, compute_leaf_budgets
from lanewise.llm.ordering import with_exclusive_prefix_sum
from lanewise.llm.staging import staged
from lanewise.operators.skew import lookup_join


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a token estimate that needs no tokenizer. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Sample `docs`, returning each row once per epoch that selects it. Add or replace the 0-based `epoch` column.

    Each epoch orders a leaf's documents by a hash of the seed, the epoch and `doc_id`. The leaf takes the shortest
    prefix of its epochs that meets its budget, so it overshoots by less than one document. `token_count` is the size
    of a row and defaults to `word_count`. The sampling plan has one row per leaf, with no limit on the number of
    leaves. Document text is shuffled only if Spark finds the plan too large to broadcast.

    A null in a level column is treated as a distinct value. Rows with a null or zero token count use no budget and are
    included if they fall in the prefix, but a leaf with no budget yields no rows. Within a leaf, rows with equal or
    null ids are selected or dropped together. Empty input produces an empty result.
    """
    leaf = F.array(*(F.col(level).cast("string") for level in mixture.levels)).alias(
        "leaf"
    )
    n_tokens = F.greatest(
        word_count() if token_count is None else token_count, F.lit(0)
    ).cast("long")
    plan = _build_sampling_plan(
        staged(docs.select(leaf, "doc_id", n_tokens.alias("tokens"))), mixture
    )

    joined = lookup_join(
        docs.drop("epoch").select(F.struct("*").alias("row"), leaf, "doc_id"),
        plan,
        ["leaf"],
        "inner",
    )
    in_prefix = F.struct(
        _partial_epoch_sort_key(mixture.seed).alias("turn"), "doc_id"
    ) <= F.col("last")
    n_epochs = F.col("full_epochs") + F.when(in_prefix, 1).otherwise(0)
    epochs = F.sequence(F.lit(0), (n_epochs - 1).cast("int"))
    return (
        joined.where(n_epochs > 0)
        .withColumn("epoch", F.explode(epochs))
        .select("row.*", "epoch")
    )


def _partial_epoch_sort_key(seed: int) -> Column:
    """Return a document's sort key for its leaf's final, partial epoch."""
    return F.xxhash64(F.lit(seed), "full_epochs", "doc_id")


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """For each leaf with a budget, return `full_epochs` and the partial epoch's inclusive cutoff (`last`), if any."""
    budgets = compute_leaf_budgets(
        staged(doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))), mixture
    )
    epoch_exprs = "leaf", "budget div tokens AS full_epochs", "budget % tokens AS rest"
    leaves = staged(budgets.where("budget > 0").selectExpr(*epoch_exprs))

    candidates = lookup_join(doc_sizes, leaves.where("rest > 0"), ["leaf"], "inner")
    candidates = candidates.groupBy(
        "leaf", "rest", _partial_epoch_sort_key(mixture.seed).alias("turn"), "doc_id"
    ).agg(F.sum("tokens").alias("n"))
    selected = with_exclusive_prefix_sum(
        candidates, "leaf", ["turn", "doc_id"], F.col("n"), "before"
    ).where("before < rest")
    cutoffs = selected.groupBy("leaf").agg(
        F.max(F.struct("turn", "doc_id")).alias("last")
    )
    return staged(leaves.join(cutoffs, "leaf", "left").drop("rest"))
