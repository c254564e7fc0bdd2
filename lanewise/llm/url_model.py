"""Character-level variable-order Markov models of accepted and rejected URLs, using only DataFrame operations.

The models are count tables that are joined rather than collected to the driver, so they scale with the crawl.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.staging import staged
from lanewise.operators.skew import lookup_join

_CLASSES = ("accepted", "rejected")
# Control characters used to pad the start and end of every URL.
_START, _END = "\x02", "\x03"
# Uniform base probability that an untrained model assigns to any character.
_UNSEEN_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


def compute_log_likelihood_ratios(
    urls: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute `log_ratio` for each `key`: log P(text | accepted) - log P(text | rejected), averaged per character.

    `urls` has one row per `key`, with its `text` and the training label `teaches`: 'accepted', 'rejected', or null
    for rows that are only scored. Each character is predicted from up to `max_order` preceding characters.
    Witten-Bell smoothing interpolates each context with the next shorter one, and each model skips contexts that it
    observed fewer than `min_context_count` times.
    """
    padded = F.concat(F.lit(_START * max_order), "text", F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    url_ngrams = urls.select("key", "teaches", F.explode(ngrams).alias("gram"))
    counts = staged(
        url_ngrams.groupBy("gram").agg(
            *(F.count_if(F.col("teaches") == c).alias(c) for c in _CLASSES)
        )
    )
    ratios = staged(_compute_ngram_ratios(counts, max_order, min_context_count))
    # Decimal sums are order-independent, which keeps verdicts deterministic across reruns.
    mean = F.avg(F.col("log_ratio").cast("decimal(13,9)")).cast("double")
    return (
        lookup_join(url_ngrams, ratios, ["gram"], "inner")
        .groupBy("key")
        .agg(mean.alias("log_ratio"))
    )


def calibrate_probability(log_ratio: Column, holdout: DataFrame) -> Column:
    """Return a URL's acceptance probability, calibrated on the `log_ratio` and `accepted` columns of `holdout`.

    Assumes that each class's ratios are normally distributed with a shared variance, so the log-odds are linear in the
    ratio. Falls back to the raw ratio as the log-odds unless both classes are present and the accepted mean is higher.
    """
    stats_df = holdout.groupBy("accepted").agg(
        F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    )
    class_stats = {row[0]: row[1:] for row in stats_df.collect()}
    if len(class_stats) == 2 and class_stats[True][1] > class_stats[False][1]:
        (n_pos, mean_pos, variance_pos), (n_neg, mean_neg, variance_neg) = (
            class_stats[True],
            class_stats[False],
        )
        pooled_variance = max(
            (n_pos * variance_pos + n_neg * variance_neg) / (n_pos + n_neg),
            _MIN_VARIANCE,
        )
        slope = (mean_pos - mean_neg) / pooled_variance
        log_ratio = slope * (log_ratio - (mean_pos + mean_neg) / 2) + math.log(
            n_pos / n_neg
        )
    return 1 / (1 + F.exp(-log_ratio))


def _compute_ngram_ratios(
    ngram_counts: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute the log-likelihood ratio (accepted vs. rejected) of the last character of each full-length `gram`."""
    orders = ngram_counts.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(max_order)))
    )
    suffixes = orders.withColumn("ending", F.right("gram", F.col("order") + 1))
    counts = suffixes.groupBy("ending").agg(*(F.sum(c).alias(c) for c in _CLASSES))
    counts = counts.withColumn("context", F.left("ending", F.length("ending") - 1))
    contexts = counts.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_total") for c in _CLASSES),
        *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in _CLASSES),
    )

    def compute_weights(label: str) -> Column:
        """Return the Witten-Bell terms in P(character | context) = own + rest * P(character | shorter context)."""
        meets_min_count = F.col(f"{label}_total") >= max(min_context_count, 1)
        denominator = F.col(f"{label}_total") + F.col(f"{label}_kinds")
        discounted_prob = F.when(meets_min_count, F.col(label) / denominator).otherwise(
            0.0
        )
        backoff_weight = F.when(
            meets_min_count, F.col(f"{label}_kinds") / denominator
        ).otherwise(1.0)
        return F.struct(
            discounted_prob.alias("own"), backoff_weight.alias("rest")
        ).alias(label)

    def interpolate(label: str) -> Column:
        estimate = F.lit(_UNSEEN_PROBABILITY)
        for order in range(max_order + 1):
            prob, backoff = (
                F.max(F.when(F.col("order") == order, F.col(label)[field]))
                for field in ("own", "rest")
            )
            estimate = prob + backoff * estimate
        return estimate

    weights = lookup_join(counts, contexts, ["context"], "inner").select(
        "ending", *map(compute_weights, _CLASSES)
    )
    per_order = lookup_join(
        suffixes.select("gram", "order", "ending"), weights, ["ending"], "inner"
    )
    return per_order.groupBy("gram").agg(
        F.log(interpolate("accepted") / interpolate("rejected")).alias("log_ratio")
    )
