"""Rule-based URL filtering, with a fallback to character-level models trained on the rule-labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.staging import staged
from lanewise.llm.url_model import calibrate_probability, compute_log_likelihood_ratios
from lanewise.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# One fold of the rule-labelled URLs is held out from training to calibrate the models.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs on the lowercase `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_order: int = 4,
    min_context_count: int = 3,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, returning page_id, host, path, rule, verdict, log_ratio, accept_probability and url.

    The longest matching rule applies, and block rules win ties. A URL that matches no rule is allowed if its
    calibrated acceptance probability is at least `min_probability`. URLs are deduplicated before training. If the
    rules do not yield training examples for both verdicts, there is no meaningful likelihood ratio and unmatched URLs
    are allowed.

    A URL that is null or lacks '://' has an empty host and path. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    text = F.coalesce("url", F.lit(""))
    keyed_pages = pages.select(
        "page_id", "url", text.alias("text"), F.unhex(F.md5(text)).alias("key")
    )
    urls = _with_matching_rule(keyed_pages.select("key", "text").distinct(), rules)
    is_accepted = F.col("rule.verdict") == ALLOW
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    training_label = (
        F.when(is_holdout, None)
        .when(is_accepted, "accepted")
        .when(~is_accepted, "rejected")
    )
    urls = staged(
        urls.select(
            "key",
            "text",
            is_accepted.alias("accepted"),
            training_label.alias("teaches"),
        )
    )

    ratios = staged(compute_log_likelihood_ratios(urls, max_order, min_context_count))
    probability = F.lit(1.0)
    if urls.agg(F.count_distinct("teaches")).first()[0] == 2:
        holdout = urls.where(F.col("accepted").isNotNull() & F.col("teaches").isNull())
        probability = calibrate_probability(
            F.col("log_ratio"), holdout.join(ratios, "key")
        )
    model_verdict = F.when(probability >= min_probability, ALLOW).otherwise(BLOCK)
    return _with_matching_rule(lookup_join(keyed_pages, ratios, ["key"]), rules).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("accept_probability"),
        "url",
    )


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host` and `path` parsed from `text`, and the highest-priority matching `rule` as struct<name, verdict>."""
    host = F.translate(
        F.regexp_extract("text", _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_urls = urls.withColumns(
        {"host": host, "path": F.regexp_extract("text", _HOST_AND_PATH, 2)}
    )

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    null_rule = F.lit(None).cast("struct<name string, verdict string>")
    return parsed_urls.withColumn(
        "rule", F.coalesce(*map(match_rule, sorted_rules), null_rule)
    )
