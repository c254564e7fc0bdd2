"""Test URL rules, and the character n-gram models against a recursive reference. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lanewise.llm import plans, url_filter, url_model
from lanewise.llm.staging import staged
from lanewise.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from lanewise.llm.url_model import calibrate_probability, compute_log_likelihood_ratios
from tests.llm.corpus import get_physical_plan, add_conflicting_columns
from tests.support import collect_multiset, make_df, collect_rows


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def mean_log_probability(
    text: str, examples: list[str], order: int, min_count: int
) -> float:
    def extract_ngrams(string: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + string + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1

    def estimate_probability(context: str, character: str) -> float:
        backoff_probability = (
            estimate_probability(context[1:], character) if context else 1 / 256
        )
        counts = counts_by_context[context]
        if counts.total() < min_count:
            return backoff_probability
        return (counts[character] + len(counts) * backoff_probability) / (
            counts.total() + len(counts)
        )

    return sum(
        math.log(estimate_probability(*ngram)) for ngram in extract_ngrams(text)
    ) / (len(text) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://Shop.EXAMPLE.com/en/1?x=/es/": (
            "shop.example.com",
            "/en/1",
            "example.com/en/",
        ),
        "http://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/"),
        "http://x.net/es": ("x.net", "/es", None),
        "http://x.com": ("x.com", "", None),
        "http://x.com:80/a": ("x.com:80", "/a", None),
        "http://É.org?u=http://b.com/": ("É.org", "", None),
        "x.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = collect_rows(
        filter_urls(pages(spark, expected), plans.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert {url: tuple(parts) for url, *parts, _ in rows} == expected
    verdicts = {rule.name: rule.verdict for rule in plans.URL_RULES}
    assert all(
        verdict == verdicts[rule] if rule else verdict in (ALLOW, BLOCK)
        for *_, rule, verdict in rows
    )


def test_log_likelihood_ratios_match_reference(spark):
    rng = random.Random(0)
    accepted = ["".join(rng.choices("aab/é", k=12)) for _ in range(15)]
    rejected = ["".join(rng.choices("abb-😀", k=9)) for _ in range(10)]
    rows = [(text, "accepted") for text in accepted] + [
        (text, "rejected") for text in rejected
    ]
    rows += [("", None), ("new\nletters", None), ("ab/" * 20_000, None)]
    urls_df = make_df(
        spark,
        "key long, text string, teaches string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    expected = [
        mean_log_probability(text, accepted, 3, 3)
        - mean_log_probability(text, rejected, 3, 3)
        for text, _ in rows
    ]
    actual = [
        ratio
        for _, ratio in sorted(
            collect_rows(compute_log_likelihood_ratios(urls_df, 3, 3))
        )
    ]
    assert actual == pytest.approx(expected, abs=1e-8)


def test_character_model_classifies_unlisted_hosts_without_python_on_executors(spark):
    rng = random.Random(1)

    def make_article_url(tld: str) -> str:
        return f"https://{rng.choice(['library', 'museum', 'science'])}.{tld}/articles/{rng.randrange(9999)}"

    def make_spam_url(tld: str) -> str:
        return f"https://{'-'.join(rng.sample(['win', 'cash', 'bonus', 'xx'], 3))}.{tld}/?r={rng.randrange(9999)}"

    listed_urls = [make_article_url("edu") for _ in range(80)] + [
        make_spam_url("biz") for _ in range(80)
    ]
    expected = {make_article_url("org"): ALLOW for _ in range(20)} | {
        make_spam_url("org"): BLOCK for _ in range(20)
    }
    with mock.patch.object(
        url_filter, "staged", wraps=staged
    ) as spy, mock.patch.object(url_model, "staged", spy):
        classified_df = filter_urls(
            pages(spark, [*listed_urls, *expected]),
            [UrlRule(ALLOW, "edu"), UrlRule(BLOCK, "biz")],
        )
    assert (
        dict(collect_rows(classified_df.where("rule IS NULL"), "url", "verdict"))
        == expected
    )
    physical_plans = "".join(
        get_physical_plan(df)
        for df in [classified_df, *(call.args[0] for call in spy.call_args_list)]
    )
    assert not any(
        node in physical_plans for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_calibration_places_decision_boundary_between_classes(spark):
    scores = [(3.0, True), (5.0, True), (0.0, False), (2.0, False)]
    held_out_df = make_df(spark, "log_ratio double, accepted boolean", scores)
    actual = (
        spark.range(1)
        .select(
            *(calibrate_probability(F.lit(ratio), held_out_df) for ratio in (2.5, 3.5))
        )
        .first()
    )
    assert list(actual) == pytest.approx([0.5, 1 / (1 + math.exp(-3))])


def test_handles_duplicate_rows_conflicting_columns_and_no_training_examples(spark):
    rows = [(1, "http://a.org/"), (1, "http://a.org/"), (None, "http://a.net/fr/")]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id long, url string", rows), "host rule key text verdict"
    )
    assert collect_multiset(
        filter_urls(pages_df, plans.URL_RULES), "page_id", "verdict"
    ) == {(1, ALLOW): 2, (None, BLOCK): 1}
    assert filter_urls(pages_df.limit(0), []).count() == 0
