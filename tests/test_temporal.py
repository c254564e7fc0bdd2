"""Test bucketed joins, percentiles and connected components against brute-force references, including skewed keys."""

import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lanewise.operators.graph import connected_components
from lanewise.operators.percentiles import histogram, median, percentiles
from lanewise.operators.skew import TILE_COLUMNS, many_to_many_join, tile
from lanewise.operators.temporal import (
    Measure,
    count_where,
    aggregate_nearby_events,
    next_occurrence,
)
from tests.support import at, collect_multiset, make_df, collect_rows

HALF_HOUR = timedelta(minutes=30)


def generate_keyed_timestamps(seed, count):
    """Generate (key, timestamp) pairs on a 10-minute grid with 1 ms jitter, so ties and boundary values are common."""
    rng = random.Random(seed)
    return [
        (
            rng.choice("aaabcd"),
            at(10 * rng.randrange(-30, 30), milliseconds=rng.choice([-1, 0, 0, 1])),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "before, after, include_end, keys",
    [
        (HALF_HOUR, timedelta(0), True, ["key"]),
        (HALF_HOUR, timedelta(0), False, []),
        (timedelta(0), HALF_HOUR, True, ["key"]),
        (timedelta(minutes=10), timedelta(hours=2), False, ["key"]),
        (timedelta(0), timedelta(0), True, ["key"]),
    ],
)
def test_aggregate_nearby_events_matches_brute_force(
    spark, before, after, include_end, keys
):
    anchors = generate_keyed_timestamps(1, 80) + [("lonely", at())]
    events = generate_keyed_timestamps(2, 300)

    def compute_expected_row(key, anchor_ts):
        timestamps = [
            event_ts
            for event_key, event_ts in events
            if (not keys or event_key == key)
            and anchor_ts - before <= event_ts <= anchor_ts + after
            if include_end or event_ts != anchor_ts + after
        ]
        return (
            key,
            anchor_ts,
            len(timestamps),
            min(timestamps, default=None),
            max(timestamps, default=None),
        )

    ts_col = F.col("ts_event")
    result_df = aggregate_nearby_events(
        make_df(spark, "key string, at timestamp", anchors),
        make_df(spark, "key string, ts_event timestamp", events),
        keys,
        "at",
        {
            "n": count_where(),
            "first": Measure(F.min, ts_col),
            "last": Measure(F.max, ts_col),
        },
        before,
        after,
        include_end,
    )
    assert collect_multiset(result_df) == Counter(
        compute_expected_row(*anchor) for anchor in anchors
    )


@pytest.mark.parametrize("strictly_later", [False, True])
def test_next_occurrence_matches_brute_force(spark, strictly_later):
    starts = generate_keyed_timestamps(3, 200)
    ends = generate_keyed_timestamps(4, 25) + [("b", at(days=400))]

    def find_next_end(key, ts):
        candidates = [
            end
            for end_key, end in ends
            if end_key == key and (end > ts or end == ts and not strictly_later)
        ]
        return min(candidates, default=None)

    rows = [(*row, True) for row in starts] + [(*row, False) for row in ends]
    events_df = make_df(spark, "key string, ts_event timestamp, start boolean", rows)
    result_df = next_occurrence(
        events_df, ["key"], F.col("start"), ~F.col("start"), strictly_later
    )
    assert collect_multiset(result_df) == Counter(
        (*start, n, find_next_end(*start)) for start, n in Counter(starts).items()
    )


@pytest.mark.parametrize("narrow, spread", [(True, 50), (False, 10**10)])
def test_percentiles_use_floor_index_for_all_group_sizes(spark, narrow, spread):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randint(-spread, spread) for _ in range(size))
        for size in range(1, 205)
    }
    groups[None] = [10, 20, 30, 40]
    df = make_df(
        spark,
        "key int, value bigint",
        [(key, value) for key in groups for value in [*groups[key], None]],
    )
    result_df = percentiles(
        histogram(df, ["key"], "value"),
        ["key"],
        "value",
        {"a": 50, "b": 95, "c": 99},
        narrow,
    )
    assert collect_multiset(result_df) == Counter(
        (
            key,
            len(values),
            *(values[percent * len(values) // 100] for percent in (50, 95, 99)),
        )
        for key, values in groups.items()
    )


def test_median_averages_two_middle_values(spark):
    groups = {1: [5], 2: [1, 10**9], 3: [1, 1, 2, 2], 4: [3, 3, 3, 10**12]}
    df = make_df(
        spark,
        "key int, value bigint",
        [(key, value) for key in groups for value in groups[key]],
    )
    result_df = median(histogram(df, ["key"], "value"), ["key"], "value")
    assert dict(collect_rows(result_df, "key", "median")) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_tiled_join_matches_regular_join(spark):
    rng = random.Random(6)
    left_rows = [(rng.choice("aaabc"), rng.choice([1, 1, 2, None])) for _ in range(90)]
    right_rows = [(rng.choice([*"aaabd", None]), rng.randrange(9)) for _ in range(70)]
    left = make_df(spark, "key string, a int", left_rows)
    right = make_df(spark, "key string, b int", right_rows)
    assert collect_multiset(
        many_to_many_join(left, right, ["key"], tile_rows=8)
    ) == collect_multiset(left.join(right, "key"))


def test_hot_key_is_distributed_across_tiles(spark):
    skewed_df = spark.range(3000).select(F.lit("hot").alias("key"), "id")
    for tiled_df in tile(skewed_df, skewed_df, ["key"], tile_rows=300):
        assert (
            tiled_df.groupBy(*TILE_COLUMNS).count().agg(F.max("count")).first()[0] < 400
        )


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(7)
    chain = rng.sample(range(200), 200)
    edges = (
        list(zip(chain, chain[1:]))
        + [(399, leaf) for leaf in range(200, 399)]
        + [(999, 999)]
    )
    edges += [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)
    ] * 2
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(make_df(spark, "one int, other int", edges))
    assert collect_multiset(result_df) == Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
