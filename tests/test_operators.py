"""Test the generic operators against brute-force implementations in plain Python."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, sort_array

from tests.building import time_at, create_dataframe, values
from wakeline.operators.graph import nearest_sources, with_component
from wakeline.operators.joins import as_of_join, lookup_join
from wakeline.operators.picking import (
    highest_per_key,
    lowest_per_key,
    combine_summaries,
    top_n_rows,
)
from wakeline.operators.proximity import find_nearby_pairs, edit_distance_join
from wakeline.operators.quantiles import exact_median, order_statistics, percentile_rank
from wakeline.operators.sequences import consecutive_pairs
from wakeline.operators.skew import find_hot_keys, split


@pytest.fixture
def rng():
    return random.Random(11)


def test_per_key_selection_keeps_whole_row_and_sorts_nulls_first(spark):
    df = create_dataframe(
        spark,
        "k int, o int, v string",
        [(1, 2, None), (1, 1, "a"), (1, None, "b"), (None, 5, "c")],
    )
    assert values(lowest_per_key(df, ["k"], ["o"], ["v"]), "k", "v") == [
        (None, "c"),
        (1, "b"),
    ]
    assert values(highest_per_key(df, ["k"], [col("o")], ["o", "v"]), "o", "v") == [
        (2, None),
        (5, "c"),
    ]


def test_top_n_rows_and_combine_summaries(spark):
    numbers = create_dataframe(spark, "id int", zip(range(100)))
    top = top_n_rows(numbers.withColumn("score", col("id") % 50), 3, ["score"], ["id"])
    assert values(top, "row_rank", "id") == [(1, 49), (2, 99), (3, 48)]
    summary = combine_summaries(
        numbers.filter("id < 0"), numbers.agg(F.max("id").alias("top"))
    )
    assert values(summary, "id", "top") == [(None, 99)]


def test_split_by_hot_keys_preserves_all_rows(cramped):
    df = create_dataframe(cramped, "k int", [(None,)] * 21 + [(1,)] * 21 + [(2,)] * 20)
    hot, balanced = split(df, find_hot_keys(df, ["k"]))
    assert values(hot, "k") == [None] * 21 + [1] * 21
    assert values(balanced, "k") == [2] * 20


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_when_too_large_to_broadcast(cramped, how):
    keys = [None] * 30 + [1] * 30 + [2] * 30 + list(range(12))
    facts = create_dataframe(cramped, "n int, k int", enumerate(keys))
    lookup = create_dataframe(
        cramped, "k int, v int", [(None, 0), *((key, -key) for key in range(1, 20, 2))]
    )
    expected = facts.join(lookup, "k", how)
    joined = lookup_join(facts, lookup, ["k"], how)
    assert joined.columns == expected.columns
    assert values(joined, *joined.columns) == values(expected, *expected.columns)


@pytest.mark.parametrize(
    ("forward", "strict"), list(itertools.product([False, True], repeat=2))
)
def test_as_of_join_across_days(spark, rng, forward, strict):
    events = [
        (mmsi, time_at(second, days=day))
        for mmsi in (1, 2)
        for day in range(0, 14, 2)
        for second in (-1, 0, 1)
    ]
    probes = [*rng.sample(events, 30), (3, time_at())]
    versions = rng.sample(events, 12)

    def expected_match(mmsi, time):
        times = [
            ts
            for version_mmsi, ts in versions
            if version_mmsi == mmsi and not (strict and ts == time)
        ]
        if forward:
            return min((ts for ts in times if ts >= time), default=None)
        return max((ts for ts in times if ts <= time), default=None)

    joined = as_of_join(
        create_dataframe(spark, "mmsi int, asked timestamp_ntz", probes),
        "asked",
        create_dataframe(spark, "mmsi int, event_time timestamp_ntz", versions),
        ["event_time"],
        forward=forward,
        strict=strict,
    )
    assert values(joined, *joined.columns) == [
        (*probe, expected_match(*probe)) for probe in sorted(probes)
    ]


def test_consecutive_pairs_span_empty_segments(spark, rng):
    numbers = sorted(rng.sample(range(-200, 200), 60))
    df = create_dataframe(
        spark,
        "k int, n int, v int",
        [(1, number, -number) for number in numbers] + [(2, 0, 0)],
    )
    pairs = consecutive_pairs(df, "k", "n", shiftright("n", 3), ["v"])
    assert values(pairs, "prev_n", "n", "prev_v") == [
        (a, b, -a) for a, b in itertools.pairwise(numbers)
    ]


def test_order_statistics_are_exact(spark, rng):
    groups = {
        size: [rng.choice([5, rng.randrange(-(10**6), 10**6)]) for _ in range(size)]
        for size in (1, 2, 20, 501)
    }
    df = create_dataframe(
        spark,
        "k int, v bigint",
        [(key, value) for key in groups for value in [None, *groups[key]]],
    )
    actual = order_statistics(
        df.groupBy("k", "v").count(), ["k"], "v", {"p95": percentile_rank(95)}
    )
    assert dict(actual.collect()) == {
        size: sorted(groups[size])[math.ceil(size * 95 / 100) - 1] for size in groups
    }
    medians = exact_median(df, ["k"], "v", "median")
    assert dict(medians.collect()) == {
        size: statistics.median(groups[size]) for size in groups
    }


def test_connected_components_of_long_chain_star_and_ring(spark, rng):
    node_ids = rng.sample(range(-1000, 1000), 400)
    chain = node_ids[:300]
    star = node_ids[300:390]
    ring = node_ids[390:399]
    isolated = node_ids[399:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(ring * 2),
    ]
    nodes = create_dataframe(spark, "n bigint", [(node_id,) for node_id in node_ids])
    labelled = with_component(
        nodes, "n", create_dataframe(spark, "a bigint, b bigint", edges)
    )
    components = labelled.groupBy("component").agg(
        sort_array(collect_list("n")).alias("members")
    )
    assert values(components, "members") == sorted(
        map(sorted, [chain, star, ring, isolated])
    )


def test_nearest_sources_breaks_ties_by_lowest_id(spark):
    edges = create_dataframe(
        spark,
        "a int, b int",
        [(9, 1), (1, 2), (2, 3), (3, 8), (2, 4), (4, 5), (5, 2), (6, 7)],
    )
    reached = nearest_sources(
        create_dataframe(spark, "node int", [(8,), (9,), (10,)]), edges
    )
    assert {row.node: (row.hops, row.source) for row in reached.collect()} == {
        **{8: (0, 8), 9: (0, 9), 10: (0, 10)},
        **{1: (1, 9), 3: (1, 8), 2: (2, 8), 4: (3, 8), 5: (3, 8)},
    }


def test_nearest_sources_traverses_entire_chain(spark):
    edges = create_dataframe(spark, "a int, b int", itertools.pairwise(range(26)))
    reached = nearest_sources(create_dataframe(spark, "node int", [(0,)]), edges)
    assert values(reached, "node", "hops") == [(node, node) for node in range(26)]


@pytest.mark.parametrize("crowd", [3, 500])
def test_finds_nearby_pairs_including_poles_and_antimeridian(spark, rng, crowd):
    points = []
    for latitude, longitude in [
        (0, 0),
        (51, 3),
        (-75, 180),
        (89.99, -180),
        (90, 0),
        (-90, 0),
    ]:
        lon_spread = min(180, 0.012 / math.cos(math.radians(latitude)))
        for _ in range(50):
            point_lat = max(-90, min(90, latitude + rng.uniform(-0.012, 0.012)))
            points.append(
                (
                    point_lat,
                    (longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360
                    - 180,
                )
            )
    fixes = [(index % 2, index, *point) for index, point in enumerate(points)]

    def to_unit_vector(fix):
        lat, lon = map(math.radians, fix[2:])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    max_chord = 2 * math.sin(math.radians(0.25 / 60) / 2)
    pairs = (
        pair
        for pair in itertools.combinations(fixes, 2)
        if math.dist(*map(to_unit_vector, pair)) <= max_chord
    )
    expected = sorted((a[0], a[1], b[1]) for a, b in pairs if a[0] == b[0])
    actual = find_nearby_pairs(
        create_dataframe(
            spark, "slot int, mmsi int, latitude double, longitude double", fixes
        ),
        0.25,
        crowd,
    )
    assert len(expected) > 300
    assert values(actual, *actual.columns) == expected


def test_edit_distance_join_finds_all_pairs(spark, rng):
    def levenshtein(text, word):
        costs = range(len(word) + 1)
        for text_char in text:
            row = [costs[0] + 1]
            for index, word_char in enumerate(word):
                row.append(
                    min(
                        row[-1] + 1,
                        costs[index + 1] + 1,
                        costs[index] + (text_char != word_char),
                    )
                )
            costs = row
        return costs[-1]

    texts, words = (
        {"".join(rng.choices("AB ", k=rng.randint(1, 9))) for _ in range(80)}
        for _ in range(2)
    )
    actual = edit_distance_join(
        create_dataframe(spark, "text string", zip(texts)),
        create_dataframe(spark, "word string", zip(words)),
        2,
    )
    expected = {
        (*pair, levenshtein(*pair))
        for pair in itertools.product(texts, words)
        if levenshtein(*pair) <= 2
    }
    assert set(values(actual, *actual.columns)) == expected
