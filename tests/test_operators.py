"""Test the operators against reference computations on skewed and edge-case input."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from quarterbook.operators import graphs, similarity, windows
from quarterbook.operators.skew import (
    preaggregate_hot_keys,
    find_hot_keys,
    split_by_hot_keys,
    skew_join,
)
from tests.support import assert_same_rows, records


@pytest.fixture
def skewed(spark, at_scale):
    """Return a DataFrame where 50% of rows have key 0 (many are duplicates) and 25% have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 50 END AS key"
    )
    return spark.range(1200, numPartitions=6).selectExpr(
        key_expr, "if(id % 3 = 0, 7, id * 37 % 101) AS value"
    )


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_include_null_and_exclude_infrequent_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert {row["key"] for row in skewed.filter(hot_keys.matches()).collect()} == {
        0,
        None,
    }


def test_salt_bucket_count_scales_with_hot_key_frequency(skewed):
    replicated_df = (
        skewed.select("key")
        .distinct()
        .select("key", find_hot_keys(skewed, ["key"]).every_lane())
    )
    assert dict(replicated_df.groupBy("key").count().filter("count > 1").collect()) == {
        0: 16,
        None: 8,
    }


def test_split_by_hot_keys_preserves_rows_with_partially_null_keys(spark, at_scale):
    pairs = [("a", "b")] * 50 + [
        ("a", None),
        (None, "a"),
        (None, "b"),
        (None, None),
        ("b", "a"),
    ]
    regular_df, hot_df = split_by_hot_keys(
        spark.createDataFrame(pairs, "x string, y string"), ["x", "y"]
    )
    assert (hot_df.count(), regular_df.count()) == (50, 5)


def test_preaggregation_returns_one_row_per_hot_key_and_preserves_sums(skewed):
    aggregated_df = preaggregate_hot_keys(skewed, ["key"], "value", F.sum)
    assert aggregated_df.filter("key = 0 OR key IS NULL").count() == 2
    assert_same_rows(
        aggregated_df.groupBy("key").sum("value"),
        records(skewed.groupBy("key").sum("value")),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, how):
    names = [(0, "a"), (0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")]
    right_df = spark.createDataFrame(names, "key long, name string")
    joined_df = skew_join(skewed, right_df, ["key"], how, many_to_many=how == "inner")
    assert_same_rows(joined_df, records(skewed.join(right_df, "key", how)))


def test_skew_join_balances_partitions(spark, skewed):
    keys_df = spark.range(50).toDF("key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert largest_partition_fraction(skewed.join(keys_df, "key", "left")) > 0.5
        assert (
            largest_partition_fraction(skew_join(skewed, keys_df, ["key"], "left"))
            < 0.3
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_and_quantiles_handle_skewed_groups(skewed):
    groups = defaultdict(list)
    for key, value in skewed.collect():
        groups[key].append(value)
    expected = [
        {"key": key, "value": value, "before": index, "total": len(values)}
        for key, values in groups.items()
        for index, value in enumerate(sorted(values))
    ]
    assert_same_rows(windows.with_running_total(skewed, ["key"], ["value"]), expected)

    ranked_df = windows.rank_values(
        windows.value_counts(skewed, ["key"], "value"), ["key"]
    )
    for key, *quartiles in ranked_df.groupBy("key").agg(*windows.quantiles()).collect():
        assert quartiles == pytest.approx(np.quantile(groups[key], [0.25, 0.5, 0.75]))
    for row in windows.with_lower_median(skewed, ["key"], "value").distinct().collect():
        assert row["median"] == sorted(groups[row["key"]])[(row["group_size"] - 1) // 2]


@pytest.mark.parametrize(
    "combine", [F.sum, F.min, F.max], ids=lambda combine: combine.__name__
)
def test_sliced_preceding_aggregate_matches_single_window(spark, combine):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "if(id % 7 < 5, NULL, id * 37 % 101) AS value"
    )
    args = (df, ["key"], [desc("id")], combine, "value")
    assert_same_rows(
        windows.with_preceding_aggregate_in_slices(*args),
        records(windows.with_preceding_aggregate(*args)),
    )


def test_connected_components_contracts_chains_and_stars_over_multiple_levels(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(1500)]
    star = [(5000, leaf) for leaf in range(5001, 6000)]
    edges = [*chain, *star, (-9, -9), (2**62, -(2**62))]
    rng.shuffle(edges)
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_contraction=300
    )
    members = defaultdict(set)
    for node, component in components_df.collect():
        members[component].add(node)
    expected = [{-9}, {2**62, -(2**62)}, set(range(5000, 6000)), set(range(1501))]
    assert sorted(members.values(), key=len) == expected


def test_follow_pointers_finds_terminal_nodes_and_returns_null_for_cycles(spark):
    pointers = [
        *((node, node + 1) for node in range(70)),
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
    ]
    paths_df = graphs.follow_pointers(
        spark.createDataFrame(pointers, "node int, next int")
    )
    actual = {row["node"]: (row["last"], row["hops"]) for row in paths_df.collect()}
    assert actual == {
        node: (70, 70 - node) if node < 70 else (None, None) for node, _ in pointers
    }


def test_similar_pairs_match_brute_force_jaccard(spark):
    rng = random.Random(2)
    token_sets = [{1}, {1}, {1, 2}]
    for size in (9, 10, 19, 40, 178, 185, 200, 205, 260):
        base = set(rng.sample(range(400), size))
        for _ in range(10):
            dropped = rng.sample(
                sorted(base), rng.randint(0, size // 9) // rng.choice([1, 2, 3])
            )
            token_sets.append(
                base.difference(dropped)
                | set(rng.sample(range(400), rng.randint(0, size // 20)))
            )
    rows = [
        (set_id, token) for set_id, tokens in enumerate(token_sets) for token in tokens
    ]
    tokens_df = spark.createDataFrame(rows, "id int, token int")
    expected = [
        {"id_a": a, "id_b": b, "similarity": len(left & right) / len(left | right)}
        for (a, left), (b, right) in combinations(enumerate(token_sets), 2)
        if 10 * len(left & right) >= 9 * len(left | right)
    ]
    assert len(Counter(row["similarity"] for row in expected)) > 20
    assert_same_rows(
        similarity.find_similar_pairs(tokens_df, Fraction(9, 10)), expected
    )
