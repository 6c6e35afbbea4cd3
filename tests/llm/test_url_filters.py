"""Test listed rules against hand-computed results and mined rules against brute force. All URLs are synthetic."""

import random
from dataclasses import replace
from itertools import combinations

import pytest

from quarterbook.llm.url_filters import (
    MiningConfig,
    classify_urls,
    mine_rules,
    url_verdicts,
)
from tests.llm.support import is_jvm_only
from tests.support import read_records, records

MINING_CONFIG = MiningConfig(support=0.02, confidence=0.9)


def labelled_examples() -> list[tuple[str, bool, set[str]]]:
    """Generate URLs labelled as blocked for `win` + `prize` or `deals` + `net` + `ref`, with 2% label noise."""
    rng, examples = random.Random(21), []
    for i in range(900):
        host = rng.choice(["win", "deals", "news"])
        tld = rng.choice(["net", "info"])
        path = rng.choice(["prize", "sport", "home"])
        query_key = rng.choice(["ref", "page"])
        blocked = (host, path) == ("win", "prize") or (host, tld, query_key) == (
            "deals",
            "net",
            "ref",
        )
        tokens = {f"host:{host}", f"host:{tld}", f"path:{path}", f"query:{query_key}"}
        examples.append(
            (
                f"http://{host}.{tld}/{path}/{i}?{query_key}",
                blocked != (rng.random() < 0.02),
                tokens,
            )
        )
    return examples


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(url, blocked, "extra") for url, blocked, _ in labelled_examples()]
    rows += [(None, True, ""), ("http://a", None, "")]
    return mine_rules(
        spark.createDataFrame(rows, "url string, blocked boolean, token string"),
        MINING_CONFIG,
    )


def brute_force_minimal_rules(
    examples: list[tuple[str, bool, set[str]]],
) -> dict[tuple, int]:
    """Return the support count of each minimal rule by enumerating every token subset of every example."""
    baskets = {tuple(sorted(tokens)) for _, _, tokens in examples}
    strong_rules = {}
    for items in {
        subset
        for basket in baskets
        for size in range(len(basket))
        for subset in combinations(basket, size + 1)
    }:
        labels = [
            blocked for _, blocked, tokens in examples if tokens.issuperset(items)
        ]
        if (
            sum(labels) >= MINING_CONFIG.support * len(examples)
            and sum(labels) / len(labels) >= MINING_CONFIG.confidence
        ):
            strong_rules[items] = sum(labels)
    return {
        items: count
        for items, count in strong_rules.items()
        if not any(set(other) < set(items) for other in strong_rules)
    }


def test_mined_rules_match_brute_force_minimal_rules(mined):
    expected = brute_force_minimal_rules(labelled_examples())
    assert set(expected) == {
        ("host:win", "path:prize"),
        ("host:deals", "host:net", "query:ref"),
    }
    assert {tuple(row["items"]): row["support"] for row in records(mined)} == expected


def test_finds_all_rules_when_examples_exceed_token_limit(spark):
    rng, examples = random.Random(22), []
    for _ in range(600):
        segments = set(rng.sample("abcdefghij", rng.choice([1, 2, 2, 5, 6, 7])))
        blocked = any(
            segments.issuperset(itemset) for itemset in ("ab", "cde", "fghi")
        ) != (rng.random() < 0.02)
        tokens = {"host:site", *(f"path:{segment}" for segment in segments)}
        examples.append((f"http://site/{'/'.join(sorted(segments))}", blocked, tokens))
    examples_df = spark.createDataFrame(
        [example[:2] for example in examples], "url string, blocked boolean"
    )
    actual = records(
        mine_rules(examples_df, replace(MINING_CONFIG, tokens_per_example=3))
    )
    expected = brute_force_minimal_rules(examples)
    assert {2, 3, 4} <= set(map(len, expected)) and len(actual) == len(expected)
    assert {tuple(row["items"]): row["support"] for row in actual} == expected


def test_applies_longest_listed_rule_and_falls_back_to_mined_rules(
    spark, mined, at_scale
):
    long_path = "/" + "a/" * 50_000 + "prize"
    expected = {
        "https://WWW.Example.ORG/es/x?a#b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x?y://É.com/de/://z\n": ("É.com", "/de/://z\n", "com/de/", "block"),
        "http://win.com/fr/prize": ("win.com", "/fr/prize", "com/fr/", "allow"),
        "http://big-WIN.biz/a/prize.html": (
            "big-win.biz",
            "/a/prize.html",
            None,
            "block",
        ),
        "http://prize.biz/win#prize": ("prize.biz", "/win", None, "allow"),
        f"http://win.biz{long_path}": ("win.biz", long_path, None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), *[(None, "http://win.net/prize")] * 2]
    pages_df = spark.createDataFrame(rows, "page_id long, url string").selectExpr(
        "*", "'x' AS host", "'x' AS rule"
    )
    actual = classify_urls(pages_df, mined).collect()
    assert len(actual) == len(rows)
    assert {row[0]: row[1:5] for row in actual} == {
        None: ("win.net", "/prize", None, "block")
    } | dict(enumerate(expected.values()))
    assert classify_urls(pages_df.limit(0), mined).collect() == []


def test_frequent_url_with_many_tokens_does_not_cause_itemset_explosion(spark):
    frequent_url = "http://spam.net/" + "/".join(f"w{i}" for i in range(60))
    rows = [(frequent_url, True)] * 50 + [("http://a.net", False)] * 99
    rules = records(
        mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    )
    assert ["host:spam"] in [row["items"] for row in rules] and all(
        len(row["items"]) == 1 for row in rules
    )


def test_tokens_shared_with_allowed_urls_do_not_cause_itemset_explosion(spark):
    def make_url(*segments: str) -> str:
        return "http://site/" + "/".join([*segments, *(f"w{i}" for i in range(60))])

    rows = [(make_url("x", "y"), True)] * 20 + [
        (make_url("x"), False),
        (make_url("y"), False),
    ] * 20
    rows += [("http://other/x", False), ("http://other/y", False)] * 40
    rules = records(
        mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    )
    assert [row["items"] for row in rules] == [["path:x", "path:y"]]


def test_empty_input_returns_no_rules(spark):
    assert (
        mine_rules(spark.createDataFrame([], "url string, blocked boolean")).collect()
        == []
    )


def test_mined_rules_block_spam_hosts_and_allow_most_unlisted_sample_pages(
    spark, large_sample_dir
):
    verdicts_df = url_verdicts(spark, large_sample_dir)
    assert is_jvm_only(verdicts_df) and len(actual := records(verdicts_df)) == len(
        read_records(large_sample_dir, "pages")
    )
    unlisted = [row for row in actual if row["rule"] is None]
    assert all(
        row["verdict"] == "block"
        for row in unlisted
        if "casino" in row["host"] or "pills" in row["host"]
    )
    assert 0 < sum(row["verdict"] == "block" for row in unlisted) < 0.1 * len(unlisted)
