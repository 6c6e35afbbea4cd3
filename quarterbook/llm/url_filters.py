"""Allow or block pages by URL, using an allow/block list first and mined association rules as a fallback.

FP-growth finds the itemsets of URL tokens associated with blocked pages. Rules are pruned by support and
confidence, reduced to minimal itemsets, and matched through an inverted index. Everything
runs in the JVM.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from quarterbook.functions.arrays import let
from quarterbook.llm.corpus import read_corpus
from quarterbook.operators.sizing import materialize, union_by_name
from quarterbook.operators.skew import skew_join

ALLOW, BLOCK = "allow", "block"

# Each key is a host, which also matches its subdomains, followed by a path prefix.
LISTED_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Host name keywords that flag advertising, adult, gambling and pharma spam sites when labelling examples.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    The blocked examples that match a rule must number at least `least_examples`, and make up at least
    `support` of all examples and `confidence` of the rule's matches. FP-growth enumerates every subset of a
    frequent URL's tokens, so it only receives each example's `tokens_per_example` most predictive ones. Longer
    examples also go through a level-wise search over all their tokens, so this setting shifts work between
    the two searches without changing the resulting rules.
    """

    support: float = 0.001
    least_examples: int = 3
    confidence: float = 0.95
    tokens_per_example: int = 8


def _extract_url_part(group_idx: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group_idx)


def _extract_host() -> Column:
    return translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _match_listed_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest `rule` that matches `url`, with its `verdict`. Ties are broken by the longer host."""
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule), -rule.index("/")))

    def find_first_match(dotted_host: Column, path: Column) -> Column:
        case_expr = when(
            lit(False), lit(None).cast("struct<rule: string, verdict: string>")
        )
        for rule in sorted_rules:
            domain, _, prefix = rule.partition("/")
            result = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
            case_expr = case_expr.when(
                dotted_host.endswith(f".{domain}") & path.startswith(f"/{prefix}"),
                result,
            )
        return case_expr

    return let(
        array(concat(lit("."), _extract_host()), _extract_url_part(2)),
        lambda parts: find_first_match(parts[0], parts[1]),
    )


def url_tokens() -> Column:
    """Return the distinct tokens of `url`, each prefixed with its component: host, path or query."""

    def tokenise_part(component: str, group_idx: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(group_idx)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenise_part("host", 1),
            tokenise_part("path", 2),
            tokenise_part("query", 3),
        )
    )


def label_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = LISTED_RULES,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Generate weak labels for mining unlabelled pages: a `url` is `blocked` by a listed rule or a word in its host."""
    has_blocked_word = arrays_overlap(
        url_tokens(),
        lit([f"host:{word}" for word in blocked_words]).cast("array<string>"),
    )
    return pages.select(
        "url",
        (
            has_blocked_word | _match_listed_rule(rules)["verdict"].eqNullSafe(BLOCK)
        ).alias("blocked"),
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `items` are a subset of its `tokens`, using the rule's index `token` as join key."""
    postings = df.withColumn("token", explode("tokens"))
    return (
        skew_join(postings, rules, ["token"])
        .filter(size(array_except("items", "tokens")) == 0)
        .drop("token")
    )


def _find_frequent_tokens(examples: DataFrame, min_count: float) -> DataFrame:
    """Return the tokens in at least `min_count` blocked examples, with `uses` and `allowed` counts and `blocked_share`."""
    by_token = examples.select("blocked", explode(url_tokens()).alias("token")).groupBy(
        "token"
    )
    counts = by_token.agg(
        count("*").alias("uses"), count_if("blocked").alias("blocked")
    )
    frequent_tokens = counts.filter(col("blocked") >= min_count)
    return frequent_tokens.selectExpr(
        "token", "uses", "uses - blocked AS allowed", "blocked / uses AS blocked_share"
    )


def _build_baskets(examples: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return `blocked` and the frequent `tokens` of each example that has any, by descending `blocked_share`."""
    exploded = examples.select(
        "example", "blocked", explode(url_tokens()).alias("token")
    )
    tokens = sort_array(collect_list(struct(-col("blocked_share"), "token")))[
        "token"
    ].alias("tokens")
    return (
        skew_join(exploded, frequent_tokens, ["token"])
        .groupBy("example", "blocked")
        .agg(tokens)
        .drop("example")
    )


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: float, config: MiningConfig
) -> DataFrame:
    """Run FP-growth on the most predictive tokens of blocked examples, and return the frequent itemsets as `items`."""
    blocked = baskets.filter("blocked").select(
        F.slice("tokens", 1, config.tokens_per_example).alias("items")
    )
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(blocked.count(), 1), 1.0)
    )
    return fp_growth.fit(blocked).freqItemsets.select("items")


def _extend_itemsets(
    weak_itemsets: DataFrame, profiles: DataFrame, min_count: float
) -> DataFrame:
    """Extend low-confidence itemsets by one token, keeping the frequent ones that occur in a long example.

    As in Apriori, every subset with one token removed must be in `weak_itemsets`. Each token must also exclude
    some allowed example. One that does not can only lower the confidence of the itemset and all its
    supersets, so tokens that always co-occur are never combined.
    """
    matches = _match_rules(
        profiles, weak_itemsets.select("items", col("items")[0].alias("token"))
    )
    suffix = F.slice(
        "tokens",
        array_position("tokens", element_at("items", -1)).cast("int") + 1,
        size("tokens"),
    )
    extended = matches.withColumn("added", explode(suffix)).groupBy(
        concat("items", array("added")).alias("items")
    )
    counts = extended.agg(
        *(F.sum(name).alias(name) for name in ("matched", "blocked")),
        F.max("long").alias("long"),
    )
    frequent = materialize(counts.filter(col("long") & (col("blocked") >= min_count)))
    subsets = frequent.withColumn(
        "part", explode(transform("items", lambda token: array_remove("items", token)))
    )
    joined = skew_join(
        subsets, weak_itemsets.select(col("items").alias("part"), "allowed"), ["part"]
    )
    subset_counts = (
        joined.filter("matched - blocked < allowed")
        .groupBy("items", "matched", "blocked")
        .count()
    )
    candidates = subset_counts.filter(col("count") == size("items"))
    return candidates.selectExpr(
        "items", "matched - blocked AS allowed", "blocked / matched AS blocked_share"
    )


def _mine_long_examples(
    profiles: DataFrame,
    frequent_tokens: DataFrame,
    min_count: float,
    config: MiningConfig,
) -> Iterator[DataFrame]:
    """Yield the `items` of every minimal rule that matches a `long` profile, one DataFrame per itemset size."""
    profile_tokens = (
        profiles.filter("long").select(explode("tokens").alias("token")).distinct()
    )
    itemsets = frequent_tokens.join(profile_tokens, "token").select(
        array("token").alias("items"), "allowed", "blocked_share"
    )
    is_strong = col("blocked_share") >= config.confidence
    while not (itemsets := materialize(itemsets)).isEmpty():
        yield itemsets.filter(is_strong).select("items")
        itemsets = _extend_itemsets(itemsets.filter(~is_strong), profiles, min_count)


def _index_itemsets(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Sort the `items` of each itemset, deduplicate the itemsets, and add the rarest `token` as the index key."""
    sorted_itemsets = materialize(itemsets.select(sort_array("items").alias("items")))
    exploded = skew_join(
        sorted_itemsets.withColumn("token", explode("items")),
        frequent_tokens,
        ["token"],
    )
    return exploded.groupBy("items").agg(
        F.min(struct("uses", "token"))["token"].alias("token")
    )


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine rules from `url` and `blocked`, returning their `items`, index `token`, `support` and `confidence`.

    Rows with a null in either column are ignored, and duplicate rows are all counted. Only minimal rules are
    returned: a rule is dropped if one of its proper subsets is also a rule.
    """
    labelled = examples.select("url", "blocked").dropna()
    examples = materialize(
        labelled.withColumn("example", monotonically_increasing_id())
    )
    min_count = max(config.least_examples, config.support * examples.count(), 1)
    frequent_tokens = materialize(_find_frequent_tokens(examples, min_count))
    baskets = materialize(_build_baskets(examples, frequent_tokens))
    profiles = baskets.groupBy("tokens").agg(
        count("*").alias("matched"), count_if("blocked").alias("blocked")
    )
    is_long = (col("blocked") > 0) & (size("tokens") > config.tokens_per_example)
    profiles = materialize(profiles.withColumn("long", is_long))
    itemsets = _find_frequent_itemsets(
        baskets, min_count, config
    ), *_mine_long_examples(profiles, frequent_tokens, min_count, config)
    candidates = materialize(_index_itemsets(union_by_name(itemsets), frequent_tokens))

    stats = _match_rules(profiles, candidates.withColumn("key", col("token"))).groupBy(
        "key", "items"
    )
    stats = stats.agg(
        F.sum("blocked").alias("support"),
        (F.sum("blocked") / F.sum("matched")).alias("confidence"),
    )
    strong = stats.filter(
        (col("support") >= min_count) & (col("confidence") >= config.confidence)
    )
    strong = materialize(strong.withColumnRenamed("key", "token"))
    redundant = _match_rules(
        strong.select(col("items").alias("tokens")), strong
    ).filter("size(items) < size(tokens)")
    return materialize(
        strong.join(
            redundant.select(col("tokens").alias("items")), "items", "left_anti"
        )
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, rules: Mapping[str, str] = LISTED_RULES
) -> DataFrame:
    """Classify each `url`, returning `page_id`, `host`, `path`, the listed `rule`, `verdict` and best `mined_rule`.

    A listed rule takes precedence; otherwise a page is blocked if a mined rule matches. Mined rules are ranked
    by highest confidence, then highest support, then token sort order. A URL that is null or lacks `://` has
    an empty host and path and is allowed. URLs are never truncated. Every input row produces an output row,
    including duplicates and rows with a null `page_id`. Other columns are ignored.
    """
    urls = pages.select(
        "page_id", "url", md5(coalesce("url", lit(""))).alias("address")
    )
    matched = _match_rules(
        urls.select("address", url_tokens().alias("tokens")), mined_rules
    )
    best_rule = F.min(struct(-col("confidence"), -col("support"), "items"))["items"]
    best_matches = matched.groupBy("address").agg(
        array_join(best_rule, " ").alias("mined_rule")
    )
    joined = skew_join(urls, best_matches, ["address"], "left").withColumn(
        "listed", _match_listed_rule(rules)
    )
    verdict = coalesce(
        "listed.verdict", when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    url_parts = _extract_host().alias("host"), _extract_url_part(2).alias("path")
    return joined.select(
        "page_id", *url_parts, "listed.rule", verdict.alias("verdict"), "mined_rule"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pages with the listed rules and blocked words, mine rules from those labels, and classify every page."""
    pages = read_corpus(spark, data_dir, "pages")
    return classify_urls(pages, mine_rules(label_urls(pages)))
