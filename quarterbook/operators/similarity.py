"""Exact Jaccard similarity joins that avoid an all-pairs comparison.

Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): if a set must share o of its n
tokens with another, it shares at least k of its n - o + k rarest ones. Only sets that overlap on those
rare tokens are compared.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quarterbook.operators.sizing import materialize, materialize_if_needed
from quarterbook.operators.skew import skew_join
from quarterbook.operators.windows import with_running_total

# Sets up to this size are joined on pairs of rare tokens, which is far more selective. Larger sets would
# generate too many pairs, so they are joined on single tokens.
PAIRED_SET_SIZE = 200


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _max_unshared_tokens(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of unshared tokens a set can have and still meet the threshold."""
    return floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )


def _with_token_frequency(df: DataFrame) -> DataFrame:
    return skew_join(
        df, df.groupBy("token").agg(count("*").alias("frequency")), ["token"]
    )


def _build_prefix_index(targets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct target set and prefix token, keeping the smallest name for each set."""
    distinct_targets = targets.groupBy(sort_array("tokens").alias("target_tokens")).agg(
        F.min("name").alias("name")
    )
    token_frequencies = _with_token_frequency(
        materialize_if_needed(distinct_targets).withColumn(
            "token", explode("target_tokens")
        )
    )
    prefix_length = (_max_unshared_tokens(F.size("target_tokens"), threshold) + 1).cast(
        "int"
    )
    rarest_tokens = F.slice(
        sort_array(collect_list(struct("frequency", "token"))), 1, prefix_length
    )
    prefixes = token_frequencies.groupBy("name", "target_tokens").agg(
        rarest_tokens.alias("rarest")
    )
    return prefixes.select(
        "name", "target_tokens", explode("rarest.token").alias("token")
    )


def find_best_matches(
    probes: DataFrame, keys: Sequence[str], targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `name` of each probe's most similar target as `match`, with its `similarity`.

    Both sides hold their distinct tokens in a `tokens` array, and `keys` identify a probe. Ties go to the
    smallest name. The result is null where no target meets the threshold.
    """
    probe_tokens = materialize_if_needed(probes.select(*keys, "tokens")).withColumn(
        "token", explode_outer("tokens")
    )
    candidates = skew_join(
        probe_tokens,
        materialize_if_needed(_build_prefix_index(targets, threshold)),
        ["token"],
        "left",
    ).select(
        *keys,
        "name",
        F.size(array_intersect("tokens", "target_tokens")).alias("shared"),
        (F.size("tokens") + F.size("target_tokens")).alias("sizes"),
    )
    intersection_size = col("shared")
    union_size = col("sizes") - col("shared")
    is_match = col("name").isNotNull() & _meets_threshold(
        intersection_size, union_size, threshold
    )
    sort_key = when(
        is_match, struct((-intersection_size / union_size).alias("opposite"), "name")
    )
    best_matches = candidates.groupBy(*keys).agg(F.min(sort_key).alias("best"))
    return best_matches.select(
        *keys,
        col("best.name").alias("match"),
        (-col("best.opposite")).alias("similarity"),
    )


def _suffix_columns(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"{name}_{suffix}" for name in df.columns)
    )


def _group_identical_sets(set_tokens: DataFrame) -> DataFrame:
    """Map each `id` to `set_id`, the smallest ID with the same tokens, compared by size and a 128-bit fingerprint."""
    hashes = (
        bit_xor(xxhash64(lit(seed), "token")).alias(f"hash{seed}") for seed in (1, 2)
    )
    fingerprints = materialize_if_needed(
        set_tokens.groupBy("id").agg(
            struct(count("*").alias("size"), *hashes).alias("fingerprint")
        )
    )
    canonical_ids = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("set_id"))
    return skew_join(fingerprints, canonical_ids, ["fingerprint"]).select(
        "id", "set_id"
    )


def _rank_tokens(set_tokens: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return tokens shared by distinct sets, each with its rarest-first rank in its set (`place`) and the set `size`."""
    canonical_ids = id_mapping.filter(col("id") == col("set_id")).select("id")
    tokens = materialize_if_needed(
        skew_join(set_tokens, canonical_ids, ["id"], "left_semi")
    ).withColumnRenamed("id", "set_id")
    ranked_tokens = with_running_total(
        materialize_if_needed(_with_token_frequency(tokens)),
        ["set_id"],
        ["frequency", "token"],
    )
    return ranked_tokens.filter(col("frequency") > 1).selectExpr(
        "set_id", "token", "before AS place", "total AS size"
    )


def _build_signatures(ranked_tokens: DataFrame, threshold: Fraction) -> DataFrame:
    size, rank = col("size"), col("place")
    max_unshared = _max_unshared_tokens(size, threshold)
    prefixes = (
        ranked_tokens.filter((size <= PAIRED_SET_SIZE) & (rank < max_unshared + 2))
        .groupBy("set_id", "size")
        .agg(collect_list("token").alias("prefix"))
    )
    pairs = prefixes.withColumn("first", explode("prefix")).withColumn(
        "second", explode("prefix")
    )
    pair_signatures = pairs.filter("first < second").selectExpr(
        "set_id", "size", "xxhash64(first, second) AS signature"
    )
    # A set that could match one too large for pair signatures also needs single-token signatures.
    single_tokens = ranked_tokens.filter(
        _meets_threshold(size, lit(PAIRED_SET_SIZE), threshold)
        & (rank < max_unshared + 1)
    )
    return pair_signatures.unionByName(
        single_tokens.selectExpr("set_id", "size", "xxhash64(token) AS signature")
    )


def _find_similar_sets(ranked_tokens: DataFrame, threshold: Fraction) -> DataFrame:
    signatures = materialize_if_needed(_build_signatures(ranked_tokens, threshold))
    join_sides = (_suffix_columns(signatures, suffix, "signature") for suffix in "ab")
    signature_matches = skew_join(*join_sides, ["signature"], many_to_many=True).drop(
        "signature"
    )
    size_filter = _meets_threshold(
        least("size_a", "size_b"), greatest("size_a", "size_b"), threshold
    )
    candidates = materialize_if_needed(
        signature_matches.filter(
            (col("set_id_a") < col("set_id_b")) & size_filter
        ).distinct()
    )

    tokens = ranked_tokens.select("set_id", "token")
    candidate_tokens = materialize_if_needed(
        skew_join(
            candidates,
            _suffix_columns(tokens, "a", "token"),
            ["set_id_a"],
            many_to_many=True,
        )
    )
    shared_tokens = skew_join(
        candidate_tokens, _suffix_columns(tokens, "b", "token"), ["set_id_b", "token"]
    )
    union_size = col("size_a") + col("size_b") - col("count")
    similar_sets = (
        shared_tokens.groupBy(*candidates.columns)
        .count()
        .filter(_meets_threshold(col("count"), union_size, threshold))
    )
    return similar_sets.select(
        "set_id_a", "set_id_b", (col("count") / union_size).alias("similarity")
    )


def find_similar_pairs(set_tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `id_a` < `id_b` whose token sets meet the threshold, with their exact `similarity`.

    `set_tokens` has one row per distinct `id` and `token`, and full sets are never collected. Identical sets are
    deduplicated first. The threshold must exceed 1/2, so that distinct matching sets share at least two tokens.
    """
    if threshold <= Fraction(1, 2):
        raise ValueError("The threshold must exceed 1/2")
    set_tokens = materialize(set_tokens.select("id", "token"))
    id_mapping = materialize(_group_identical_sets(set_tokens))
    similar_sets = _find_similar_sets(
        materialize(_rank_tokens(set_tokens, id_mapping)), threshold
    )
    identical_sets = id_mapping.filter("id <> set_id").selectExpr(
        "set_id AS set_id_a", "set_id AS set_id_b", "1D AS similarity"
    )

    set_pairs = materialize_if_needed(
        similar_sets.unionByName(identical_sets.distinct())
    )
    pairs_with_id_a = materialize_if_needed(
        skew_join(_suffix_columns(id_mapping, "a"), set_pairs, ["set_id_a"])
    )
    id_pairs = skew_join(
        pairs_with_id_a,
        _suffix_columns(id_mapping, "b"),
        ["set_id_b"],
        many_to_many=True,
    )
    return id_pairs.filter("set_id_a <> set_id_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "similarity"
    )
