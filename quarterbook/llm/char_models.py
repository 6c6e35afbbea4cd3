"""Character n-gram language models with interpolated Kneser-Ney smoothing, estimated with Spark.

A model is a table of n-grams of every length up to its order. With `share` and `backoff` from that table,

    P(last character | context) = share(n-gram) + backoff(context) * P(last character | shorter context)

A missing n-gram has a `share` (discounted probability) of 0, and a missing context has a `backoff` weight of 1.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    length,
    lit,
    log2,
    sort_array,
    struct,
    substring,
    when,
)

from quarterbook.llm.arrays import (
    GOLDEN,
    Ragged,
    code_points,
    hash_windows,
    look_up,
    concat_ranges,
    sum_by_key,
    slice_text_batches,
)
from quarterbook.llm.corpus import Batches, map_batches, valid_utf8_text
from quarterbook.operators.sizing import materialize

# Uniform base probability of a character, where the backoff recursion ends.
UNIFORM_PROBABILITY = 2.0**-16

_SPACE = ord(" ")

# Number of log-scale count buckets (levels) per doubling, used to choose the pruning cutoff.
_LEVELS = 4


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def normalize_letters(texts: pa.Array) -> Ragged:
    """Normalize texts to model input: runs of lowercase letters, each followed by a single space."""
    characters = code_points(texts)
    char_map = np.bincount(characters.values).astype(np.uint32)
    alphabet = np.flatnonzero(char_map)
    char_map[alphabet] = [_normalize_char(chr(code_point)) for code_point in alphabet]
    normalized = Ragged(char_map[characters.values], characters.offsets).padded(
        0, 1, _SPACE
    )
    is_space = normalized.values == _SPACE
    return normalized.keep(~(is_space & np.roll(is_space, 1)))


def distinct_ngrams(letters: Ragged, order: int) -> tuple[np.ndarray, Ragged]:
    """Return a matrix of the distinct n-grams and, for each character, the row index of the n-gram ending at it."""
    padded = letters.padded(order - 1, 0, _SPACE)
    starts = concat_ranges(padded.offsets[:-1], letters.lengths)
    encoded = pa.array(hash_windows(padded.values, order)[starts]).dictionary_encode()
    rows = encoded.indices.to_numpy().astype(np.int64)
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[rows] = starts
    return padded.values[distinct_starts[:, None] + np.arange(order)], Ragged(
        rows, letters.offsets
    )


def ngrams_to_strings(ngrams: np.ndarray) -> pa.Array:
    """Convert each row of an n-gram matrix to a string."""
    return pa.array(ngrams.view(f"<U{ngrams.shape[1]}").ravel(), pa.string())


def _count_ngrams(batches: Batches, order: int) -> Batches:
    def iter_counts() -> Iterator[pa.Table]:
        for batch in slice_text_batches(batches):
            for label in batch["label"].unique():
                ngrams, rows = distinct_ngrams(
                    normalize_letters(
                        batch["text"].filter(pc.equal(batch["label"], label))
                    ),
                    order,
                )
                labels = pa.repeat(label, len(ngrams))
                yield pa.table(
                    {
                        "label": labels,
                        "gram": ngrams_to_strings(ngrams),
                        "count": np.bincount(rows.values),
                    }
                )

    return sum_by_key(iter_counts(), ["label", "gram"])


def _compute_discounts_and_cutoffs(ngrams: DataFrame, max_ngrams: float) -> DataFrame:
    """Compute, per label and n-gram length, the `discount` and the lowest level (`least`) that fits its size budget."""
    histograms = defaultdict(dict)
    for label, size, level, count in (
        ngrams.groupBy("label", "size", "level").count().collect()
    ):
        histograms[label, size][level] = count
    params = []
    for (label, size), level_counts in histograms.items():
        singletons = level_counts.get(0, 0) + 1
        doubletons = level_counts.get(_LEVELS, 0) + 1
        levels_desc = sorted(level_counts, reverse=True)
        within_budget = np.cumsum(
            [level_counts[level] for level in levels_desc]
        ) <= max_ngrams / len(histograms)
        min_level = (
            levels_desc[within_budget.sum() - 1]
            if within_budget.any()
            else levels_desc[0] + 1
        )
        params.append(
            {
                "label": label,
                "size": size,
                "discount": singletons / (singletons + 2 * doubletons),
                "least": min_level,
            }
        )
    schema = pa.schema(
        {
            "label": pa.string(),
            "size": pa.int32(),
            "discount": pa.float64(),
            "least": pa.int64(),
        }
    )
    return ngrams.sparkSession.createDataFrame(pa.Table.from_pylist(params, schema))


def estimate_char_models(
    texts: DataFrame, order: int, max_ngrams: float = np.inf
) -> DataFrame:
    """Return `gram`, `count`, `share` and `backoff` rows for each `label` whose `text` contains letters.

    `label` must have low cardinality. All text is counted, and lower-order n-grams use continuation counts (the
    number of distinct preceding characters). If `max_ngrams` is set, the models keep at most that many n-grams in
    total, chosen by frequency. Pruned probability mass goes to the backoff weight, so probabilities still sum to 1.
    """
    schema = "label string, gram string, count bigint"
    partial_counts = map_batches(
        texts.select("label", valid_utf8_text()),
        partial(_count_ngrams, order=order),
        schema,
    )
    highest_order = materialize(
        partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    )
    suffixes = array(
        *(substring("gram", -size, size) for size in range(2, order + 1))
    ).cast("array<string>")
    distinct_suffixes = highest_order.select(
        "label", explode(suffixes).alias("gram")
    ).distinct()
    lower_order = distinct_suffixes.groupBy(
        "label", substring("gram", 2, order).alias("gram")
    ).count()
    derived_cols = {"size": length("gram"), "level": floor(_LEVELS * log2("count"))}
    ngrams = materialize(highest_order.union(lower_order).withColumns(derived_cols))

    context_window = Window.partitionBy("label", substring("gram", 1, col("size") - 1))
    discounted_count = when(
        col("level") >= col("least"), col("count") - col("discount")
    )
    total = F.sum("count").over(context_window)
    backoff = 1 - F.sum(discounted_count).over(context_window) / total
    estimates = ngrams.join(
        broadcast(_compute_discounts_and_cutoffs(ngrams, max_ngrams)), ["label", "size"]
    ).select(
        "label",
        "gram",
        "count",
        (discounted_count / total).alias("share"),
        backoff.alias("backoff"),
    )
    return estimates.filter("share IS NOT NULL")


def collect_char_models(estimates: DataFrame) -> dict[str, pa.Table]:
    """Collect one Arrow table of `gram`, `share` and `backoff` per label. The estimates must fit in driver memory."""
    table = estimates.drop("count").toArrow()
    labels = sorted(table["label"].unique().to_pylist())
    return {
        label: table.filter(pc.field("label") == label)
        .drop_columns("label")
        .combine_chunks()
        for label in labels
    }


def fit_char_models(
    texts: DataFrame, order: int, max_ngrams: int
) -> dict[str, pa.Table]:
    """Fit and collect one model per `label`, pruned to at most `max_ngrams` n-grams in total."""
    return collect_char_models(estimate_char_models(texts, order, max_ngrams))


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = hashes * GOLDEN + column
    return hashes


class HashedModel:
    """An in-memory model that maps sorted n-gram hashes to shares and sorted context hashes to backoff weights."""

    def __init__(self, table: pa.Table):
        table = table.take(pc.sort_indices(pc.utf8_length(table["gram"])))
        characters = code_points(table["gram"].combine_chunks())
        sizes, first_rows = np.unique(characters.lengths, return_index=True)
        by_size = zip(
            np.split(characters.values, characters.offsets[first_rows[1:]]), sizes
        )
        matrices = [values.reshape(-1, size) for values, size in by_size]
        self.grams, rows = np.unique(
            np.concatenate([_hash_rows(matrix) for matrix in matrices]),
            return_index=True,
        )
        self.shares = table["share"].to_numpy()[rows].astype(np.float32)
        self.contexts, rows = np.unique(
            np.concatenate([_hash_rows(matrix[:, :-1]) for matrix in matrices]),
            return_index=True,
        )
        self.backoffs = table["backoff"].to_numpy()[rows].astype(np.float32)


def ngram_probabilities(
    models: Sequence[HashedModel], ngrams: np.ndarray
) -> np.ndarray:
    """Compute P(last character | context) for each model and each row of `ngrams`."""
    probs = np.full((len(models), len(ngrams)), UNIFORM_PROBABILITY)
    for start in reversed(range(ngrams.shape[1])):
        suffixes, suffix_indices = np.unique(
            _hash_rows(ngrams[:, start:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _hash_rows(ngrams[:, start:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= look_up(model.contexts, model.backoffs, contexts, 1)[
                context_indices
            ]
            model_probs += look_up(model.grams, model.shares, suffixes, 0)[
                suffix_indices
            ]
    return probs


class NgramCostCache:
    """Precomputed costs in bits (negative log2 probabilities) for a set of n-grams under `num_models` models."""

    def __init__(self, table: pa.Table, order: int, num_models: int):
        ngrams = code_points(table["gram"].combine_chunks()).values.reshape(-1, order)
        self._grams, self._rows = np.unique(_hash_rows(ngrams), return_index=True)
        costs = Ragged.of_lists(table["costs"].combine_chunks()).values.reshape(
            -1, num_models
        )
        self._costs = np.vstack([costs, np.zeros(num_models)])

    def __call__(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the costs by model and row of `ngrams`, and a mask of cache misses, whose cost is 0."""
        rows = look_up(self._grams, self._rows, _hash_rows(ngrams), -1)
        return self._costs[rows].T, rows < 0


class StoredModels:
    """Models backed by a materialized DataFrame of estimates. Iterating yields their labels in sorted order.

    Costs for the most frequent n-grams are precomputed in `common`, up to `max_cached_costs` values.
    """

    def __init__(self, estimates: DataFrame, order: int, max_cached_costs: int):
        self._estimates, self._order = estimates, order
        self._labels = sorted(
            label for (label,) in estimates.select("label").distinct().collect()
        )
        level = floor(_LEVELS * log2(F.sum("count"))).alias("level")
        highest_order = materialize(
            estimates.filter(length("gram") == order).groupBy("gram").agg(level)
        )
        level_counts = sorted(
            highest_order.groupBy("level").count().collect(), reverse=True
        )
        cache_sizes = np.cumsum([count for _, count in level_counts]) * len(
            self._labels
        )
        frequent = highest_order.filter(
            col("level").isin(
                [
                    level
                    for level, _ in level_counts[
                        : (cache_sizes <= max_cached_costs).sum()
                    ]
                ]
            )
        )
        self.common = NgramCostCache(
            self.costs(frequent).toArrow(), order, len(self._labels)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._labels)

    def _chances(self, ngrams: DataFrame, size: int) -> DataFrame:
        """Compute the probability (`chance`) per label and distinct `gram`. Alphabet size bounds the rows per join key."""
        ngrams = ngrams.select("gram").distinct()
        if not size:
            return ngrams.select(
                "gram",
                explode(lit(self._labels)).alias("label"),
                lit(UNIFORM_PROBABILITY).alias("chance"),
            )
        context = substring("gram", 1, size - 1).alias("context")
        suffix = substring("gram", 2, size)
        ngrams = materialize(ngrams)
        estimates = self._estimates.filter(length("gram") == size)
        lower_order = self._chances(
            ngrams.select(suffix.alias("gram")), size - 1
        ).withColumnRenamed("gram", "ending")
        backoffs = estimates.groupBy("label", context).agg(
            F.min("backoff").alias("backoff")
        )
        joined = ngrams.select("gram", context, suffix.alias("ending")).join(
            lower_order, "ending"
        )
        joined = joined.join(backoffs, ["label", "context"], "left")
        joined = joined.join(
            estimates.select("label", "gram", "share"), ["label", "gram"], "left"
        )
        probability = coalesce("share", lit(0.0)) + coalesce("backoff", lit(1.0)) * col(
            "chance"
        )
        return joined.select("gram", "label", probability.alias("chance"))

    def costs(self, ngrams: DataFrame) -> DataFrame:
        """Compute, per distinct `gram`, the `costs` in bits of its last character under each model."""
        label_costs = sort_array(
            collect_list(struct("label", (-log2("chance")).alias("cost")))
        )
        return (
            self._chances(ngrams, self._order)
            .groupBy("gram")
            .agg(label_costs["cost"].alias("costs"))
        )
