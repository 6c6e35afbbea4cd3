"""Group totals, ranks and exact quantiles for groups of any size.

Regular groups use a single window. Hot groups are pre-aggregated or range-partitioned into
sorted slices instead, so that no task has to sort or hold an entire hot group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from quarterbook.operators.places import PARTITION_SLOT, plan_partitions
from quarterbook.operators.sizing import (
    materialize,
    materialize_if_needed,
    union_by_name,
)
from quarterbook.operators.skew import Aggregate, HotKeys, split_by_hot_keys, skew_join
from quarterbook.session import get_shuffle_partitions

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

Order = Sequence[str | Column]


def _with_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A struct makes the join key null-safe, matching how groupBy treats null keys.
    return df.withColumn("_group", struct(*keys))


def _join_group_summary(
    hot_df: DataFrame, keys: Sequence[str], summary: DataFrame
) -> DataFrame:
    # Safe to broadcast: one row per hot key or slice, which is fewer than twice the number of shuffle partitions.
    return (
        _with_group_key(hot_df, keys)
        .join(broadcast(_with_group_key(summary, keys).drop(*keys)), "_group")
        .drop("_group")
    )


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_column: str,
    placed: bool = False,
) -> DataFrame:
    """Add the group's sum of `column` as `output_column`. If `placed`, groups are co-located with their quarter."""
    if placed:
        partition_plan = plan_partitions(keys, df)
        regular_df, hot_df = split_by_hot_keys(
            df, keys, HotKeys(keys, partition_plan.crowded)
        )
        regular_df = partition_plan.without_crowded().assign(regular_df)
        window = Window.partitionBy(*keys, PARTITION_SLOT)
    else:
        regular_df, hot_df = split_by_hot_keys(df, keys)
        window = Window.partitionBy(*keys)
    result = regular_df.withColumn(output_column, F.sum(column).over(window)).drop(
        PARTITION_SLOT
    )
    if hot_df is None:
        return result
    return result.unionByName(
        _join_group_summary(
            hot_df, keys, hot_df.groupBy(*keys).agg(F.sum(column).alias(output_column))
        )
    )


def with_lower_median(
    df: DataFrame, keys: Sequence[str], column: str, distinct: bool = False
) -> DataFrame:
    """Add `median`, the group's lower median of `column`, and `group_size`. `column` must not contain nulls.

    With `distinct`, rows are deduplicated first.
    """
    median_position = floor((col("total") - 1) / 2)
    regular_df, hot_df = split_by_hot_keys(df, keys)
    if distinct:
        regular_df = regular_df.repartition(*keys).distinct()
    median = F.max(when(col("before") == median_position, col(column))).over(
        Window.partitionBy(*keys)
    )
    result = _with_window_running_total(regular_df, keys, [column], lit(1)).select(
        *df.columns, median.alias("median"), col("total").alias("group_size")
    )
    if hot_df is None:
        return result
    if distinct:
        hot_df = materialize(hot_df.distinct())
    summary = (
        rank_values(value_counts(hot_df, keys, column), keys)
        .groupBy(*keys)
        .agg(
            value_at(median_position).alias("median"),
            F.max("total").alias("group_size"),
        )
    )
    return result.unionByName(_join_group_summary(hot_df, keys, summary))


def with_descending_dense_rank(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the dense rank of `column` within its group as `output_column`, in descending order with nulls last."""
    regular_df, hot_df = split_by_hot_keys(df, keys)
    order = [desc_nulls_last(column)]
    result = regular_df.withColumn(
        output_column, dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    )
    if hot_df is None:
        return result
    distinct_values = with_running_total(
        materialize(hot_df.select(*keys, column).distinct()), keys, order
    )
    ranks = _with_group_key(distinct_values, [*keys, column]).select(
        "_group", (col("before") + 1).cast("int").alias(output_column)
    )
    return result.unionByName(
        skew_join(
            _with_group_key(hot_df, [*keys, column]), materialize(ranks), ["_group"]
        ).drop("_group")
    )


def _with_window_running_total(
    df: DataFrame, keys: Sequence[str], order: Order, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "before": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(full_window),
        }
    )


def _sort_into_slices(
    hot_df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Range-partition, sort and materialize rows, adding the partition ID `_slice` and a `_serial` consecutive within it."""
    # The input partition ID breaks ties, so that even exact duplicates are split across slices.
    return materialize(
        hot_df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(hot_df.sparkSession), *keys, *order, "_origin"
        )
        .sortWithinPartitions(*keys, *order)
        .select(
            *hot_df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_serial")
        )
    )


def with_preceding_aggregate(
    df: DataFrame, keys: Sequence[str], order: Order, agg_func: Aggregate, column: str
) -> DataFrame:
    """Replace `column` with its sum, minimum or maximum over the group's preceding rows; null in the first row.

    Each group must fit in one task. Use `with_preceding_aggregate_in_slices` for hot groups.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(column, agg_func(column).over(preceding_window))


def with_preceding_aggregate_in_slices(
    hot_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_func: Aggregate,
    column: str,
) -> DataFrame:
    """Like `with_preceding_aggregate`, for groups of any size.

    Each slice is seeded with a temporary row holding the aggregate of all preceding slices.
    """
    slices = _sort_into_slices(hot_df, keys, order)
    slice_keys = [*keys, "_slice"]
    slice_aggregates = slices.groupBy(*slice_keys).agg(agg_func(column).alias(column))
    seed_rows = with_preceding_aggregate(
        slice_aggregates, keys, ["_slice"], agg_func, column
    )
    seeded_slices = union_by_name([slices, seed_rows]).repartitionById(
        get_shuffle_partitions(hot_df.sparkSession), "_slice"
    )
    aggregated = with_preceding_aggregate(
        seeded_slices, slice_keys, [asc_nulls_first("_serial")], agg_func, column
    )
    return aggregated.filter(col("_serial").isNotNull()).select(*hot_df.columns)


def _with_row_number_in_slices(
    hot_df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Derive zero-based row numbers from `_serial` and the slice lengths, avoiding a second sort."""
    slices = _sort_into_slices(hot_df, keys, order)
    slice_keys = [*keys, "_slice"]
    lengths = slices.groupBy(*slice_keys).agg(
        count("*").alias("_length"), F.min("_serial").alias("_first")
    )
    with_offsets = _join_group_summary(
        slices,
        slice_keys,
        _with_window_running_total(lengths, keys, ["_slice"], col("_length")),
    )
    return with_offsets.select(
        *hot_df.columns,
        (col("before") + col("_serial") - col("_first")).alias("before"),
        "total"
    )


def _with_running_total_in_slices(
    hot_df: DataFrame, keys: Sequence[str], order: Order, weight: Column
) -> DataFrame:
    running_totals = with_preceding_aggregate_in_slices(
        hot_df.withColumn("before", weight), keys, order, F.sum, "before"
    )
    return _join_group_summary(
        running_totals.fillna({"before": 0}),
        keys,
        hot_df.groupBy(*keys).agg(F.sum(weight).alias("total")),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    weight: Column | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `before`, the sum of `weight` over the group's preceding rows, and `total`, its sum over the whole group.

    The weight defaults to 1, which makes `before` a zero-based row number. `order` must break all
    ties except between exact duplicates. `df` is read more than once.
    """
    regular_df, hot_df = split_by_hot_keys(df, keys, hot_keys)
    result = _with_window_running_total(
        regular_df, keys, order, lit(1) if weight is None else weight
    )
    if hot_df is None:
        return result
    hot_result = (
        _with_row_number_in_slices(hot_df, keys, order)
        if weight is None
        else _with_running_total_in_slices(hot_df, keys, order, weight)
    )
    return result.unionByName(hot_result)


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values as `value`, with their counts as `copies`."""
    non_null_df = df.filter(col(column).isNotNull())
    return materialize_if_needed(
        non_null_df.groupBy(*keys, col(column).alias("value")).agg(
            count("*").alias("copies")
        )
    )


def rank_values(
    counts: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add each value's position in its group to the output of `value_counts`, for `value_at` and `quantile`."""
    return with_running_total(counts, keys, ["value"], col("copies"), hot_keys)


def value_at(position: Column) -> Column:
    """Build an aggregate over `rank_values` output for the value at a zero-based position in ascending order."""
    return F.max(when(col("before") <= position, col("value")))


def quantile(probability: float) -> Column:
    """Build an aggregate over `rank_values` output for the exact quantile, using linear interpolation."""
    position = (col("total") - 1) * probability
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def quantiles(probabilities: Mapping[str, float] = QUARTILES) -> list[Column]:
    """Return one named `quantile` aggregate per probability."""
    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by `order_columns` descending with nulls last.

    Partial aggregation keeps one candidate per key and task before the shuffle, regardless of skew.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_columns)).alias("_winner"))
        .select(*keys, "_winner.*")
    )
