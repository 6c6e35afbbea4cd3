"""Hot key detection and salted joins for skewed data.

One filing can hold a large share of all reported values. Adaptive query execution splits such a key only
when both sides of a join come straight from a shuffle, and never splits a window partition, so the jobs
detect hot keys themselves. Detection only affects partitioning; it never changes a result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from quarterbook.operators.places import PARTITION_SLOT, Places, plan_partitions
from quarterbook.operators.sizing import (
    fits_broadcast,
    has_small_inputs,
    hint_hash_join_if_small,
    materialize,
)
from quarterbook.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01

# F.sum, F.min or F.max: an aggregate that can be reapplied to its own partial results.
Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class HotKeys:
    """Keys that each fill more than one shuffle partition, with their salt bucket counts.

    Each row in `found` has a `key`, its `hash` and, for joins, `lanes`: the number of salt buckets its size requires.
    """

    keys: Sequence[str]
    found: Sequence[Row] = ()

    def __bool__(self) -> bool:
        return bool(self.found)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin([row["hash"] for row in self.found])

    def selects(self, rows: DataFrame) -> Column:
        """Like `matches`, with per-column predicates that can be pushed down to skip files without hot keys."""
        condition = self.matches()
        for name in self.keys:
            values = {row["key"][name] for row in self.found}
            if None not in values and isinstance(
                rows.schema[name].dataType, (StringType, IntegralType)
            ):
                condition = col(name).isNotNull() & col(name).isin(values) & condition
        return condition

    def _lanes(self) -> Column:
        hashes_by_salt_count = defaultdict(list)
        for row in self.found:
            hashes_by_salt_count[row["lanes"]].append(row["hash"])
        cases = (
            when(xxhash64(*self.keys).isin(hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        )
        return when(self.matches(), coalesce(*cases)).otherwise(1)

    def one_lane(self, rows: DataFrame) -> Column:
        """Return the salt for a row on the skewed side of a join.

        Hashing the columns distributes distinct rows, and the input partition ID distributes exact
        duplicates. Neither depends on row order, so a retried task assigns the same salts.
        """
        salt = pmod(xxhash64(spark_partition_id(), *rows.columns), self._lanes()).cast(
            "int"
        )
        return when(self.matches(), salt).otherwise(0)

    def every_lane(self) -> Column:
        """Explode a row on the other side of the join into one row per salt value of its key."""
        return explode(sequence(lit(0), self._lanes() - 1))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], out_of: int | None = None
) -> HotKeys:
    """Estimate the hot keys from a sample. There are always fewer hot keys than shuffle partitions.

    If `rows` is a subset of a larger table, pass the full row count as `out_of` to measure keys against it.
    """
    if has_small_inputs(rows):
        return HotKeys(keys)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sample = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(struct(*keys).alias("key"))
    )
    counts = (
        sample.rollup("key")
        .count()
        .orderBy(desc("count"), asc_nulls_first("key"))
        .limit(num_partitions)
    )
    top_counts = counts.withColumn("hash", xxhash64("key.*")).collect()
    if not top_counts:
        return HotKeys(keys)
    total = top_counts[0]["count"] if out_of is None else out_of * SAMPLE_FRACTION
    hot_rows = [row for row in top_counts[1:] if row["count"] * num_partitions > total]
    # A salt bucket holds at most a third of a partition. Rounding up to powers of two leaves few distinct counts to branch on.
    salt_counts = (
        2 ** math.ceil(math.log2(3 * num_partitions * row["count"] / total))
        for row in hot_rows
    )
    return HotKeys(
        keys,
        [
            Row(key=row["key"], hash=row["hash"], lanes=count)
            for row, count in zip(hot_rows, salt_counts)
        ],
    )


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into those with regular keys and those with hot keys; the second is None if no key is hot.

    Here and in the functions below, passing known hot keys skips detection.
    """
    hot_keys = find_hot_keys(rows, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows, None
    is_hot = hot_keys.selects(rows)
    return rows.filter(~is_hot), rows.filter(is_hot)


def preaggregate_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    agg_func: Aggregate,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """For hot keys, aggregate rows that differ only in `column` into one row.

    Use this before a join or window on `keys`. Regular groups would barely shrink, so they skip
    the aggregation and its shuffle.
    """
    regular_df, hot_df = split_by_hot_keys(rows, keys, hot_keys)
    if hot_df is None:
        return rows
    group_columns = [name for name in rows.columns if name != column]
    return regular_df.unionByName(
        materialize(hot_df.groupBy(*group_columns).agg(agg_func(column).alias(column)))
    )


def _salt_join_sides(
    left: DataFrame, right: DataFrame, hot_left: HotKeys, hot_right: HotKeys | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    salt_columns = []
    if hot_left:
        left = left.withColumn("_left_lane", hot_left.one_lane(left))
        right = right.withColumn("_left_lane", hot_left.every_lane())
        salt_columns.append("_left_lane")
    if hot_right:
        right = right.withColumn("_right_lane", hot_right.one_lane(right))
        left = left.withColumn("_right_lane", hot_right.every_lane())
        salt_columns.append("_right_lane")
    return left, right, salt_columns


def _find_side_hot_keys(
    rows: DataFrame, keys: Sequence[str], partition_plan: Places | None, side: int
) -> HotKeys:
    """Find the hot keys on one side of a join.

    A `partition_plan` only splits oversized groups, so only those large enough to contain a hot key are sampled.
    """
    if partition_plan is None:
        return find_hot_keys(rows, keys)
    total = partition_plan.table_totals[side]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    large_groups = HotKeys(
        partition_plan.group,
        [
            row
            for row in partition_plan.crowded
            if row["counts"][side] * num_partitions > total
        ],
    )
    return find_hot_keys(rows.filter(large_groups.selects(rows)), keys, out_of=total)


def partitioned_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    partition_plan: Places,
    hot_left: HotKeys,
    hot_right: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that salts hot keys and co-locates each regular group. The result keeps `PARTITION_SLOT`."""
    left, right, salt_columns = _salt_join_sides(left, right, hot_left, hot_right)
    left, right = (
        partition_plan.assign(side, *keys, *salt_columns) for side in (left, right)
    )
    return left.join(
        hint_hash_join_if_small(right), [*keys, *salt_columns, PARTITION_SLOT], how
    ).drop(*salt_columns)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    many_to_many: bool = False,
    reread: bool = False,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Run an equi-join that distributes each hot key of `left` across multiple tasks.

    If `right` is within the broadcast threshold, a plain join is used. Otherwise rows with hot keys are
    salted and their matches are replicated for every salt value. `right` must have few rows per key unless
    `many_to_many` is set, which salts its hot keys too (inner joins only). The inputs are sampled, so pass
    scans or materialized results, pruned to the columns needed. Set `reread` if the result will be read
    more than once: a join that needs a shuffle is then materialized. Pass a subset of the join keys as
    `group` to co-locate their rows in that shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        many_to_many and how != "inner"
    ):
        raise ValueError(
            f"Cannot spread a {how} join: it would repeat unmatched rows of the copied side"
        )
    keys = list(keys)
    if fits_broadcast(right):
        return left.join(right, keys, how)

    partition_plan = plan_partitions(group, left, right) if group else None
    if hot_left is None:
        hot_left = _find_side_hot_keys(left, keys, partition_plan, 0)
    if hot_right is None and many_to_many:
        hot_right = _find_side_hot_keys(right, keys, partition_plan, 1)
    if partition_plan:
        joined = partitioned_join(
            left, right, keys, partition_plan, hot_left, hot_right, how
        ).drop(PARTITION_SLOT)
    else:
        left, right, salt_columns = _salt_join_sides(left, right, hot_left, hot_right)
        joined = left.join(
            hint_hash_join_if_small(right), keys + salt_columns, how
        ).drop(*salt_columns)
    return materialize(joined) if reread else joined
