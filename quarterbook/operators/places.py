"""Custom partitioning that co-locates the rows of a filing or company.

These rows share many string values, so they compress far better together than when partitioned by a
finer-grained key, both in the shuffle and in the output files. Filings are also clustered by quarter, so
the result can be written to quarter partitions without another shuffle.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from quarterbook.operators.sizing import materialize, union_by_name
from quarterbook.schemas import QUARTER
from quarterbook.session import get_shuffle_partitions

PARTITION_SLOT = "_place"

# Target rows per partition. Adaptive execution does not coalesce partitions assigned by ID, so avoid smaller ones.
ROWS_PER_PLACE = 500_000

# Above this many rows per partition, exceed the session's shuffle partition count to bound task memory.
MOST_ROWS_PER_PLACE = 1_000_000


@dataclass(frozen=True)
class Places:
    """A plan for distributing `total` rows over `count` partitions, co-locating each `group` unless it is skewed.

    Each of the `quarters` gets a range of partitions proportional to its row count. `crowded` lists the skewed
    groups, each with its `key`, `hash` and per-table row `counts`. `table_totals` holds each table's row count.
    """

    group: Sequence[str]
    count: int
    total: int
    crowded: Sequence[Row]
    quarters: Mapping[str, int]
    table_totals: Sequence[int]

    def assign(self, df: DataFrame, *salt_columns: str | Column) -> DataFrame:
        """Repartition `df`, adding the partition ID as `PARTITION_SLOT`. Skewed groups are split by `salt_columns`.

        Joins, aggregations and windows whose keys include `PARTITION_SLOT` need no further shuffle.
        """
        group_hash = xxhash64(*self.group)
        skewed_hashes = [row["hash"] for row in self.crowded]
        row_hash = when(
            group_hash.isin(skewed_hashes), xxhash64(*self.group, *salt_columns)
        ).otherwise(group_hash)
        position = pmod(row_hash, lit(self.total))
        if self.quarters:
            sizes = list(self.quarters.values())
            start = self._of_quarter([0, *accumulate(sizes[:-1])])
            size = self._of_quarter(sizes)
            position = coalesce(start + pmod(row_hash, size), position)
        partition_id = floor(position * self.count / self.total).cast("int")
        return df.withColumn(PARTITION_SLOT, partition_id).repartitionById(
            self.count, PARTITION_SLOT
        )

    def without_crowded(self) -> "Places":
        """Return a plan that allocates the same partitions to the non-skewed groups only."""
        skewed_counts: Counter[str | None] = Counter()
        for row in self.crowded:
            skewed_counts[row["key"].asDict().get(QUARTER)] += sum(row["counts"])
        quarters = Counter(self.quarters) - skewed_counts
        return replace(
            self,
            total=max(self.total - skewed_counts.total(), 1),
            crowded=(),
            quarters=quarters,
        )

    def _of_quarter(self, values: list[int]) -> Column:
        return create_map(
            *(lit(item) for pair in zip(self.quarters, values) for item in pair)
        )[col(QUARTER)]


def plan_partitions(group_keys: Sequence[str], *tables: DataFrame) -> Places:
    """Build a partition plan from per-group row counts. Only quarter totals and skewed groups are collected."""
    spark = tables[0].sparkSession
    keys_df = union_by_name(
        df.select(*group_keys, lit(index).alias("_table"))
        for index, df in enumerate(tables)
    )
    count_columns = [f"_rows_{index}" for index in range(len(tables))]
    count_exprs = (
        count_if(col("_table") == index).alias(name)
        for index, name in enumerate(count_columns)
    )
    group_sizes = materialize(keys_df.groupBy(*group_keys).agg(*count_exprs))
    quarter = col(QUARTER) if QUARTER in group_keys else lit(None).cast("string")
    counts_by_quarter = {
        row[0]: row[1:]
        for row in group_sizes.groupBy(quarter).sum(*count_columns).collect()
    }
    table_totals = [
        sum(counts[index] for counts in counts_by_quarter.values())
        for index in range(len(tables))
    ]
    total_rows = max(sum(table_totals), 1)
    max_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_rows / MOST_ROWS_PER_PLACE)
    )
    skewed_groups = group_sizes.filter(
        sum(map(col, count_columns)) * 2 * max_partitions > total_rows
    ).select(
        struct(*group_keys).alias("key"),
        xxhash64(*group_keys).alias("hash"),
        array(*count_columns).alias("counts"),
    )
    num_partitions = min(
        max_partitions,
        max(
            2 * spark.sparkContext.defaultParallelism,
            math.ceil(total_rows / ROWS_PER_PLACE),
        ),
    )
    quarters = {
        label: sum(counts_by_quarter[label])
        for label in sorted(counts_by_quarter.keys() - {None})
    }
    return Places(
        group_keys,
        num_partitions,
        total_rows,
        skewed_groups.collect(),
        quarters,
        table_totals,
    )
