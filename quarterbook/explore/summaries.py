"""Table summary statistics, computed exactly or approximated with mergeable sketches."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    length,
    lit,
    log,
    nanvl,
    percentile_approx,
    rint,
    signum,
    sqrt,
    stddev_samp,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.text import literal
from quarterbook.operators.sizing import has_small_inputs, materialize, union_by_name
from quarterbook.operators.skew import find_hot_keys, skew_join
from quarterbook.operators.windows import (
    QUARTILES,
    quantiles,
    rank_values,
    value_at,
    value_counts,
)
from quarterbook.schemas import QUARTER, TEXT
from quarterbook.sources.tables import read_raw_tables, read_table
from quarterbook.storage.exports import rename_columns_by_position
from quarterbook.storage.warehouse import Warehouse

SKETCH_TABLE = "tag_filing_sketches"

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches take only a few bytes.
SKETCH_BITS = 14

# The rank error of a quantile is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 1000

# Width of the log-scale bins used to locate exact quartiles. 300,000 bins cover the range of a double.
BIN_WIDTH = 0.01

_COLUMN_KEY = ["table_name", "column_name"]


def _numeric_columns(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, str]]:
    """Map each table's numeric columns from positional name to original name, which may not be unique."""
    columns_by_table: dict[str, dict[str, str]] = {}
    for table, df in tables.items():
        for field, name in zip(rename_columns_by_position(df).schema, df.columns):
            if isinstance(field.dataType, NumericType):
                columns_by_table.setdefault(table, {})[field.name] = name
    if not columns_by_table:
        raise ValueError("There is no numeric column to describe")
    return columns_by_table


def _quantile_bin_bounds(probability: float) -> Column:
    """Aggregate ranked bins into the `low` and `high` bounds of those holding a quantile's two adjacent values."""
    position = (col("total") - 1) * probability
    high = F.max(when(col("before") <= ceil(position), col("highest")))
    return struct(value_at(floor(position)).alias("low"), high.alias("high"))


def _summarize_columns(counts: DataFrame) -> DataFrame:
    """Return one row per column with its row count, distinct count, mean and narrow bounds on each quartile."""
    value = col("value")
    frequency = col("copies")
    column_window = Window.partitionBy("id")
    bins = counts.groupBy("id", signum(value), rint(log(F.abs(value)) / BIN_WIDTH)).agg(
        F.min(value).alias("value"),
        F.max(value).alias("highest"),
        F.sum(frequency).alias("copies"),
        F.sum(value * frequency).alias("amount"),
        count("*").alias("distinct_values"),
    )
    preceding_count = F.sum(frequency).over(column_window.orderBy(value)) - frequency
    total = F.sum(when(~isnan(value), frequency)).over(column_window)
    return (
        bins.withColumns({"before": preceding_count, "total": total})
        .groupBy("id")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum("distinct_values").alias("distinct_values"),
            (F.sum(when(~isnan(value), col("amount"))) / F.max("total")).alias("mean"),
            *(
                _quantile_bin_bounds(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
        )
    )


def _compact_value_counts(counts: DataFrame, summary: DataFrame) -> DataFrame:
    """Keep values within the quartile bounds and collapse each remaining range to one row, preserving ranks."""
    value = col("value")
    frequency = col("copies")
    quartile_bounds = [col(name) for name in QUARTILES]
    candidate = coalesce(
        *(
            when(value.between(bounds["low"], bounds["high"]), value)
            for bounds in quartile_bounds
        )
    )
    gap_index = sum((value > bounds["high"]).cast("int") for bounds in quartile_bounds)
    valid_counts = counts.filter(~isnan(value)).join(broadcast(summary), "id")
    compacted = valid_counts.groupBy(
        "id", gap_index.alias("gap"), candidate.alias("kept")
    ).agg(
        F.min(value).alias("value"),
        F.max(value).alias("highest"),
        F.sum(frequency).alias("copies"),
        F.sum(F.pow(value - col("mean"), 2) * frequency).alias("squares"),
    )
    return materialize(compacted.drop("gap", "kept"))


def _compute_exact_statistics(unpivoted: DataFrame) -> DataFrame:
    """Compute exact statistics of `number` for each column `id`. `row_count` includes nulls and NaN."""
    counts = value_counts(
        unpivoted.withColumn("number", coalesce("number", lit(math.nan))),
        ["id"],
        "number",
    )
    if has_small_inputs(unpivoted):
        # Both passes must see the same values, even if the query is nondeterministic.
        counts = materialize(counts)
    summary_arrow = _summarize_columns(counts).toArrow()
    summary = unpivoted.sparkSession.createDataFrame(summary_arrow)
    compacted = _compact_value_counts(counts, summary)
    hot_keys = find_hot_keys(
        compacted, ["id"], out_of=sum(summary_arrow["distinct_values"].to_pylist())
    )
    statistics = (
        rank_values(compacted, ["id"], hot_keys)
        .groupBy("id")
        .agg(
            F.sum("copies").alias("value_count"),
            sqrt(try_divide(F.sum("squares"), F.sum("copies") - 1)).alias("std"),
            F.min("value").alias("min_value"),
            *quantiles(),
            F.max("highest").alias("max_value"),
        )
    )
    return (
        summary.drop(*QUARTILES)
        .join(broadcast(statistics), "id", "left")
        .select(
            "id",
            "value_count",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
            "row_count",
        )
    )


def describe_numbers(
    tables: Mapping[str, DataFrame], count_rows: bool = False
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column.

    Accepts any tables or query results. Each is scanned once to build value counts, which also provide
    `row_count` if `count_rows` is set. Only values near a quartile are ranked, across multiple tasks if there
    are many, because Spark's `percentile` would collect all of a column's values in a single task.
    """
    name_literals, unpivoted_dfs = [], []
    for table, columns in _numeric_columns(tables).items():
        stack_args = ", ".join(
            f"{column_id}, double({column})"
            for column_id, column in enumerate(columns, len(name_literals))
        )
        unpivoted_dfs.append(
            rename_columns_by_position(tables[table]).selectExpr(
                f"stack({len(columns)}, {stack_args}) AS (id, number)"
            )
        )
        name_literals += [
            f"{literal(table)}, {literal(name)}" for name in columns.values()
        ]
    statistics = _compute_exact_statistics(union_by_name(unpivoted_dfs))
    values_sql = ", ".join(
        f"({column_id}, {name})" for column_id, name in enumerate(name_literals)
    )
    column_lookup = statistics.sparkSession.sql(f"VALUES {values_sql}").toDF(
        "id", *_COLUMN_KEY
    )
    summary = column_lookup.join(broadcast(statistics), "id", "left").fillna(
        {"value_count": 0, "row_count": 0}
    )
    return summary.drop("id") if count_rows else summary.drop("id", "row_count")


def _approx_statistics(column: str, name: str) -> Column:
    """Build an aggregate expression that returns a column's statistics as a struct."""
    value = nanvl(col(column).cast("double"), lit(None))
    quartiles = percentile_approx(value, list(QUARTILES.values()), QUANTILE_ACCURACY)
    return struct(
        lit(name).alias("column_name"),
        count(value).alias("value_count"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(value).alias("max_value"),
    )


def estimate_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like `describe_numbers`, but with approximate quartiles, so each task shuffles one row instead of its values."""
    return union_by_name(
        rename_columns_by_position(tables[table])
        .agg(
            array(*map(_approx_statistics, columns, columns.values())).alias(
                "statistics"
            )
        )
        .select(lit(table).alias("table_name"), inline("statistics"))
        for table, columns in _numeric_columns(tables).items()
    )


def compute_value_distributions(num: DataFrame) -> DataFrame:
    """Compute the exact count, min and max per tag and unit, with approximate quartiles that are observed values.

    Spark's quantile sketch stores doubles, which lose precision beyond 15 digits. The rare groups
    with such values get exact quartiles in a second pass.
    """
    group_keys = ["tag", "uom"]
    values = num.filter(all_not_null(*group_keys, "value")).select(*group_keys, "value")
    significant_digits = length(
        btrim(translate(col("value").cast("string"), "-.", ""), lit("0"))
    )
    magnitude = greatest(F.max("value"), -F.min("value"))
    summary = materialize(
        values.groupBy(*group_keys).agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx(
                "value", list(QUARTILES.values()), QUANTILE_ACCURACY
            ).alias("quartiles"),
            ((F.max(significant_digits) > 15) | (magnitude >= 10**15)).alias(
                "too_precise"
            ),
        )
    )
    result = summary.filter(~col("too_precise"))
    high_precision = summary.filter("too_precise").drop("quartiles")
    if not high_precision.isEmpty():
        counts = value_counts(
            skew_join(
                values, high_precision.select(*group_keys), group_keys, "left_semi"
            ),
            group_keys,
            "value",
        )
        exact_quartiles = array(
            *(
                value_at(floor((col("total") - 1) * probability))
                for probability in QUARTILES.values()
            )
        )
        quartiles = (
            rank_values(counts, group_keys)
            .groupBy(*group_keys)
            .agg(exact_quartiles.alias("quartiles"))
        )
        result = result.unionByName(high_precision.join(quartiles, group_keys))
    quartile_columns = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return result.select(
        *group_keys, "value_count", "min_value", *quartile_columns, "max_value"
    )


def store_filing_sketches(warehouse: Warehouse, num: DataFrame) -> DataFrame:
    """Store a HyperLogLog sketch of each tag's filings for the quarters in `num`; return all stored sketches."""
    # Hash first, because the sketch would skip an empty accession number.
    sketches = (
        num.filter(all_not_null("tag", "adsh"))
        .groupBy("tag", QUARTER)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("adsh"), SKETCH_BITS).alias("sketch"),
        )
    )
    warehouse.replace_quarters(SKETCH_TABLE, sketches, num)
    return warehouse.table(SKETCH_TABLE)


def estimate_filing_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct filing counts from sketches, per tag and quarter and per tag overall (null quarter)."""
    overall = sketches.groupBy("tag").agg(
        lit(None).cast(TEXT).alias(QUARTER),
        F.sum("row_count").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_filings")
    return sketches.unionByName(overall).select("tag", QUARTER, "row_count", estimate)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the numeric columns of the four raw tables."""
    return describe_numbers(read_raw_tables(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the numeric columns of the four raw tables in one pass, with approximate quartiles."""
    return estimate_numbers(read_raw_tables(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each tag's values."""
    return compute_value_distributions(read_table(spark, data_dir, "raw_num"))


def approx_distinct_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many filings use each tag."""
    warehouse = Warehouse.scratch(spark, "sketches")
    return estimate_filing_counts(
        store_filing_sketches(warehouse, read_table(spark, data_dir, "raw_num"))
    )
