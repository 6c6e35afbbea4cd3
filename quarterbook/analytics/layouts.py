"""Reconstruct financial statements as presented and infer their subtotal hierarchy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, struct, when

from quarterbook.analytics.subtotals import infer_subtotals
from quarterbook.functions.nulls import all_not_null
from quarterbook.models.facts import ITEM_KEY
from quarterbook.operators.sizing import materialize, union_by_name
from quarterbook.operators.skew import preaggregate_hot_keys, skew_join
from quarterbook.operators.windows import (
    top_row_per_key,
    with_preceding_aggregate_in_slices,
)
from quarterbook.schemas import FILING_KEY, STATEMENTS
from quarterbook.sources.tables import read_tables

_CONCEPT_KEY = [*ITEM_KEY, "version"]
_REPORT_KEY = [*FILING_KEY, "report"]
_LINE_KEY = [*_REPORT_KEY, "line"]

# Statements with more lines than this are processed in slices rather than in a single task, with the same result.
LINES_IN_ONE_TASK = 2000


def _get_current_and_prior_values(num: DataFrame) -> DataFrame:
    """Return the latest value per filing and concept, with the preceding value of the same duration and unit."""
    period_cols = ["qtrs", "uom", "ddate"]
    consolidated = num.filter(
        col("segments").isNull()
        & col("coreg").isNull()
        & all_not_null(*_CONCEPT_KEY, *period_cols, "value")
    )
    # Repartition by concept so the aggregation, the window and the later join share one shuffle. Hot keys are
    # pre-aggregated to one row per period before that shuffle.
    values = preaggregate_hot_keys(
        consolidated.select(*_CONCEPT_KEY, *period_cols, "value"),
        _CONCEPT_KEY,
        "value",
        F.max,
    ).repartition(*_CONCEPT_KEY)
    figures = values.groupBy(*_CONCEPT_KEY, *period_cols).agg(
        F.max("value").alias("value")
    )
    previous_figure = lag(struct(*period_cols, "value")).over(
        Window.partitionBy(*_CONCEPT_KEY).orderBy(*period_cols)
    )
    is_comparable = (col("earlier.qtrs") == col("qtrs")) & (
        col("earlier.uom") == col("uom")
    )
    with_prior = figures.withColumn("earlier", previous_figure).withColumns(
        {
            f"prior_{name}": when(is_comparable, col(f"earlier.{name}"))
            for name in ("ddate", "value")
        }
    )
    return top_row_per_key(
        with_prior,
        _CONCEPT_KEY,
        ["ddate", "qtrs", "uom", "value", "prior_ddate", "prior_value"],
    )


def build_statement_lines(pre: DataFrame, num: DataFrame) -> DataFrame:
    """Return every line of the three statements with its current and prior values, signed as presented."""
    lines = pre.filter(col("stmt").isin(*STATEMENTS)).select(
        *_CONCEPT_KEY, "stmt", "report", "line", "plabel", "negating"
    )

    def apply_presentation_sign(column: str) -> Column:
        return when(col("negating") == 1, -col(column)).otherwise(col(column))

    return skew_join(
        lines, _get_current_and_prior_values(num), _CONCEPT_KEY, "left"
    ).select(
        *FILING_KEY,
        *("stmt", "report", "line", "tag", "plabel", "ddate", "qtrs", "uom"),
        apply_presentation_sign("value").alias("current_value"),
        "prior_ddate",
        apply_presentation_sign("prior_value").alias("prior_value"),
    )


def _infer_statement_columns(lines: DataFrame) -> DataFrame:
    """Return each statement's line count, most common date pair and `basis` (the column with more values)."""
    date_pair_counts = lines.groupBy(*_REPORT_KEY, "ddate", "prior_ddate").count()
    most_common_dates = F.max(struct("count", "ddate", "prior_ddate")).over(
        Window.partitionBy(*_REPORT_KEY)
    )

    def count_values(date_field: str) -> Column:
        return F.sum(
            when(
                col(f"dates.{date_field}").isin(col("ddate"), col("prior_ddate")),
                col("count"),
            )
        )

    basis = when(
        count_values("prior_ddate") > count_values("ddate"), "prior"
    ).otherwise("current")
    statements = date_pair_counts.withColumn("dates", most_common_dates).groupBy(
        *_REPORT_KEY, "dates"
    )
    return statements.agg(basis.alias("basis"), F.sum("count").alias("line_count"))


def _align_values_to_dates(lines: DataFrame) -> DataFrame:
    """Align values to the statement's dates. A line's latest value is a prior one if the current one is missing."""

    def get_value_at(date_field: str) -> Column:
        return expr(
            f"CASE dates.{date_field} WHEN ddate THEN current_value WHEN prior_ddate THEN prior_value END"
        )

    return skew_join(lines, _infer_statement_columns(lines), _REPORT_KEY).select(
        *_LINE_KEY,
        *("stmt", "tag", "plabel", "basis"),
        get_value_at("ddate").alias("current_value"),
        get_value_at("prior_ddate").alias("prior_value"),
        "line_count",
    )


def _find_subtotal_candidates(lines: DataFrame) -> DataFrame:
    """Add `run`: the start and sign of the shortest range of directly preceding lines that totals to this line.

    Let `above` be the exclusive prefix sum. Lines i to j - 1 sum to line j if above(i) = above(j) - value(j).
    The first line minus the rest equals line j if above(i) + 2 * value(i) = above(j) + value(j). Each line
    therefore emits two range-start keys and two lookup keys, which avoids a pairwise self-join.
    """
    cents = col("cents")
    prefix_sums = with_preceding_aggregate_in_slices(
        lines.withColumn("above", cents), _REPORT_KEY, ["line"], F.sum, "above"
    )
    match_keys = prefix_sums.withColumn("above", coalesce("above", lit(0))).selectExpr(
        *lines.columns,
        """stack(4, 1, true, above,  -1, true, above + 2 * cents,
                    1, false, above - cents,  -1, false, above + cents) AS (sign, offers, key)""",
    )
    # Exclude zeros, which match trivially, and repeats of a tag, since a figure is not its own subtotal.
    with_starts = match_keys.withColumn(
        "start", when(col("offers") & (cents != 0), struct("line", "sign", "tag"))
    )
    is_match = ~col("offers") & (cents != 0) & (col("start.tag") != col("tag"))
    nearest_starts = with_preceding_aggregate_in_slices(
        with_starts, [*_REPORT_KEY, "sign", "key"], ["line", "offers"], F.max, "start"
    )
    return nearest_starts.groupBy(*lines.columns).agg(
        F.max(when(is_match, col("start"))).alias("run")
    )


def _assign_innermost_parents(lines: DataFrame) -> DataFrame:
    """Assign `parent_line` and `weight` (1 or -1) to the lines in each innermost subtotal range."""
    line = col("line")
    candidates = _find_subtotal_candidates(lines).withColumn(
        "last_subtotal", when(all_not_null("run"), line)
    )
    candidates = with_preceding_aggregate_in_slices(
        candidates, _REPORT_KEY, ["line"], F.max, "last_subtotal"
    )
    is_innermost = coalesce(
        col("last_subtotal") <= col("run.line"), all_not_null("run")
    )
    subtotals = candidates.withColumn("next", when(is_innermost, struct("line", "run")))
    start_line = col("next.run.line")
    return with_preceding_aggregate_in_slices(
        subtotals, _REPORT_KEY, [line.desc()], F.min, "next"
    ).select(
        *lines.columns,
        when(start_line <= line, col("next.line")).alias("parent_line"),
        when(start_line == line, 1)
        .when(start_line < line, col("next.run.sign"))
        .alias("weight"),
    )


def _assign_all_parents(remaining: DataFrame) -> DataFrame:
    """Assign parents until no more are found. Each pass removes the assigned lines, exposing higher-level totals."""
    edges = []
    while True:
        assignments = materialize(_assign_innermost_parents(remaining))
        with_parent = assignments.filter(all_not_null("parent_line"))
        edges.append(with_parent.select(*_LINE_KEY, "parent_line", "weight"))
        if with_parent.isEmpty():
            return union_by_name(edges)
        without_parent = assignments.filter(col("parent_line").isNull()).select(
            *remaining.columns
        )
        remaining = skew_join(
            without_parent,
            with_parent.select(*_REPORT_KEY).distinct(),
            _REPORT_KEY,
            "left_semi",
        )


def _sum_if_complete(amount: Column) -> Column:
    """Return an aggregate expression for the sum of `amount`, which is null if any input is null."""
    return when(count(amount) == count("*"), F.sum(amount))


def _roll_up(tree: DataFrame) -> DataFrame:
    """Propagate leaf values up the tree, one level per iteration, and sum them for each subtotal."""
    amount_cols = ("rolled_up_value", "rolled_up_prior")
    edges = tree.filter(all_not_null("parent_line")).select(
        *_LINE_KEY, "parent_line", "weight"
    )
    subtotals = edges.select(*_REPORT_KEY, col("parent_line").alias("line"))
    frontier = tree.join(subtotals, _LINE_KEY, "left_anti").selectExpr(
        *_LINE_KEY,
        "bigint(1) AS leaf_count",
        "current_value AS rolled_up_value",
        "prior_value AS rolled_up_prior",
    )
    signed_sums = [
        _sum_if_complete(expr(f"if(weight = 1, {name}, -{name})")).alias(name)
        for name in amount_cols
    ]
    levels = []
    while not levels or not frontier.isEmpty():
        by_parent = frontier.join(edges, _LINE_KEY).groupBy(
            *_REPORT_KEY, col("parent_line").alias("line")
        )
        frontier = materialize(
            by_parent.agg(F.sum("leaf_count").alias("leaf_count"), *signed_sums)
        )
        levels.append(frontier.withColumn("height", lit(len(levels) + 1)))
    totals = [
        F.sum("leaf_count").alias("leaf_count"),
        *(_sum_if_complete(col(name)).alias(name) for name in amount_cols),
    ]
    return (
        union_by_name(levels)
        .groupBy(*_LINE_KEY)
        .agg(F.max("height").alias("height"), *totals)
    )


def _infer_subtotals_distributed(lines: DataFrame) -> DataFrame:
    """Compute the same result as `infer_subtotals` for statements of any length, in a few passes per tree level."""
    parents = _assign_all_parents(
        lines.select(*_LINE_KEY, "tag", "cents").filter(all_not_null("cents"))
    )
    tree = materialize(lines.drop("cents").join(parents, _LINE_KEY, "left"))
    return tree.join(_roll_up(tree), _LINE_KEY, "left").fillna(
        {"height": 0, "leaf_count": 0}
    )


def build_subtotal_tree(pre: DataFrame, num: DataFrame) -> DataFrame:
    """Infer each statement's subtotal hierarchy from its values.

    A subtotal equals, to the cent, the sum of a range of lines directly above it, or the first minus the rest.
    The result has one row per statement line with a value. `parent_line` and `weight` identify the subtotal
    it contributes to and its sign. Subtotals also have their `height` in the tree and the values rolled up
    from their leaves, which are null if any leaf value is missing.

    `basis` names the column used for inference: the current one, unless the prior one has fewer missing
    values. The other column is not used, so a matching roll-up there independently validates a subtotal.
    """
    figures = build_statement_lines(pre, num).filter(
        all_not_null("report", "line", "current_value")
    )
    detail_cols = [
        "stmt",
        "tag",
        "plabel",
        "current_value",
        "prior_value",
        "ddate",
        "prior_ddate",
    ]
    cents = expr(
        "cast(100 * if(basis = 'prior', prior_value, current_value) AS decimal(32, 0))"
    )
    lines = materialize(
        _align_values_to_dates(
            materialize(top_row_per_key(figures, _LINE_KEY, detail_cols))
        ).withColumn("cents", cents)
    )
    is_oversized = col("line_count") > LINES_IN_ONE_TASK
    tree = infer_subtotals(lines.filter(~is_oversized).drop("line_count"), _REPORT_KEY)
    oversized = lines.filter(is_oversized)
    return (
        tree
        if oversized.isEmpty()
        else tree.unionByName(
            _infer_subtotals_distributed(oversized.drop("line_count"))
        )
    )


def rendered_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the three financial statements as presented."""
    return build_statement_lines(
        *read_tables(spark, data_dir, "raw_pre", "raw_num")
    ).drop("tag")


def statement_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the subtotals of every statement and roll values up to them."""
    return build_subtotal_tree(*read_tables(spark, data_dir, "raw_pre", "raw_num"))
