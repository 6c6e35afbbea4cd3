"""The subtotal trees of statements that fit a task, each found in one visit however deep it is."""

from collections.abc import Iterator, Sequence
from decimal import localcontext
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TREE_SCHEMA = (
    "parent_line int, weight int, height int, leaf_count bigint, "
    "rolled_up_value decimal(38, 10), rolled_up_prior decimal(38, 10)"
)
_ROLLUP_SOURCE_COLUMNS = {
    "rolled_up_value": "current_value",
    "rolled_up_prior": "prior_value",
}
_ROWS_PER_BATCH = 10_000


def _assign_innermost_parents(lines: list[dict]) -> list[dict]:
    """Give the lines of each innermost run their parent and weight, and return the lines that still lack one.

    With `above` the sum of all earlier lines, a run from i adds up to line j if above(i) = above(j) - value(j),
    and its first line less the others does if above(i) + 2 value(i) = above(j) + value(j).
    """
    starts, above, last_subtotal = {}, 0, -1
    for place, line in enumerate(lines):
        if not (cents := int(line["cents"])):
            continue
        found = ((starts.get((sign, above - sign * cents)), sign) for sign in (1, -1))
        if runs := [
            (start, sign)
            for start, sign in found
            if start is not None and lines[start]["tag"] != line["tag"]
        ]:
            start, sign = max(runs)
            if last_subtotal <= start:
                for child in lines[start:place]:
                    child.update(
                        parent_line=line["line"],
                        weight=1 if child is lines[start] else sign,
                    )
            last_subtotal = place
        starts[1, above] = starts[-1, above + 2 * cents] = place
        above += cents
    return [line for line in lines if "parent_line" not in line]


def _roll_up(lines: list[dict]) -> None:
    """Add each line to its parent. Parents stand below their lines, so one pass from the top is enough."""
    by_number = {line["line"]: line for line in lines}
    for line in lines:
        if parent := by_number.get(line.get("parent_line")):
            parent["height"] = max(parent["height"], line["height"] + 1)
            parent["leaf_count"] += line["leaf_count"] or 1
            for total, own in _ROLLUP_SOURCE_COLUMNS.items():
                so_far = parent.get(total, 0)
                amount = line.get(total, line[own])
                parent[total] = (
                    None
                    if so_far is None or amount is None
                    else so_far + line["weight"] * amount
                )


def _infer_statement_subtotals(statement: Iterator[dict]) -> list[dict]:
    lines = [line | {"height": 0, "leaf_count": 0} for line in statement]
    remaining = [line for line in lines if line["cents"] is not None]
    while len(exposed := _assign_innermost_parents(remaining)) < len(remaining):
        remaining = exposed
    with localcontext(prec=60):
        _roll_up(lines)
    return lines


def _infer_partition_subtotals(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    solved = chain.from_iterable(
        _infer_statement_subtotals(statement)
        for _, statement in groupby(rows, itemgetter(*keys))
    )
    return (
        pa.RecordBatch.from_pylist(lines, layout)
        for lines in batched(solved, _ROWS_PER_BATCH)
    )


def infer_subtotals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the tree's columns to the lines of each statement, which `keys` name, inferring it from their `cents`."""
    layout = StructType(
        [*lines.drop("cents").schema, *StructType.fromDDL(_TREE_SCHEMA)]
    )
    solve = partial(
        _infer_partition_subtotals, keys=keys, layout=to_arrow_schema(layout)
    )
    return (
        lines.repartition(*keys)
        .sortWithinPartitions(*keys, "line")
        .mapInArrow(solve, layout)
    )
