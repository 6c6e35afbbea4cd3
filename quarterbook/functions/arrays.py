"""Column expressions for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Catalyst may inline a named column's expression into a lambda, where it is re-evaluated for every element.
    Lambda variables are never inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def binary_search_first(
    sorted_array: Column,
    search_value: Column,
    key: Callable[[Column], Column] = lambda element: element,
) -> Column:
    """Binary search an array sorted by `key` for the first element whose key is `search_value`; null if not found."""

    def search(target: Column) -> Column:
        def advance(offset: Column, exponent: Column) -> Column:
            next_offset = offset + call_function("shiftleft", lit(1), exponent)
            return when(
                key(get(sorted_array, next_offset - 1)) < target, next_offset
            ).otherwise(offset)

        exponents = sequence(floor(log2(size(sorted_array) + 1)).cast("int"), lit(0))
        candidate = get(sorted_array, aggregate(exponents, lit(0), advance))
        return let(candidate, lambda element: when(key(element) == target, element))

    return let(search_value, search)
