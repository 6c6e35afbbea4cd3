"""Numeric string parsing, and decimal arithmetic that preserves all ten decimal places of an amount.

The parsers build SQL strings: a table has up to 13 numeric columns, and parsing one expression is
much faster than making hundreds of Column API calls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

from quarterbook.schemas import AMOUNT

_INTEGER_PATTERN = r"r'^[+-]?[0-9]++\z'"
_PLAIN_DECIMAL_PATTERN = r"r'^[+-]?[0-9]++(?:\.[0-9]*+)?\z'"
_ANY_DECIMAL_PATTERN = (
    r"r'^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z'"
)

# Spark reduces the scale by one when adding two DECIMAL(38, 10) values. A precision of 37 avoids that.
_ADDITION_TYPE = DecimalType(37, 10)


def _parse_decimal_sql(expr: str) -> str:
    # Check the magnitude first, because casting 1e-999999999 to a decimal hangs.
    magnitude = f"abs(try_cast({expr} AS DOUBLE))"
    return f"""CASE WHEN {magnitude} < 1e-12 THEN 0
                    WHEN {magnitude} < 1e29 THEN try_cast({expr} AS {AMOUNT.simpleString()}) END"""


def _is_integral_sql(expr: str) -> str:
    # A value is integral if its last nonzero digit is left of the decimal point after applying the exponent.
    last_nonzero_position = (
        f"length(trim(TRAILING '0' FROM regexp_replace({expr}, '[eE].*|[^0-9]', '')))"
    )
    integer_digits = f"length(regexp_extract({expr}, '^[ +-]*([0-9]*)', 1))"
    exponent = f"coalesce(try_cast(regexp_extract({expr}, '[eE]([+-]?[0-9]+)', 1) AS DOUBLE), 0)"
    return f"{last_nonzero_position} <= greatest({integer_digits} + {exponent}, 0)"


def safe_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the string expression `expr` to `data_type`, returning null for invalid values.

    A number may have a sign, a fraction, an exponent and surrounding spaces. Integer types accept only integral
    values (`1e3`, `4.0`); amounts are rounded to ten decimal places, with ties away from zero.
    """
    if isinstance(data_type, IntegralType):
        fast_path_pattern = _INTEGER_PATTERN
        is_valid = (
            f"unusual RLIKE {_ANY_DECIMAL_PATTERN} AND {_is_integral_sql('unusual')}"
        )
    elif data_type == AMOUNT:
        fast_path_pattern = _PLAIN_DECIMAL_PATTERN
        is_valid = f"unusual RLIKE {_ANY_DECIMAL_PATTERN}"
    else:
        return expr
    type_name = data_type.simpleString()
    # Spark skips codegen for lambdas. Inlining the rare formats for each column would make the
    # generated method too large for the JVM to compile, slowing down every row.
    fallback_lambda = f"unusual -> if({is_valid}, try_cast({_parse_decimal_sql('unusual')} AS {type_name}), NULL)"
    return f"""CASE WHEN {expr} RLIKE {fast_path_pattern} THEN try_cast({expr} AS {type_name})
                    WHEN {expr} IS NOT NULL THEN transform(array({expr}), {fallback_lambda})[0] END"""


def add_amounts(left: Column, right: Column) -> Column:
    """Add two amounts. Exact below 1e27, accurate to nine decimal places above that, and null on overflow."""
    exact = try_add(left.try_cast(_ADDITION_TYPE), right.try_cast(_ADDITION_TYPE))
    return coalesce(exact, try_add(left, right).try_cast(AMOUNT))


def subtract_amounts(left: Column, right: Column) -> Column:
    """Subtract two amounts with the same precision as `add_amounts`."""
    exact = try_subtract(left.try_cast(_ADDITION_TYPE), right.try_cast(_ADDITION_TYPE))
    return coalesce(exact, try_subtract(left, right).try_cast(AMOUNT))


def multiply_amount(amount: Column, count: Column) -> Column:
    """Multiply an amount by an integer `count`. Plain multiplication would keep only six decimal places."""
    narrow_product = amount.try_cast("decimal(27, 10)") * count.try_cast(
        "decimal(10, 0)"
    )
    fractional_part = (amount % 1).cast("decimal(10, 10)")
    integer_part = (amount - fractional_part).cast("decimal(28, 0)")
    wide_product = add_amounts(
        try_multiply(integer_part, count).try_cast(AMOUNT),
        (fractional_part * count).try_cast(AMOUNT),
    )
    return when(count == 1, amount).otherwise(coalesce(narrow_product, wide_product))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
