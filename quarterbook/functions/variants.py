"""Helpers for parsing JSON strings into variants and extracting strictly typed fields."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    is_variant_null,
    json_array_length,
    lit,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from quarterbook.functions.arrays import let
from quarterbook.functions.numbers import safe_cast_sql
from quarterbook.functions.text import literal

# Maximum size of a variant. JSON up to an eighth of this size never hits Spark's parser limits.
VARIANT_BYTES = 128 * 1024 * 1024
_SAFE_JSON_SIZE = VARIANT_BYTES // 8

# Matches everything up to the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'

# Spark's parser stops after the first value. It only reaches this sentinel if there is no trailing content.
_END_SENTINEL = "end of the whole text"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in this session, keeping the last value. By default Spark treats them as malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap_with_sentinel(text: Column, sentinel: str = f'"{_END_SENTINEL}"') -> Column:
    return concat(lit("["), text, lit(f",{sentinel}]"))


def _parse_with_sentinel(text: Column) -> Column:
    return try_parse_json(_wrap_with_sentinel(text))


def _replace_bare_nan(text: Column) -> Column:
    return when(
        text.contains("NaN"), regexp_replace(text, _BARE_NAN_PATTERN, "$1null")
    ).otherwise(text)


def parse_single_json(text: Column) -> Column:
    """Parse a string that must be exactly one JSON value. Pass the result, as a column, to `unwrap_parsed_json`.

    A bare NaN, which DataFrame exports write for missing values, is parsed as null. The fast path replaces
    every NaN with a newline followed by null. Newlines are illegal inside JSON strings, so parsing fails
    instead of corrupting a string. Only input with NaN both inside and outside strings needs the slower regex.
    """
    fast_path = _parse_with_sentinel(replace(text, lit("NaN"), lit("\nnull")))
    regex_fallback = _parse_with_sentinel(_replace_bare_nan(text))
    return coalesce(
        fast_path,
        when(
            text.contains("NaN"), coalesce(_parse_with_sentinel(text), regex_fallback)
        ),
    )


def unwrap_parsed_json(parsed: Column, data_type: str = "variant") -> Column:
    """Extract a `parse_single_json` result as `data_type`; null on malformed JSON, trailing content or type mismatch."""
    is_complete = try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
    return when(is_complete, try_variant_get(parsed, "$[0]", data_type))


def exceeds_variant_limit(text: Column) -> Column:
    """Check whether a string that failed to parse is a single JSON value rejected only for its size."""
    is_single_value = json_array_length(
        _wrap_with_sentinel(_replace_bare_nan(text))
    ).eqNullSafe(2)
    return (octet_length(text) > _SAFE_JSON_SIZE) & is_single_value


def parse_array_elements(text: Column) -> Column:
    """Parse a JSON array into one variant per element, even if the array exceeds the variant limit; null if invalid."""

    def parse_elements(sanitized: Column) -> Column:
        def unwrap_if_complete(parsed: Column) -> Column:
            # from_json skips what it cannot parse, so verify the element count with json_array_length.
            count_matches = size(get(parsed, 0)) == json_array_length(sanitized)
            return when(
                count_matches
                & (get(get(parsed, 1), 0).try_cast("string") == _END_SENTINEL),
                get(parsed, 0),
            )

        return let(
            from_json(
                _wrap_with_sentinel(sanitized, f'["{_END_SENTINEL}"]'),
                "array<array<variant>>",
                _STRICT_JSON_OPTIONS,
            ),
            unwrap_if_complete,
        )

    return let(_replace_bare_nan(text), parse_elements)


def _get_field(record: Column | str, key: str, data_type: str = "variant") -> Column:
    return try_variant_get(record, f"$.{key}", data_type)


def string_field(record: Column | str, key: str) -> Column:
    """Extract `key` from the variant `record` if its value is a JSON string."""
    return when(
        schema_of_variant(_get_field(record, key)) == "STRING",
        _get_field(record, key, "string"),
    ).alias(key)


def number_field(record: Column | str, key: str) -> Column:
    """Extract `key` as a double if its value is a JSON number. Numeric strings such as "12.5" return null."""
    return to_json(_get_field(record, key)).try_cast("double").alias(key)


def integer_field(record: str, key: str, data_type: DataType) -> Column:
    """Extract `key` if its value is an integral JSON number, such as 2023.0, that fits `data_type`."""
    return expr(
        safe_cast_sql(
            f"to_json(try_variant_get({record}, {literal('$.' + key)}))", data_type
        )
    ).alias(key)


def count_non_null_fields(record: Column) -> Column:
    """Count a record's non-null fields, returning 0 if it is not a JSON object."""
    values = map_values(record.try_cast("map<string, variant>"))
    return coalesce(
        array_size(F.filter(values, lambda value: ~is_variant_null(value))), lit(0)
    )
