"""String helpers for SQL quoting, trimming and tokenization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    lower,
    regexp_replace,
    split,
    translate,
    when,
)

_LOWER = "abcdefghijklmnopqrstuvwxyz"


def quoted(name: str) -> str:
    """Quote a column, table or schema name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _LOWER, _LOWER.upper())


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(
        text, r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", ""
    )


def ascii_words(text: Column) -> Column:
    """Split a string into lowercase ASCII alphanumeric tokens, preserving their order."""
    normalized = lower(regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return array_remove(split(normalized, " "), "")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return array_compact(
        array(*(when(conditions[name], name) for name in sorted(conditions)))
    )
