"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quarterbook.functions.text import quoted


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))
