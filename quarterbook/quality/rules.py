"""Declarative column validation rules.

A rule is a predicate that matches invalid rows. Nulls violate only `not_null`, and string comparisons are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from quarterbook.functions.text import literal, quoted


@dataclass(frozen=True)
class Rule:
    """A single-column check. `breach` is the SQL violation predicate, or None for `unique`, which needs a group-by."""

    column: str
    kind: str
    breach: str | None

    @property
    def counts_values(self) -> bool:
        """Whether violations are counted as distinct values rather than rows."""
        return self.kind in ("accepted_values", "unique")


def _out_of_range_sql(expr: str, low: int | None, high: int | None) -> str:
    conditions = [
        f"{expr} {op} {bound}"
        for op, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return f"({' OR '.join(conditions)})"


def not_null(*columns: str) -> list[Rule]:
    """Require each of the columns to be non-null."""
    return [Rule(column, "not_null", f"{quoted(column)} IS NULL") for column in columns]


def unique(column: str) -> Rule:
    """Require the column's values to be unique."""
    return Rule(column, "unique", None)


def accepted_values(column: str, values: Sequence[str | int]) -> Rule:
    """Require the value to be one of `values`."""
    return Rule(
        column,
        "accepted_values",
        f"{quoted(column)} NOT IN ({', '.join(map(literal, values))})",
    )


def between(column: str, low: int | None = None, high: int | None = None) -> Rule:
    """Require the value to be within an inclusive numeric range."""
    return Rule(column, "between", _out_of_range_sql(quoted(column), low, high))


def length_between(
    column: str, low: int | None = None, high: int | None = None
) -> Rule:
    """Require the value, cast to string, to have a length in code points within an inclusive range."""
    return Rule(
        column,
        "length_between",
        _out_of_range_sql(f"length(string({quoted(column)}))", low, high),
    )


def regex(column: str, pattern: str) -> Rule:
    """Require the value, cast to string, to fully match `pattern`."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return Rule(
        column, "regex", f"NOT string({quoted(column)}) RLIKE {anchored_pattern}"
    )


# Accepted values for the code columns in the published files.
FLAGS = (0, 1)
STATEMENT_CODES = ("BS", "IS", "CF", "EQ", "CI", "UN", "CP", "SI")
FISCAL_PERIODS = (
    "FY",
    "Q1",
    "Q2",
    "Q3",
    "Q4",
    "H1",
    "H2",
    "M9",
    "T1",
    "T2",
    "T3",
    "M8",
    "CY",
)
DATATYPES = (
    "monetary",
    "shares",
    "perShare",
    "percent",
    "integer",
    "decimal",
    "area",
    "pure",
    "mass",
    "monetaryPerVolume",
)
PERIOD_TYPES = ("I", "D")
BALANCE_SIDES = ("C", "D")
SIZE_CLASSES = ("1-LAF", "2-ACC", "3-SRA", "4-NON", "5-SML")

RAW_RULES = {
    "raw_num": [*not_null("adsh", "tag", "ddate", "uom"), between("qtrs", 0)],
    "raw_pre": [
        *not_null("adsh", "report", "line", "tag", "version"),
        accepted_values("stmt", STATEMENT_CODES),
        accepted_values("inpth", FLAGS),
        length_between("plabel", 1, 512),
    ],
    "raw_sub": [
        *not_null(
            "adsh",
            "cik",
            "name",
            "wksi",
            "form",
            "period",
            "filed",
            "accepted",
            "prevrpt",
            "detail",
            "nciks",
        ),
        *not_null("source_file"),
        unique("adsh"),
        between("sic", 100, 9999),
        between("fy", 1900, 2100),
        between("nciks", 1),
        accepted_values("wksi", FLAGS),
        accepted_values("prevrpt", FLAGS),
        accepted_values("detail", FLAGS),
        accepted_values("fp", FISCAL_PERIODS),
        regex("countryba", "[A-Z]{2}"),
        regex("stprba", "[A-Z]{2}"),
        regex("zipba", "[0-9A-Za-z -]+"),
        regex("countryinc", "[A-Z]{2,3}"),
        regex("stprinc", "[A-Z]{2}"),
        regex("fye", "(0?[1-9]|1[0-2])[0-3][0-9]"),
        regex("period", "[0-9]{8}"),
        regex("filed", "[0-9]{8}"),
        regex("aciks", "[0-9 ]*"),
    ],
    "raw_tag": [
        *not_null("tag", "version", "custom", "abstract", "datatype", "iord", "tlabel"),
        accepted_values("custom", FLAGS),
        accepted_values("abstract", FLAGS),
        accepted_values("datatype", DATATYPES),
        accepted_values("iord", PERIOD_TYPES),
        accepted_values("crdr", BALANCE_SIDES),
    ],
}

# Length limits imposed by a downstream database's column widths and by the date format.
WIDTH_RULES = {
    "raw_num": [length_between("ddate", 8, 8), length_between("footnote", high=512)],
    "raw_pre": [length_between("plabel", 1, 512)],
    "raw_sub": [length_between("name", high=150)],
    "raw_tag": [length_between("tlabel", high=512)],
}

# Format checks that no model depends on. An EIN has nine digits but loses its leading zeros when stored as a number.
ADVISORY_RULES = {
    "raw_sub": [
        regex("baph", "[0-9 ()+-]+"),
        between("ein", 1, 999_999_999),
        accepted_values("afs", SIZE_CLASSES),
        regex("form", "[A-Za-z0-9-]+(/A)?"),
        regex(
            "accepted",
            r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?",
        ),
    ],
}

# A filing has many facts, so the uniqueness rule is expected to fail. It is reported but not enforced.
FACT_RULES = {
    "fact_balance_sheet": [*not_null("adsh", "value", "tag"), unique("adsh")],
    "fact_income_statement": not_null("adsh", "value"),
    "fact_cashflow": not_null("adsh", "value"),
}
