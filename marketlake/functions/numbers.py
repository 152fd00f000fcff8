"""Numeric predicates and helpers, and strict parsing of numbers from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept whitespace, "NaN" and type suffixes, which indicate a corrupt payload here.
INTEGER_PATTERN = "[+-]?[0-9]++"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[eE]{INTEGER_PATTERN})?+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true where the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _all_finite_above(lower_bound: str, col_names: tuple[str, ...]) -> Column:
    """Return true where all the given columns are finite and greater than ``lower_bound``.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the Parquet scan.
    """
    return F.expr(
        " AND ".join(
            f"{name} > double('{lower_bound}') AND {name} < double('inf')"
            for name in col_names
        )
    )


def is_finite(*col_names: str) -> Column:
    """Return true where all the given columns are finite."""
    return _all_finite_above("-inf", col_names)


def is_finite_positive(*col_names: str) -> Column:
    """Return true where all the given columns are finite and greater than zero."""
    return _all_finite_above("0", col_names)


def is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def bounded_ln(col_name: str) -> Column:
    """Return the natural log of a positive value, clamped to stay finite even if a product overflowed or underflowed."""
    return F.expr(f"ln(least(greatest({col_name}, 1e-300), 1e300))")


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed."""
    return F.when(is_full_match(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer string as a bigint, returning null if it is malformed or overflows 64 bits."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))
