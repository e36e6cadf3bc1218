"""Strict parsers for raw strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from penstock.schema import NULL_TOKENS, PUMP_STATUSES

# Spark's casts would also accept values such as "1.5d", "NaN" or a bare "10:15". Validating
# first is also faster, because a failed cast throws an exception inside the JVM.
_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
# Fast path: this simpler pattern matches the most common number format in half the time.
_PLAIN_NUMBER = r"\A\d+\.\d+\z"
_INTEGER = r"\A[+-]?\d++\z"
_TIME = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)? *\z"
)


def _as_string(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(value: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(_as_string(value), F.lit(""))


def missing_to_null(value: Column | str, words: Sequence[str] = NULL_TOKENS) -> Column:
    """Return null for strings that exactly match a missing-value token in ``words``."""
    text = _as_string(value)
    return F.when(~text.isin(*words), text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times 0 is NaN. Unlike a CASE, this lets Spark evaluate the argument only once.
    return F.nanvl(number + number * 0, F.lit(None))


def parse_number(value: Column | str) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and surrounding spaces."""
    text = _as_string(value)
    is_number = text.rlike(_PLAIN_NUMBER) | text.rlike(_NUMBER)
    return finite_or_null(F.when(is_number, text).try_cast("double"))


def parse_integer(value: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    text = _as_string(value)
    return F.when(text.rlike(_INTEGER), text).try_cast("bigint")


def parse_timestamp(value: Column | str) -> Column:
    """Parse an ISO-style timestamp with optional fractional seconds and offset (default UTC)."""
    text = _as_string(value)
    return F.try_to_timestamp(F.when(text.rlike(_TIME), text))


def normalise_status(value: Column | str) -> Column:
    """Upper-case a status and trim surrounding spaces. Tabs and other whitespace are preserved."""
    text = _as_string(value)
    return F.when(text.isin(*PUMP_STATUSES), text).when(
        text != "", F.upper(F.trim(text))
    )
