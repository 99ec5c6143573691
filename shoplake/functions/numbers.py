"""Strict parsing of numeric text.

A number is decimal or scientific text (``7``, ``-4``, ``12.50``, ``1e3``), with
surrounding white space ignored. Anything else, including ``NaN`` and ``Infinity``,
is not a number. Money is rounded half up to two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..schemas import MONEY

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EXACT = "decimal(38,18)"
MAX_DIGITS = 38


def strip(text: Column) -> Column:
    """Text with surrounding Unicode white space removed."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def is_number(text: Column) -> Column:
    """True when ``text`` (trimmed) is decimal or scientific number text; NULL text is NULL."""
    return strip(text).rlike(NUMBER_PATTERN)


def exact_number(text: Column) -> Column:
    """The exact decimal value of number text, NULL when it is not a number."""
    return F.when(is_number(text), strip(text).try_cast(EXACT))


def decimal(text: Column, kind: DecimalType) -> Column:
    """Number text as ``kind``, rounded half up to its scale; NULL when not a number or too large for it."""
    return F.when(is_number(text), strip(text).try_cast(kind))


def decimal_digits(text: Column) -> tuple[Column, Column]:
    """Digits before and after the point that number text takes when written without an exponent.

    Text that is not a number counts as too long for any decimal.
    """
    number = strip(text)
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    before = F.length(F.regexp_extract(number, r"^[+-]?0*([0-9]*)", 1)) + exponent
    after = F.length(F.regexp_extract(number, r"\.([0-9]*)", 1)) - exponent
    return (F.when(is_number(text), F.greatest(before, F.lit(0))).when(text.isNotNull(), MAX_DIGITS + 1),
            F.when(is_number(text), F.greatest(after, F.lit(0))))


def money(text: Column) -> Column:
    """Number text rounded half up to two decimals as DECIMAL(18,2); NULL when not a number."""
    return F.round(exact_number(text), 2).try_cast(MONEY)


def double(text: Column) -> Column:
    """Number text as DOUBLE; NULL when not a number."""
    return F.when(is_number(text), strip(text).try_cast("double"))


def whole(text: Column) -> Column:
    """Number text with a whole value (``12``, ``12.0``, ``1e3``) as BIGINT; NULL otherwise."""
    value = exact_number(text)
    return F.when(value == F.floor(value), value.try_cast("long"))
