"""Numeric parsing of raw extract text, always exact (never through floats)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapgrid.functions.text import _col

# A leading integer after optional white space and an optional sign.
LEADING_INT = r"^\s*([+-]?[0-9]+)"


def parse_int_prefix(c) -> Column:
    """Leading integer of a text: '40h' 40, '12.7' 12, '44,5' 44, ' 20' 20; else null."""
    digits = F.regexp_extract(_col(c), LEADING_INT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def has_no_leading_int(c) -> Column:
    """True for non-null text without a leading integer, or with one too large to store."""
    return _col(c).isNotNull() & parse_int_prefix(c).isNull()


def parse_br_integer(c) -> Column:
    """Brazilian integer text with thousands dots: '1.234' is 1234."""
    return F.replace(F.trim(_col(c)), F.lit("."), F.lit("")).try_cast("bigint")


def parse_br_money(c, precision: int = 22, scale: int = 2) -> Column:
    """Brazilian money text: '1.234,56' is 1234.56, exact to the cent."""
    text = F.replace(F.trim(_col(c)), F.lit("."), F.lit(""))
    text = F.replace(text, F.lit(","), F.lit("."))
    return text.try_cast(f"decimal({precision},{scale})")


def strip_check_digit(c) -> Column:
    """Procedure code digits, dropping the trailing check digit when there are ten."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) == 10, F.substring(digits, 1, 9)).otherwise(digits)
