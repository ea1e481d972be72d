"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-case accented letters and their plain forms, used to fold Portuguese text.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The empty string becomes null; any other text, spaces included, is kept."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def blanks_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Apply :func:`blank_to_null` to the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    wanted = set(columns)
    return df.select(*[blank_to_null(n).alias(n) if n in wanted else F.col(n) for n in df.columns])


def status_sentinel(c) -> Column:
    """A null rejection reason becomes '' so approved rows take part in the fact key."""
    return F.coalesce(_col(c), F.lit(""))


def rejection_flag(c) -> Column:
    """True when the rejection reason is neither null nor empty; a single space counts."""
    c = _col(c)
    return F.coalesce(c != "", F.lit(False))


def fold_accents(c) -> Column:
    """Lower-case text with Portuguese accents removed."""
    return F.translate(F.lower(_col(c)), ACCENTED, PLAIN)


def normalize_person_name(c) -> Column:
    """Trim, collapse inner white space to one space and upper-case; accents are kept."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
