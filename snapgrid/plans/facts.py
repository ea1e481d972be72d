"""The deduplicated fact and staff sets that most reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.functions import parse_int_prefix, rejection_flag, status_sentinel
from snapgrid.operators.dedup import brought_together, first_per_key, in_ranges
from snapgrid.specs import HOURS_COLUMNS

FACT_KEY = ["cod_cnes", "competencia", "cod_proced", "cod_cbo", "situacao"]
LINE_ORDER = ["source_file", "line_no"]
STAFF_KEY = ["cod_cnes", "cod_cbo", "cns", "competencia"]


FACILITY_MONTH = ["cod_cnes", "competencia"]


def production_facts(production: DataFrame, columns=None, *, by_month: bool = False, together=FACT_KEY, in_months: bool = False) -> DataFrame:
    """One row per fact of a production extract.

    Exact repeats of a (source_file, line_no) line collapse; then per key
    (cod_cnes, competencia, cod_proced, cod_cbo, situacao with null as '')
    the first line by source_file then line_no is kept. Lines with a null key
    part never merge with others. ``situacao`` comes out with null as ''.
    ``columns`` limits the payload carried through the shuffle.

    Few lines repeat a fact, so sorting them where they are read would only cost memory: a small
    file can hold millions of lines. They are brought together first, by the part of the key in
    ``together``, or by facility and month with ``by_month``. Later joins and sums by these columns
    need no further shuffle of the facts. With ``in_months`` they come in the order of months, ready to be stored by month.
    """
    df = production.withColumn("situacao", status_sentinel("situacao"))
    if columns is not None:
        keep = list(dict.fromkeys(LINE_ORDER + FACT_KEY + list(columns)))
        df = df.select(*keep)
    if in_months:
        key = ["competencia", *[c for c in FACT_KEY if c != "competencia"]]
        return first_per_key(in_ranges(df, *key), key, LINE_ORDER, null_keys_merge=False)
    lines = brought_together(df, *(FACILITY_MONTH if by_month else together))
    return first_per_key(lines, FACT_KEY, LINE_ORDER, null_keys_merge=False)


def with_rejection(facts: DataFrame) -> DataFrame:
    """Add ``is_glosada``: the fact carries a rejection reason (a single space counts)."""
    return facts.withColumn("is_glosada", rejection_flag("situacao"))


def staff_rows(staff: DataFrame, typed_hours: bool = True) -> DataFrame:
    """One staff line per (cod_cnes, cod_cbo, cns, competencia), first by source_file then line_no,
    with the weekly hours typed as leading integers."""
    df = first_per_key(staff, STAFF_KEY, LINE_ORDER, null_keys_merge=False)
    if typed_hours:
        for c in HOURS_COLUMNS:
            df = df.withColumn(c, parse_int_prefix(c))
    return df


def hours_total(columns=HOURS_COLUMNS):
    """Sum of the hours columns of a row, nulls as 0."""
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total
