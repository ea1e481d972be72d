"""Column expressions built from Spark's own functions (no Python UDFs)."""

from snapgrid.functions.text import (
    blank_to_null, status_sentinel, rejection_flag, fold_accents, normalize_person_name,
    blanks_to_null,
)
from snapgrid.functions.numbers import (
    parse_int_prefix, parse_br_integer, parse_br_money, strip_check_digit,
)

__all__ = [
    "blank_to_null", "blanks_to_null", "status_sentinel", "rejection_flag", "fold_accents",
    "normalize_person_name", "parse_int_prefix", "parse_br_integer", "parse_br_money",
    "strip_check_digit",
    
]
