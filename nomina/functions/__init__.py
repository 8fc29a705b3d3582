"""Column -> Column building blocks: name cleaning, format checks, exact rounding."""

from nomina.functions.names import (
    clean_name,
    dot_initials,
    fix_name_prefixes,
    folded_initial,
    is_valid_name,
    title_case_runs,
    title_case_words,
)
from nomina.functions.numbers import (
    exact_round,
    is_digits,
    is_whole_number,
    parse_whole_number,
    per_million,
    share_pct,
)

__all__ = [
    "clean_name",
    "dot_initials",
    "exact_round",
    "fix_name_prefixes",
    "folded_initial",
    "is_digits",
    "is_valid_name",
    "is_whole_number",
    "parse_whole_number",
    "per_million",
    "share_pct",
    "title_case_runs",
    "title_case_words",
]
