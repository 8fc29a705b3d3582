"""Name cleaning and name checks as JVM-side Column expressions.

Almost all functions here compose built-in Spark functions, so they stay inside
whole-stage code generation (apart from the `transform` lambda of the
title-caser, which Spark interprets). Only `letters_key` calls Python, in Arrow
batches, as Spark has no function for Unicode decomposition.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stems that are capitalised after "Mc" once a name is title-cased (Mcdonald -> McDonald).
MC_STEMS = (
    "Bride", "Cann", "Carthy", "Cormack", "Dermott", "Donagh", "Donald", "Donnell", "Fadden",
    "Gee", "Gill", "Govern", "Grath", "Gregor", "Guire", "Intosh", "Intyre", "Kay", "Kenna",
    "Kenzie", "Kinley", "Laughlin", "Lean", "Loughlin", "Mahon", "Millan", "Nally", "Namara",
    "Neil", "Nulty", "Sweeney",
)
# Stems that are capitalised after "Mac" (Macdonald -> MacDonald).
MAC_STEMS = ("Donald", "Gregor", "Kay", "Kenzie", "Lean", "Leod")


def default_prefix_fixes() -> list[tuple[str, str]]:
    """The case-sensitive substring fixes, Mc stems first, then Mac stems."""
    fixes = [("Mc" + s.lower(), "Mc" + s) for s in MC_STEMS]
    fixes += [("Mac" + s.lower(), "Mac" + s) for s in MAC_STEMS]
    return fixes


# A name: Unicode letters, apostrophe (U+0027), full stop, space and hyphen.
NAME_PATTERN = r"\A[\p{L}'. -]+\z"
# The same without full stops, for presence-only surname lists.
NAME_NO_STOPS_PATTERN = r"\A[\p{L}' -]+\z"
# Two or more single ASCII letters joined by single spaces, such as "a j".
INITIALS_PATTERN = r"\A[A-Za-z]( [A-Za-z])+\z"
# Runs of letters-and-digits and the text between them.
_ALNUM_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
# Runs of letters and the text between them (digits start a new word).
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def _upper_char(ch: Column) -> Column:
    # A letter whose capital is two letters (such as ß) is left as it is.
    up = F.upper(ch)
    return F.when(F.length(up) == 1, up).otherwise(ch)


def _capitalise_tokens(text: Column, pattern: str) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(pattern), 0)
    capitalised = F.transform(tokens, lambda t: F.concat(_upper_char(t.substr(F.lit(1), F.lit(1))), F.lower(t.substr(F.lit(2), F.length(t)))))
    return F.array_join(capitalised, "")


def title_case_runs(text: Column) -> Column:
    """Upper-case the first character of each run of letters and digits, lower-case the rest.

    Unlike Spark's ``initcap`` (which only splits on white space) this gives
    ``O'Leary`` and ``Smith-Jones``.
    """
    return _capitalise_tokens(text, _ALNUM_RUNS)


def title_case_words(text: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the rest.

    Digits count as non-letters, so ``2nd`` gives ``2Nd``.
    """
    return _capitalise_tokens(text, _LETTER_RUNS)


def dot_initials(text: Column) -> Column:
    """Turn single letters joined by single spaces into dotted initials: ``a j`` -> ``a.j.``."""
    return F.when(text.rlike(INITIALS_PATTERN), F.concat(F.replace(text, F.lit(" "), F.lit(".")), F.lit("."))).otherwise(text)


def fix_name_prefixes(text: Column, fixes: Sequence[tuple[str, str]] | None = None) -> Column:
    """Apply the case-sensitive Mc/Mac substring fixes in order."""
    fixes = default_prefix_fixes() if fixes is None else list(fixes)
    fixed = text
    for old, new in fixes:
        fixed = F.replace(fixed, F.lit(old), F.lit(new))
    return F.when(text.contains("Mc") | text.contains("Mac"), fixed).otherwise(text)


def clean_name(raw: Column, fixes: Sequence[tuple[str, str]] | None = None) -> Column:
    """Trim spaces, dot initials, title-case runs, then fix Mc/Mac prefixes."""
    return fix_name_prefixes(_titled(raw), fixes)


def _titled(raw: Column) -> Column:
    return title_case_runs(dot_initials(F.trim(raw)))


def with_clean_name(rows: DataFrame, raw: Column, column: str) -> DataFrame:
    """Add `clean_name` of `raw` as a column.

    The prefix fixes name their input several times. As a column of its own it is computed once.
    """
    titled = rows.withColumn("_titled", _titled(raw))
    return titled.withColumn(column, fix_name_prefixes(F.col("_titled"))).drop("_titled")


def is_valid_name(text: Column, allow_stops: bool = True) -> Column:
    """True when the text is only letters, apostrophe, space, hyphen (and full stop if allowed)."""
    return text.rlike(NAME_PATTERN if allow_stops else NAME_NO_STOPS_PATTERN)


def _accent_folding_table() -> tuple[str, str]:
    """Map accented Latin letters to their base letter, from Unicode decomposition.

    Letters without a decomposition that still read as a plain letter are added
    by hand: Ł, Ø, Đ, Æ, Œ, Þ and ß (and their lower-case forms).
    """
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    extra = {"Ł": "L", "ł": "l", "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Æ": "A", "æ": "a",
             "Œ": "O", "œ": "o", "Þ": "T", "þ": "t", "ß": "s", "ẞ": "S"}
    for ch, base in extra.items():
        if ch not in src:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _accent_folding_table()


def folded_initial(name: Column) -> Column:
    """The first character of a name without its accent, upper-cased (É -> E, ß -> S)."""
    first = F.substring(name, 1, 1)
    return F.upper(F.translate(first, _FOLD_FROM, _FOLD_TO))


def _letters(names: pd.Series) -> pd.Series:
    def key(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name).lower() if unicodedata.category(c).startswith("L"))

    return names.map(key, na_action="ignore")


def letters_key(name: str) -> Column:
    """The letters of a name column, decomposed and lower-cased: Zoë and ZOE both give zoe."""
    return F.pandas_udf(_letters, "string")(F.col(name))
