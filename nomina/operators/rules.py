"""Ordered rule lists compiled to one reason column.

A rule is a (reason, fails) pair where `fails` is a boolean Column. The reason
of a row is the first rule that fails, or NULL when every rule passes, so
staging (reason IS NULL) and quarantine (reason IS NOT NULL) are two halves of
one evaluation and can never drift apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failing(rules: Sequence[Rule]) -> Column:
    """The reason of the first failing rule; a NULL test result counts as passing."""
    if not rules:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.coalesce(fails, F.lit(False)), F.lit(reason)) for reason, fails in rules])


def reason_by_key(key: Column, rule_sets: Mapping[str, Sequence[Rule]], unknown_reason: str | None = None) -> Column:
    """Pick a rule list by the value of `key` (such as a source id) and evaluate it."""
    fallback = F.lit(unknown_reason).cast("string")
    shared: dict[int, tuple[Sequence[Rule], list[str]]] = {}
    for value, rules in rule_sets.items():  # keys that share a list also share its compiled form, which stays small
        shared.setdefault(id(rules), (rules, []))[1].append(value)
    expr = None
    for rules, values in shared.values():
        branch, known = first_failing(rules), key.isin(*values)
        expr = F.when(known, branch) if expr is None else expr.when(known, branch)
    return fallback if expr is None else expr.otherwise(fallback)
