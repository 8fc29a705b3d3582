"""Spellings of names: groups that differ only in accents, case or punctuation, and repairs of rejected names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nomina.functions.names import is_valid_name, letters_key


def _totals(fact: DataFrame) -> DataFrame:
    """Total count of each published name."""
    return fact.groupBy("name").agg(F.sum("count").cast("bigint").alias("total"))


def _most_common_first() -> Column:
    """Sort key by which the name with the largest total comes first, then the first by code point."""
    return F.struct(-F.col("total"), F.col("name"))


def spelling_groups(fact: DataFrame) -> DataFrame:
    """Published names that share all their letters once accents, case and punctuation are left out.

    One row for each key with two names or more: its spellings in code-point order, the most common
    one, and the births of all together. Names without a letter are left out.
    """
    keyed = _totals(fact).withColumn("name_key", letters_key("name")).filter("name_key <> ''")
    groups = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_list("name")).alias("spellings"),
        F.min_by("name", _most_common_first()).alias("main_spelling"),
        F.sum("total").cast("bigint").alias("births"),
    )
    return groups.filter(F.size("spellings") > 1)


def _one_edit_keys(text: Column) -> Column:
    """The text, and the text without each of its characters; texts one edit apart share one of these."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))
    return F.array_union(F.array(text), shorter)


def suggest_repairs(rejected: DataFrame, fact: DataFrame) -> DataFrame:
    """For each raw name rejected for its characters, the published name that is one edit away.

    Case and outer spaces don't count. Of several names the most common is suggested; without any,
    the suggestion is NULL. Candidates meet through shared keys, so no name is compared with all others.
    """
    bad = rejected.filter("rejection_reason = 'name_invalid_chars'").groupBy("raw_name").agg(F.count("*").alias("rejected_rows"))
    names = _totals(fact).filter(is_valid_name(F.trim("name"))).withColumn("known", F.lower("name"))
    longest = names.agg(F.max(F.length("known")).alias("longest"))
    asked = bad.withColumn("text", F.lower(F.trim("raw_name"))).crossJoin(F.broadcast(longest))
    keys = F.when(F.length("text") <= F.col("longest") + 1, _one_edit_keys(F.col("text")))
    asked = asked.select("raw_name", "rejected_rows", "text", F.explode_outer(keys).alias("key"))
    offered = names.withColumn("key", F.explode(_one_edit_keys(F.col("known"))))
    order = F.when(F.levenshtein("text", "known") == 1, _most_common_first())  # NULL, and so passed over, for all other names
    best = asked.join(offered, "key", "left").groupBy("raw_name", "rejected_rows").agg(F.min_by(F.struct("name", "total"), order).alias("best"))
    return best.select("raw_name", "rejected_rows", F.col("best.name").alias("suggestion"), F.col("best.total").alias("total_count"))
