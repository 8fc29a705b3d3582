"""Published facts and rankings.

Staged rows are resolved to dimension ids, summed per natural key and ranked
within each (year, gender, country) group. A ranking group is one country's
names of one year, so the window partitions stay bounded by a group's distinct
names however large the table grows; there is never an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nomina import config
from nomina.functions.numbers import share_pct

FORENAME_FACT_COLUMNS = ("name", "gender_id", "country_id", "year", "count")
SURNAME_FACT_COLUMNS = ("name", "country_id", "year", "count")


def place_key(subdivision: Column, iso_alpha2: Column) -> Column:
    """Join key for places: the subdivision when present, else the ISO code, tagged apart.

    Two places match when their subdivisions are equal, or when both have none
    and their ISO codes are equal: an equi-join instead of a disjunctive
    (nested-loop) condition.
    """
    return F.when(subdivision.isNotNull(), F.concat(F.lit("sub:"), subdivision)).otherwise(
        F.concat(F.lit("iso:"), iso_alpha2)
    )


def resolve_country(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Add country_id by place; rows matching no country drop out."""
    dim = countries.select(
        F.col("country_id"), place_key(F.col("subdivision_code"), F.col("iso_alpha2")).alias("_place")
    )
    keyed = staged.withColumn("_place", place_key(F.col("country_subdivision"), F.col("iso_alpha2")))
    return keyed.join(dim, "_place", "inner").drop("_place")


def resolve_gender(staged: DataFrame, genders: DataFrame) -> DataFrame:
    """Add gender_id by code; rows matching no gender drop out."""
    dim = genders.select(F.col("gender_id"), F.col("code").alias("gender_code"))
    return staged.join(dim, "gender_code", "inner")


def publishable_forenames(staged: DataFrame, min_year: int = config.MIN_FORENAME_YEAR) -> DataFrame:
    """Staged forenames with a positive count from `min_year` on."""
    return staged.filter((F.col("birth_count") > 0) & (F.col("year") >= F.make_date(F.lit(min_year), F.lit(1), F.lit(1))))


def publishable_surnames(staged: DataFrame, min_year: int | None = None) -> DataFrame:
    """Staged surnames with a positive count (surnames have no year floor by default)."""
    cond = F.col("count") > 0
    if min_year is not None:
        cond = cond & (F.col("year") >= F.make_date(F.lit(min_year), F.lit(1), F.lit(1)))
    return staged.filter(cond)


def forename_fact(staged: DataFrame, countries: DataFrame, genders: DataFrame, min_year: int = config.MIN_FORENAME_YEAR) -> DataFrame:
    """Counts per (name, gender_id, country_id, year), summed over sources."""
    rows = publishable_forenames(staged, min_year)
    resolved = resolve_gender(resolve_country(rows, countries), genders)
    return resolved.groupBy("name", "gender_id", "country_id", "year").agg(
        F.sum("birth_count").cast("bigint").alias("count")
    )


def surname_fact(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Counts per (name, country_id, year)."""
    resolved = resolve_country(publishable_surnames(staged), countries)
    return resolved.groupBy("name", "country_id", "year").agg(F.sum("count").cast("bigint").alias("count"))


def rank_within(fact: DataFrame, group: list[str]) -> DataFrame:
    """Add rank (ties share a rank and leave gaps), names_tied and pct_of_year_total within `group`.

    Names are first counted by their count. Ranks and totals come from that histogram, which stays
    small where a group has very many names, and are joined back; no group is ordered name by name.
    """
    histogram = fact.groupBy(*group, "count").agg(F.count("*").alias("names_tied"))
    larger = Window.partitionBy(*group).orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(F.col("count") * F.col("names_tied")).over(Window.partitionBy(*group))
    ranks = histogram.select(*group, "count", (F.coalesce(F.sum("names_tied").over(larger), F.lit(0)) + 1).cast("int").alias("rank"), "names_tied",
                             share_pct(F.col("count"), total, 4).alias("pct_of_year_total"))
    return fact.join(ranks, [*group, "count"])


def rank_registered_names(register: DataFrame) -> DataFrame:
    """Rank register names by count within their year, gender and country, however large the group.

    Rows with a missing value or a count below 1 are left out; the rest are summed by name.
    """
    group = ["year", "gender_code", "country_code"]
    counted = register.dropna(subset=[*group, "name", "count"]).filter(F.col("count") >= 1)
    fact = counted.groupBy(*group, "name").agg(F.sum("count").cast("bigint").alias("count"))
    return rank_within(fact, group).select(*group, "name", "count", "rank", "names_tied", "pct_of_year_total")


def forename_rankings(fact: DataFrame) -> DataFrame:
    return rank_within(fact, ["year", "gender_id", "country_id"]).select(
        *FORENAME_FACT_COLUMNS, "rank", "pct_of_year_total"
    )


def surname_rankings(fact: DataFrame) -> DataFrame:
    return rank_within(fact, ["year", "country_id"]).select(*SURNAME_FACT_COLUMNS, "rank", "pct_of_year_total")
