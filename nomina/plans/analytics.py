"""Analytic queries over the published facts and rankings.

Every function takes the fact or ranking DataFrames and the dimensions and
returns a lazy DataFrame. Dimension joins are broadcast after a size check;
per-group scalars (latest year, coverage) are partial aggregates joined back;
whole-table scalars are scalar subqueries, never driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nomina.functions.names import folded_initial
from nomina.functions.numbers import exact_round, per_million, share_pct
from nomina.operators import marts
from nomina.operators.relational import (
    latest_period,
    multi_period_only,
    previous_in_series,
    with_country_labels,
    with_gender_labels,
    year_int,
)

LETTERS = [chr(c) for c in range(ord("A"), ord("Z") + 1)]


def _pct_units(col: str = "pct_of_year_total"):
    """A 4-place share as an exact integer number of 1/10000 percent."""
    return F.round(F.col(col) * 10000).cast("bigint")


# ---------------------------------------------------------------- trends


def _trend_aggregates(fact: DataFrame, keys: list[str], with_trend: bool) -> DataFrame:
    aggs = [
        F.max(F.struct(F.col("count"), F.col("year"))).alias("_peak"),
        F.min("year").alias("_first"),
        F.max("year").alias("_last"),
    ]
    if with_trend:
        latest = fact.select(F.max(F.year("year"))).scalar()
        y = F.year("year")
        aggs += [
            F.sum(F.when(y.between(latest - 4, latest), F.col("count")).otherwise(0)).alias("_recent"),
            F.sum(F.when(y.between(latest - 9, latest - 5), F.col("count")).otherwise(0)).alias("_previous"),
        ]
    return fact.groupBy(*keys).agg(*aggs)


def forename_trend_summary(fact: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    """Peak, first and last year per (name, gender, country), and a trend over the last ten years.

    The trend compares the five latest years of the whole table with the five
    before, in integers: rising when 10*recent > 11*previous, falling when
    10*recent < 9*previous.
    """
    agg = _trend_aggregates(fact, ["name", "gender_id", "country_id"], with_trend=True)
    recent, previous = F.col("_recent"), F.col("_previous")
    trend = (
        F.when(recent * 10 > previous * 11, "rising").when(recent * 10 < previous * 9, "falling").otherwise("stable")
    )
    labelled = with_gender_labels(with_country_labels(agg, countries, population=True), genders)
    return labelled.select(
        "name",
        "gender",
        "country",
        "country_code",
        F.year("_peak.year").cast("int").alias("peak_year"),
        F.col("_peak.count").cast("bigint").alias("peak_count"),
        per_million(F.col("_peak.count"), F.col("population")).alias("peak_count_per_m"),
        F.year("_first").cast("int").alias("first_year"),
        F.year("_last").cast("int").alias("last_year"),
        trend.alias("trend_direction"),
    )


def surname_trend_summary(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Peak, first and last year per (surname, country); the trend is reported as stable."""
    agg = _trend_aggregates(fact, ["name", "country_id"], with_trend=False)
    labelled = with_country_labels(agg, countries, population=True)
    return labelled.select(
        "name",
        "country",
        "country_code",
        F.year("_peak.year").cast("int").alias("peak_year"),
        F.col("_peak.count").cast("bigint").alias("peak_count"),
        per_million(F.col("_peak.count"), F.col("population")).alias("peak_count_per_m"),
        F.year("_first").cast("int").alias("first_year"),
        F.year("_last").cast("int").alias("last_year"),
        F.lit("stable").alias("trend_direction"),
    )


# ---------------------------------------------------------------- diversity and shares


def diversity_aggregates(rankings: DataFrame) -> DataFrame:
    """Per (country, gender, year): distinct names, births and births held by ranks 1-10."""
    return rankings.groupBy("country_id", "gender_id", "year").agg(
        F.count("*").alias("unique_names"),
        F.sum("count").alias("total_births"),
        F.sum(F.when(F.col("rank") <= 10, F.col("count")).otherwise(0)).alias("_top10"),
    )


def name_diversity(rankings: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    """Distinct names, births, both per million, and the top-ten share per country, gender and year."""
    agg = diversity_aggregates(rankings)
    labelled = with_gender_labels(with_country_labels(agg, countries, population=True), genders)
    return labelled.select(
        "country",
        "country_code",
        "gender",
        year_int().alias("year"),
        F.col("unique_names").cast("int").alias("unique_names"),
        per_million(F.col("unique_names"), F.col("population")).alias("unique_names_per_m"),
        F.col("total_births").cast("bigint").alias("total_births"),
        per_million(F.col("total_births"), F.col("population")).alias("total_births_per_m"),
        share_pct(F.col("_top10"), F.col("total_births"), 2).alias("top10_concentration_pct"),
    )


SKETCH_LG_K = 14
SKETCH_KEYS = ("source_id", "iso_alpha2", "country_subdivision", "gender_code", "year")


def name_sketches(accepted: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """A small sketch of the names of each source, place, gender and year, from accepted rows as they are.

    Rows need no deduplication, as a name counts once however often a sketch has seen it.
    """
    return accepted.filter("birth_count > 0").groupBy(*SKETCH_KEYS).agg(F.hll_sketch_agg("name", lg_k).alias("sketch"))


def estimate_names(sketches: DataFrame, *by: str) -> DataFrame:
    """Distinct names for any coarser grouping, from merged sketches.

    Small sketches are exact, as they list what they have seen; large ones are within about 1 %.
    """
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_unique_names"))


def approx_unique_names(sketches: DataFrame, countries: DataFrame, genders: DataFrame, min_year: int) -> DataFrame:
    """Estimated distinct names per country, gender and year of the published names."""
    published = sketches.filter(F.year("year") >= min_year)
    placed = marts.resolve_gender(marts.resolve_country(published, countries), genders)
    labelled = with_gender_labels(with_country_labels(estimate_names(placed, "country_id", "gender_id", "year"), countries, code_as=None), genders)
    return labelled.select("country", "gender", year_int().alias("year"), "approx_unique_names")


def gender_neutral_names(fact: DataFrame, countries: DataFrame, genders: DataFrame, min_count: int = 10,
                         min_balance_pct: float = 20.0, top_k: int = 100) -> DataFrame:
    """Names given to both boys and girls in similar numbers in each country's latest year."""
    latest = latest_period(fact, ["country_id"])
    coded = with_gender_labels(latest, genders, label_as=None, code_as="gender_code")
    per_name = coded.groupBy("name", "country_id", "year").agg(
        F.sum(F.when(F.col("gender_code") == "M", F.col("count")).otherwise(0)).alias("male_count"),
        F.sum(F.when(F.col("gender_code") == "F", F.col("count")).otherwise(0)).alias("female_count"),
    )
    births = latest.groupBy("country_id", "year").agg(F.sum("count").alias("_births"))
    m, f = F.col("male_count"), F.col("female_count")
    scored = per_name.join(births, ["country_id", "year"]).select(
        "name", "country_id", "male_count", "female_count",
        (m + f).alias("total_count"),
        share_pct(m + f, F.col("_births"), 4).alias("pct_of_births"),
        exact_round(F.least(m, f), F.greatest(m, f), 2, shift=2).alias("balance_pct"),
    )
    kept = scored.filter((m >= min_count) & (f >= min_count) & (F.col("balance_pct") >= min_balance_pct))
    top = kept.orderBy(F.col("pct_of_births").desc(), F.col("name"), F.col("country_id")).limit(top_k)
    labelled = with_country_labels(top, countries)
    return labelled.select(
        "name", "country", "country_code",
        F.col("male_count").cast("int").alias("male_count"),
        F.col("female_count").cast("int").alias("female_count"),
        F.col("total_count").cast("int").alias("total_count"),
        "pct_of_births", "balance_pct",
    )


def cross_country_names(rankings: DataFrame, countries: DataFrame, genders: DataFrame, top_k: int = 50) -> DataFrame:
    """(name, gender) pairs found in every country, with the mean of their rounded shares."""
    n_countries = countries.select(F.count("*")).scalar()
    per_name = rankings.groupBy("name", "gender_id").agg(
        F.count_distinct("country_id").alias("_countries"),
        F.sum(_pct_units()).alias("_pct_units"),
        F.count("pct_of_year_total").alias("_n"),
    )
    everywhere = per_name.filter(F.col("_countries") == n_countries)
    scored = with_gender_labels(everywhere, genders).select(
        "name", "gender", exact_round(F.col("_pct_units"), F.col("_n"), 4, shift=-4).alias("avg_pct_of_births")
    )
    return scored.orderBy(F.col("avg_pct_of_births").desc(), "name", "gender").limit(top_k)


def signature_names(rankings: DataFrame, countries: DataFrame, genders: DataFrame, min_countries: int = 2,
                    min_local_pct: float = 0.01) -> DataFrame:
    """Names much more popular in one country than on average over the countries that use them."""
    latest = latest_period(rankings, ["country_id", "gender_id"])
    w = Window.partitionBy("name", "gender_id")
    units = _pct_units()
    with_mean = latest.select(
        "name", "gender_id", "country_id", "pct_of_year_total",
        F.sum(units).over(w).alias("_sum_units"),
        F.count("pct_of_year_total").over(w).alias("_n"),
        F.count("country_id").over(w).alias("_countries"),
    )
    kept = with_mean.filter((F.col("_countries") >= min_countries) & (F.col("pct_of_year_total") >= min_local_pct))
    local_units = F.round(F.col("pct_of_year_total") * 10000).cast("bigint")
    ratio = F.when(F.col("_sum_units") != 0, exact_round(local_units * F.col("_n"), F.col("_sum_units"), 2))
    labelled = with_gender_labels(with_country_labels(kept, countries), genders)
    return labelled.select(
        "name", "country", "country_code", "gender",
        F.col("pct_of_year_total").alias("local_pct"),
        exact_round(F.col("_sum_units"), F.col("_n"), 4, shift=-4).alias("global_avg_pct"),
        ratio.alias("distinctiveness_ratio"),
    ).orderBy(F.col("distinctiveness_ratio").desc_nulls_last(), "name", "country", "gender")


def rank_history(rankings: DataFrame) -> DataFrame:
    """Each forename ranking row with the rank and year of the same name's previous appearance."""
    hist = previous_in_series(rankings, ["name", "gender_id", "country_id"])
    return hist.select(
        "name", "gender_id", "country_id", year_int().alias("year"), "rank",
        year_int("prev_year").alias("prev_year"), F.col("prev_rank").cast("int").alias("prev_rank"),
    )


def biggest_movers(rankings: DataFrame, countries: DataFrame, genders: DataFrame, top_k: int = 20) -> DataFrame:
    """The largest rank changes between consecutive years."""
    hist = previous_in_series(rankings, ["name", "gender_id", "country_id"])
    moved = hist.filter(F.year("prev_year") == F.year("year") - 1).select(
        "name", "gender_id", "country_id", "year", "count",
        F.col("rank").alias("current_rank"),
        F.col("prev_rank").cast("int").alias("prev_rank"),
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    ).withColumn("abs_rank_change", F.abs("rank_change"))
    labelled = with_gender_labels(with_country_labels(moved, countries, population=True), genders)
    top = labelled.orderBy(F.col("abs_rank_change").desc(), "name", "gender", "country", "year").limit(top_k)
    return top.select(
        "name", "country", "country_code", "gender", year_int().alias("year"),
        "current_rank", "prev_rank", "rank_change", "abs_rank_change", "count",
        per_million(F.col("count"), F.col("population")).alias("count_per_m"),
    )


def letter_distribution(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Births of each country's latest year spread over initials A-Z, zero-filled."""
    latest = latest_period(fact, ["country_id"]).withColumn("first_letter", folded_initial(F.col("name")))
    per_letter = latest.groupBy("country_id", "first_letter").agg(F.sum("count").alias("letter_count"))
    totals = per_letter.groupBy("country_id").agg(F.sum("letter_count").alias("_total"))
    grid = totals.select("country_id", "_total", F.explode(F.array(*[F.lit(c) for c in LETTERS])).alias("first_letter"))
    filled = grid.join(per_letter, ["country_id", "first_letter"], "left").withColumn(
        "letter_count", F.coalesce(F.col("letter_count"), F.lit(0))
    )
    pct = F.coalesce(share_pct(F.col("letter_count"), F.col("_total"), 2), F.lit(0.0))
    labelled = with_country_labels(filled, countries)
    return labelled.select(
        "country", "country_code", "first_letter",
        F.col("letter_count").cast("int").alias("letter_count"), pct.alias("letter_pct"),
    )


# ---------------------------------------------------------------- latest rankings and rates


def latest_forename_rankings(rankings: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    latest = latest_period(rankings, ["country_id", "gender_id"])
    labelled = with_gender_labels(with_country_labels(latest, countries, population=True), genders)
    return labelled.select(
        "name", year_int().alias("year"), "count", "rank", "pct_of_year_total",
        per_million(F.col("count"), F.col("population")).alias("count_per_m"),
        "country", "country_code", "gender",
    )


def latest_surname_rankings(rankings: DataFrame, countries: DataFrame) -> DataFrame:
    latest = latest_period(rankings, ["country_id"])
    labelled = with_country_labels(latest, countries, population=True)
    return labelled.select(
        "name", year_int().alias("year"), "count", "rank", "pct_of_year_total",
        per_million(F.col("count"), F.col("population")).alias("count_per_m"),
        "country", "country_code",
    )


def forename_rates(fact: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    labelled = with_gender_labels(with_country_labels(fact, countries, population=True), genders)
    return labelled.select(
        "name", year_int().alias("year"), "count",
        per_million(F.col("count"), F.col("population")).alias("count_per_m"),
        "country", "country_code", "gender",
    )


def surname_rates(fact: DataFrame, countries: DataFrame) -> DataFrame:
    labelled = with_country_labels(fact, countries, population=True)
    return labelled.select(
        "name", year_int().alias("year"), "count",
        per_million(F.col("count"), F.col("population")).alias("count_per_m"),
        "country", "country_code",
    )


def forenames_by_country(fact: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    agg = fact.groupBy("country_id", "gender_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("name").alias("unique_names"),
        F.sum("count").alias("total_births"),
    )
    labelled = with_gender_labels(with_country_labels(agg, countries, code_as=None, population=True), genders)
    return labelled.select(
        "country", "gender", "row_count", "unique_names",
        F.col("total_births").cast("bigint").alias("total_births"),
        per_million(F.col("total_births"), F.col("population")).alias("total_births_per_m"),
    )


def year_coverage(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Fact rows per country and year, for countries covering more than one year; year as text."""
    agg = multi_period_only(fact).groupBy("country_id", "year").agg(F.count("*").alias("row_count"))
    labelled = with_country_labels(agg, countries, code_as=None)
    return labelled.select("country", F.year("year").cast("string").alias("year"), "row_count")


def forename_share_series(fact: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    """Yearly share of births of every forename, for countries covering more than one year."""
    rows = multi_period_only(fact)
    group = ["country_id", "gender_id", "year"]
    totals = rows.groupBy(*group).agg(F.sum("count").alias("_total"))
    shared = rows.join(totals, group).withColumn("pct_of_year_total", share_pct(F.col("count"), F.col("_total"), 4))
    labelled = with_gender_labels(with_country_labels(shared, countries), genders)
    return labelled.select("name", year_int().alias("year"), "count", "pct_of_year_total",
                           "country", "country_code", "gender")


def top_name_share(rankings: DataFrame, fact: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    """Every rank-1 forename (ties included) of countries covering more than one year."""
    multi = fact.groupBy("country_id").agg(F.count_distinct("year").alias("_y")).filter(F.col("_y") > 1).select("country_id")
    tops = rankings.filter(F.col("rank") == 1).join(multi, "country_id", "left_semi")
    labelled = with_gender_labels(with_country_labels(tops, countries), genders)
    return labelled.select(
        F.col("name").alias("top_name"), year_int().alias("year"), F.col("pct_of_year_total").alias("top_name_pct"),
        "country", "country_code", "gender",
    )


def saved_top_forenames(rankings: DataFrame, countries: DataFrame, genders: DataFrame, country: str = "US",
                        top_k: int = 10) -> DataFrame:
    """The top forenames of one country's latest year, both genders together."""
    ids = countries.filter(F.col("iso_alpha2") == country).select("country_id")
    rows = rankings.join(ids, "country_id", "left_semi")
    latest_year = rows.select(F.max("year")).scalar()
    latest = rows.filter(F.col("year") == latest_year)
    labelled = with_gender_labels(latest, genders)
    return labelled.orderBy("rank", "name", "gender").limit(top_k).select(
        "name", "gender", year_int().alias("year"), "count", "rank", "pct_of_year_total"
    )


def saved_name_history(fact: DataFrame, countries: DataFrame, genders: DataFrame, name: str,
                       country: str = "US") -> DataFrame:
    """Yearly counts of one exact forename in one country, by gender."""
    ids = countries.filter(F.col("iso_alpha2") == country).select("country_id")
    rows = fact.filter(F.col("name") == name).join(ids, "country_id", "left_semi")
    return with_gender_labels(rows, genders).select(year_int().alias("year"), "gender", "count").orderBy("year", "gender")


def saved_top_surnames(rankings: DataFrame, countries: DataFrame, max_rank: int = 10, top_k: int = 50) -> DataFrame:
    """The first surname ranking rows with rank `max_rank` or better, by country and rank."""
    rows = with_country_labels(rankings.filter(F.col("rank") <= max_rank), countries, code_as=None)
    return rows.orderBy("country", "rank", "year", "name").limit(top_k).select(
        "name", "country", year_int().alias("year"), "count", "rank"
    )


# ---------------------------------------------------------------- ages and likeness


def birth_year_quartiles(fact: DataFrame) -> DataFrame:
    """The years by whose end a quarter, half and three quarters of a name's bearers were born."""
    keys = ["name", "gender_id", "country_id"]
    history = Window.partitionBy(*keys)
    years = fact.select(*keys, year_int().alias("year"), F.sum("count").over(history.orderBy("year")).alias("born"),
                        F.sum("count").over(history).alias("births"))
    reached = lambda quarters: F.min(F.when(F.col("born") * 4 >= F.col("births") * quarters, F.col("year")))
    return years.groupBy(*keys).agg(F.max("births").cast("bigint").alias("births"), reached(1).alias("q1_year"), reached(2).alias("median_year"),
                                    reached(3).alias("q3_year"))


def country_overlap(fact: DataFrame) -> DataFrame:
    """How much of their births two countries give the same names, per year and gender.

    A shared name adds the smaller of its two shares. Shares are compared over their common denominator
    in whole numbers, so only equal distributions give 100.
    """
    group = ["year", "gender_id"]
    totals = fact.groupBy(*group, "country_id").agg(F.sum("count").alias("total"))
    found = fact.join(totals, [*group, "country_id"]).groupBy(*group, "name").agg(F.collect_list(F.struct("country_id", "count", "total")).alias("places"))
    pairs = found.filter(F.size("places") > 1).select(*group, "places", F.explode("places").alias("a"))
    pairs = pairs.select(*group, "a", F.explode("places").alias("b")).filter("a.country_id < b.country_id")
    product = lambda x, y: F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)")
    common = pairs.groupBy(*group, F.col("a.country_id").alias("country_a"), F.col("b.country_id").alias("country_b")).agg(
        F.count("*").alias("shared_names"), F.sum(F.least(product("a.count", "b.total"), product("b.count", "a.total"))).alias("common"))
    both = totals.withColumnsRenamed({"country_id": "country_a", "total": "total_a"}).join(
        totals.withColumnsRenamed({"country_id": "country_b", "total": "total_b"}), group).filter("country_a < country_b")
    overlap = F.col("common").cast("double") / product("total_a", "total_b").cast("double") * 100
    return both.join(common, [*group, "country_a", "country_b"], "left").select(
        year_int().alias("year"), "gender_id", "country_a", "country_b", F.coalesce("shared_names", F.lit(0)).cast("bigint").alias("shared_names"),
        F.coalesce(overlap, F.lit(0.0)).alias("overlap_pct"))


# ---------------------------------------------------------------- runs and printed ranks


def top_ten_runs(rankings: DataFrame, band: int = 10) -> DataFrame:
    """Every unbroken run of calendar years in which a name ranked `band` or better in its country."""
    keys = ["name", "gender_id", "country_id"]
    rows = rankings.filter(F.col("rank") <= band).withColumn("year", year_int())
    # Years of a run and their places in the name's history grow together, so their difference marks the run.
    run = F.col("year") - F.row_number().over(Window.partitionBy(*keys).orderBy("year"))
    best = F.min(F.struct("rank", "year"))
    runs = rows.withColumn("_run", run).groupBy(*keys, "_run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").cast("int").alias("years"), best.alias("_best"), F.sum("count").alias("births"))
    return runs.select(*keys, "first_year", "last_year", "years", F.col("_best.rank").alias("best_rank"), F.col("_best.year").alias("best_year"), "births")


def reconcile_official_ranks(accepted: DataFrame, rankings: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    """Ranks that the sources print beside the computed ones, for every ranked name with a printed rank.

    `accepted` holds evaluated raw rows without a rejection. "=12", " 12 " and "012" are one rank.
    """
    digits = F.regexp_replace(F.trim("rank"), "^=", "")
    printed = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("decimal(38,0)"))
    rows = accepted.select(F.col("staged_name").alias("name"), "gender_code", F.col("staged_year").alias("year"), "iso_alpha2", "country_subdivision", printed.alias("printed"))
    placed = marts.resolve_gender(marts.resolve_country(rows.filter(F.col("printed").between(1, 999_999_999)), countries), genders)
    keys = ["name", "gender_id", "country_id", "year"]
    official = placed.groupBy(*keys).agg(F.array_sort(F.collect_set(F.col("printed").cast("int"))).alias("official_ranks"))
    return rankings.join(official, keys).select(
        "name", "gender_id", "country_id", year_int().alias("year"), F.col("rank").alias("computed_rank"), "official_ranks",
        (F.col("official_ranks") == F.array("rank")).alias("agrees"))
