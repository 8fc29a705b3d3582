"""Studies over the published tables: totals at all levels, forecasts, leading countries, and where counts come from."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nomina import config
from nomina.functions.names import with_clean_name
from nomina.operators import marts, staging
from nomina.operators.relational import country_matches, year_int


def totals_by_level(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Births, distinct names and the leading name for each place, gender and year, and for all of each together.

    A place is a country, all countries of one ISO code, or everywhere. Names are first summed at each of
    the twelve levels, so that a name counts once however many countries, genders and years have it.
    """
    rows = fact.withColumn("year", year_int()).join(countries.select("country_id", "iso_alpha2"), "country_id")
    keys = ["iso_alpha2", "country_id", "gender_id", "year"]
    levels = [[*place, *gender, *year, "name"] for place, gender, year in product((keys[:2], keys[:1], []), (["gender_id"], []), (["year"], []))]
    names = rows.groupingSets(levels, *keys, "name").agg(F.grouping_id().alias("level"), F.sum("count").alias("births"))
    leading = F.min(F.struct((-F.col("births")).alias("least"), "name"))
    totals = names.groupBy("level", *keys).agg(F.sum("births").alias("births"), F.count("*").alias("unique_names"), leading.alias("top"))
    return totals.select(*keys, "births", "unique_names", F.col("top.name").alias("top_name"), (-F.col("top.least")).alias("top_births"))


def trend_leaders(rankings: DataFrame, band: int = 100) -> DataFrame:
    """For every two countries, how many names reached `band` in one before the other, and by how many years.

    Only names that arrive in both after the later of the two countries' first years count, as an earlier
    rise can't be compared.
    """
    ranked = rankings.select("name", "gender_id", "country_id", year_int().alias("year"), "rank")
    starts = ranked.groupBy("gender_id", "country_id").agg(F.min("year").alias("start"))
    arrivals = ranked.filter(F.col("rank") <= band).groupBy("gender_id", "name", "country_id").agg(F.min("year").alias("arrival"))
    side = lambda df, country, value: df.withColumnsRenamed({"country_id": country, value: f"{country}_{value}"})
    pairs = side(starts, "leader", "start").join(side(starts, "follower", "start"), "gender_id").filter("leader <> follower")
    pairs = pairs.select("gender_id", "leader", "follower", F.greatest("leader_start", "follower_start").alias("start_year"))
    both = side(arrivals, "leader", "arrival").join(side(arrivals, "follower", "arrival"), ["gender_id", "name"]).filter("leader <> follower")
    both = both.join(F.broadcast(pairs), ["gender_id", "leader", "follower"]).filter("least(leader_arrival, follower_arrival) > start_year")
    lag = F.col("follower_arrival") - F.col("leader_arrival")
    led = both.groupBy("gender_id", "leader", "follower").agg(F.count("*").alias("both"), F.count_if(lag > 0).alias("led"), F.avg(F.when(lag > 0, lag)).alias("mean_lag"))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("bigint")
    return pairs.join(led, ["gender_id", "leader", "follower"], "left").select(
        "gender_id", "leader", "follower", "start_year", count("both").alias("names_both"), count("led").alias("names_led"), "mean_lag")


# ---------------------------------------------------------------- forecasts

_TRIALS = 3  # past years on which the ways to forecast are compared
_HISTORY = 5  # years that a forecast looks at


def _forecasts(ago: int) -> list[Column]:
    """Ways to forecast the count of `ago` years before the latest from the years before it (-1: the coming year)."""
    before = [F.col(f"ago{ago + k}").cast("double") for k in range(1, _HISTORY + 1)]
    last, mean = before[0], sum(before[1:], before[0]) / _HISTORY
    return [last, (last + mean) / 2, mean, (last * 2 + before[1]) / 3, F.greatest(last + (last - before[1]) / 2, F.lit(0.0))]


def _best_way(latest_trial: int) -> Column:
    """Place of the way with the least total error over the years from `latest_trial` back."""
    trials = range(latest_trial, latest_trial + _TRIALS)
    errors = [sum((F.abs(_forecasts(ago)[way] - F.col(f"ago{ago}")) for ago in trials), F.lit(0.0)) for way in range(len(_forecasts(0)))]
    totals = F.array(*[F.sum(F.round(e * 1000).cast("long")) for e in errors])  # whole numbers add up alike in any order
    return F.array_position(totals, F.array_min(totals)).cast("int")


def forecast_counts(fact: DataFrame, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """Births expected for each name in the year after its country's latest, and the same for that latest year.

    Each country and gender uses the way to forecast that erred least in earlier years. `backtest` is made
    without the latest year, neither its counts nor for the choice, so comparing it with `last_count` shows
    the error to expect. Years without the name count 0.
    """
    group = ["gender_id", "country_id"]
    rows = fact.withColumn("year", year_int()).filter(F.col("year") <= F.year(F.lit(as_of).cast("date")))
    latest = rows.groupBy(*group).agg(F.max("year").alias("latest"))
    ago = F.col("latest") - F.col("year")
    series = rows.join(F.broadcast(latest), group).groupBy("name", *group, "latest").agg(
        *[F.coalesce(F.sum(F.when(ago == k, F.col("count"))), F.lit(0)).alias(f"ago{k}") for k in range(_TRIALS + _HISTORY + 1)])
    ways = series.groupBy(*group).agg(_best_way(0).alias("way"), _best_way(1).alias("way_before"))
    return series.join(F.broadcast(ways), group).select(
        "name", *group, (F.col("latest") + 1).alias("year"), F.col("ago0").alias("last_count"),
        F.element_at(F.array(*_forecasts(-1)), F.col("way")).alias("forecast"), F.element_at(F.array(*_forecasts(0)), F.col("way_before")).alias("backtest"))


# ---------------------------------------------------------------- origins and user entries


def trace_published_counts(raw: DataFrame, fact: DataFrame, file_log: DataFrame, countries: DataFrame, genders: DataFrame,
                           min_year: int = config.MIN_FORENAME_YEAR) -> DataFrame:
    """The files whose rows set each published forename count, with the number of these rows.

    A source's count for a name is the largest that its rows give, so only rows with that count set it.
    """
    staged = ["gender_code", "year", "source", "iso_alpha2", "country_subdivision"]
    accepted = marts.publishable_forenames(staging.staged_forename_rows(staging.evaluate_forenames(raw, clean=False)), min_year)
    texts = accepted.groupBy("name", *staged, "file_log_id", "birth_count").agg(F.count("*").alias("rows"))
    counted = with_clean_name(texts, F.col("name"), "name").groupBy("name", *staged, "file_log_id", "birth_count").agg(F.sum("rows").alias("rows"))
    by_file = counted.groupBy("name", *staged, "file_log_id").agg(F.max(F.struct("birth_count", "rows")).alias("best"))
    largest = F.max("best.birth_count").over(Window.partitionBy("name", *staged))  # a row for each file
    setting = by_file.withColumn("largest", largest).filter("best.birth_count = largest")
    keys = ["name", "gender_id", "country_id", "year"]
    placed = marts.resolve_gender(marts.resolve_country(setting, countries), genders).groupBy(*keys, "file_log_id").agg(F.sum("best.rows").alias("raw_rows"))
    files = file_log.select(F.col("id").alias("file_log_id"), "filename", "file_hash", "started_at").dropDuplicates(["file_log_id"])
    return placed.join(fact, keys).join(files, "file_log_id", "left").select(
        *keys[:3], year_int().alias("year"), "count", "file_log_id", "raw_rows", "filename", "file_hash", "started_at")


def reconcile_entries(entries: DataFrame, forenames: DataFrame, surnames: DataFrame, countries: DataFrame, genders: DataFrame) -> DataFrame:
    """Compare each user entry with the published counts that agree with all it states: confirmed, different, no_count or unknown.

    Entries that ask for the same are looked up once. Case and outer spaces of names don't matter, accents do.
    """
    asked = ["kind", "key", "place", "sex", "in_year"]
    sex = F.when(F.col("name_type") == "forename", F.col("gender_code"))
    stated = entries.select("id", F.col("count").alias("entry_count"), F.col("name_type").alias("kind"), F.lower(F.trim("name")).alias("key"),
                            F.col("country_code").alias("place"), sex.alias("sex"), year_int().alias("in_year"))
    facts = forenames.withColumn("kind", F.lit("forename")).unionByName(surnames.withColumn("kind", F.lit("surname")), allowMissingColumns=True)
    facts = facts.join(countries.select("country_id", "iso_alpha2", "subdivision_code"), "country_id").join(genders.select("gender_id", "code"), "gender_id", "left")
    facts = facts.select("kind", F.lower("name").alias("key"), "iso_alpha2", "subdivision_code", "code", year_int().alias("year"), "count")
    agrees = (F.col("place").isNull() | country_matches(F.col("place"))) & (F.col("sex").isNull() | (F.col("sex") == F.col("code"))) & (
        F.col("in_year").isNull() | (F.col("in_year") == F.col("year")))
    found = stated.select(*asked).distinct().join(facts, ["kind", "key"]).filter(agrees).groupBy(*asked).agg(
        F.count("*").alias("matches"), F.sum("count").alias("published_count"))
    found = found.withColumnsRenamed({c: f"found_{c}" for c in asked})
    same = [F.col(c).eqNullSafe(F.col(f"found_{c}")) for c in asked]
    verdict = F.when(F.col("matches").isNull(), "unknown").when(F.col("entry_count").isNull(), "no_count").when(
        F.col("entry_count") == F.col("published_count"), "confirmed").otherwise("different")
    return stated.join(found, same, "left").select("id", "entry_count", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matching_rows"), "published_count", verdict.alias("verdict"))
