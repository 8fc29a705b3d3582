"""Staging and quarantine of raw forename and surname rows.

Each raw row gets exactly one verdict: a NULL `rejection_reason` (staged) or
the first rule it fails (rejected). Staged rows are cleaned and collapsed per
natural key with each source's policy (max, sum or distinct). Raw text stays
untouched in rejected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nomina import config
from nomina.functions.names import is_valid_name, with_clean_name
from nomina.functions.numbers import is_digits, is_whole_number, parse_whole_number
from nomina.operators.rules import reason_by_key

STAGED_FORENAME_COLUMNS = ("name", "gender_code", "birth_count", "year", "source", "iso_alpha2", "country_subdivision")
STAGED_SURNAME_COLUMNS = ("name", "count", "year", "iso_alpha2", "country_subdivision")
REJECTED_FORENAME_COLUMNS = ("source_table", "raw_name", "sex", "count", "rank", "year", "file_log_id", "rejection_reason")
REJECTED_SURNAME_COLUMNS = ("source_table", "raw_name", "count", "rank", "year", "origin", "file_log_id", "rejection_reason")
REJECTED_COLUMNS = ("source_table", "rejection_reason", "raw_name", "file_log_id")
UNKNOWN_SOURCE = "source_unknown"

# Wiki-style trailing bracket, such as "Jones (surname)", with the spaces before it.
TRAILING_BRACKET = r"\s*\([^)]*\)\s*\z"
_FOUR_DIGITS = r"\A[0-9]{4}\z"


def _map_lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key) if pairs else F.lit(None)


def _place_columns(source_id: Column) -> tuple[Column, Column]:
    iso = _map_lookup({k: p.iso_alpha2 for k, p in config.SOURCE_PLACES.items()}, source_id)
    sub = _map_lookup({k: p.subdivision for k, p in config.SOURCE_PLACES.items() if p.subdivision}, source_id)
    return iso, sub


def _year_in_range(year: Column) -> Column:
    """A whole number from 1 to 9999 (surrounding spaces allowed); never NULL."""
    value = parse_whole_number(year)
    return F.coalesce(value.between(1, 9999), F.lit(False))


def _optional_whole(text: Column) -> Column:
    """NULL, blank, or a whole number (surrounding spaces and a sign allowed)."""
    return text.isNull() | (F.trim(text) == "") | is_whole_number(text)


def _optional_digits(text: Column) -> Column:
    """NULL, blank, or plain digits after trimming spaces."""
    return text.isNull() | (F.trim(text) == "") | is_digits(text)


# ---------------------------------------------------------------- forenames


def forename_rules(name: Column, sex: Column, count: Column, year: Column) -> dict:
    """Rule lists per forename source, in evaluation order."""
    trimmed = F.trim(name)
    sex_code = F.upper(F.trim(sex))
    strict = [
        ("name_null", name.isNull()),
        ("sex_null", sex.isNull()),
        ("count_null", count.isNull()),
        ("year_null", year.isNull()),
        ("name_invalid_chars", ~is_valid_name(trimmed)),
        ("sex_invalid", ~sex_code.isin("M", "F")),
        ("year_invalid_format", ~_year_in_range(year)),
        ("count_invalid_format", ~is_whole_number(count)),
    ]
    lenient = [
        ("name_null", name.isNull()),
        ("sex_null", sex.isNull()),
        ("year_null", year.isNull()),
        ("name_empty", trimmed == ""),
        ("year_empty", F.trim(year) == ""),
        ("name_invalid_chars", ~is_valid_name(trimmed)),
        ("sex_invalid", ~sex_code.isin("M", "F")),
        ("year_invalid_format", ~year.rlike(_FOUR_DIGITS)),
        ("count_invalid_format", ~_optional_digits(count)),
    ]
    return {s: (lenient if s in config.LENIENT_FORENAME_SOURCES else strict) for s in config.FORENAME_SOURCES}


def evaluate_forenames(raw: DataFrame, clean: bool = True) -> DataFrame:
    """Raw forename rows plus `rejection_reason` and the cleaned staging columns.

    The staging columns are only meaningful where the reason is NULL. Without `clean`, the staged name is
    the raw text.
    """
    src = F.col("source_id")
    rules = forename_rules(F.col("name"), F.col("sex"), F.col("count"), F.col("year"))
    reason = reason_by_key(src, rules, UNKNOWN_SOURCE)
    lenient = src.isin(*config.LENIENT_FORENAME_SOURCES)
    parsed = parse_whole_number(F.col("count"))
    birth_count = F.when(
        lenient, F.coalesce(F.nullif(F.trim(F.col("count")).try_cast("bigint"), F.lit(0)), F.lit(1))
    ).otherwise(F.nullif(parsed, F.lit(0)))
    iso, sub = _place_columns(src)
    staged_source = F.coalesce(_map_lookup(config.STAGED_SOURCE_LABEL, src), src)
    source_table = F.coalesce(_map_lookup(config.SOURCE_TABLE, src), F.concat(src, F.lit("_forenames")))
    year_value = parse_whole_number(F.col("year")).cast("int")
    named = with_clean_name(raw, F.col("name"), "staged_name") if clean else raw.withColumn("staged_name", F.col("name"))
    return named.select(
        *raw.columns,
        reason.alias("rejection_reason"),
        source_table.alias("source_table"),
        "staged_name",
        F.upper(F.trim(F.col("sex"))).alias("gender_code"),
        birth_count.alias("birth_count"),
        F.when(year_value.between(1, 9999), F.make_date(year_value, F.lit(1), F.lit(1))).alias("staged_year"),
        staged_source.alias("source"),
        iso.alias("iso_alpha2"),
        sub.cast("string").alias("country_subdivision"),
    )


def staged_forename_rows(evaluated: DataFrame) -> DataFrame:
    """Accepted rows before deduplication, with lineage kept."""
    return evaluated.filter(F.col("rejection_reason").isNull()).select(
        F.col("staged_name").alias("name"),
        "gender_code",
        "birth_count",
        F.col("staged_year").alias("year"),
        "source",
        "iso_alpha2",
        "country_subdivision",
        "source_id",
        "file_log_id",
    )


def dealt(rows: DataFrame, parts: int | None) -> DataFrame:
    """Deal staged rows out by name and year; groupings by these and more columns then need no other shuffle."""
    return rows.repartition(parts, "name", "year") if parts else rows


def _with_place(rows: DataFrame) -> DataFrame:
    """Add the place that the source of a row reports on."""
    iso, sub = _place_columns(F.col("source_id"))
    return rows.withColumns({"iso_alpha2": iso, "country_subdivision": sub.cast("string")})


def dedupe_forenames(rows: DataFrame) -> DataFrame:
    """One row per (name, gender_code, year, source, place) with the largest count."""
    keys = ["name", "gender_code", "year", "source", "iso_alpha2", "country_subdivision"]
    return rows.groupBy(*keys).agg(F.max("birth_count").alias("birth_count")).select(*STAGED_FORENAME_COLUMNS)


def stage_forenames(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """Clean, validate and deduplicate raw forename rows into the staged forename table.

    Rows are first collapsed by their raw text, so that a text is cleaned once for each year and not for
    each row, and after the rows have been spread over all tasks. With `parts`, rows are dealt out into so
    many parts before they are grouped: no task then groups more than a part, however much it reads.
    """
    rows = dealt(staged_forename_rows(evaluate_forenames(raw, clean=False)), parts)
    texts = rows.groupBy("name", "gender_code", "year", "source_id").agg(F.max("birth_count").alias("birth_count"))
    source = F.coalesce(_map_lookup(config.STAGED_SOURCE_LABEL, F.col("source_id")), F.col("source_id"))
    named = _with_place(with_clean_name(texts, F.col("name"), "name")).withColumn("source", source)
    return dedupe_forenames(dealt(named, parts))


def rejected_forename_rows(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter(F.col("rejection_reason").isNotNull()).select(
        "source_table",
        F.col("name").alias("raw_name"),
        "sex",
        "count",
        "rank",
        "year",
        "file_log_id",
        "rejection_reason",
    )


def reject_forenames(raw: DataFrame) -> DataFrame:
    """Every raw forename row that fails a rule, with the first failing rule as its reason."""
    return rejected_forename_rows(evaluate_forenames(raw))


# ---------------------------------------------------------------- surnames


def surname_rules(name: Column, count: Column, rank: Column, year: Column) -> dict:
    """Rule lists per surname source, in evaluation order."""
    trimmed = F.trim(name)
    stripped = F.regexp_replace(trimmed, TRAILING_BRACKET, "")
    census = [
        ("name_null", name.isNull()),
        ("count_null", count.isNull()),
        ("year_null", year.isNull()),
        ("name_invalid_chars", ~is_valid_name(trimmed)),
        ("year_invalid_format", ~_year_in_range(year)),
        ("count_invalid_format", ~is_whole_number(count)),
        ("count_not_positive", parse_whole_number(count) <= 0),
    ]
    england = census[:6]
    nrs = [
        ("name_null", name.isNull()),
        ("count_null", count.isNull()),
        ("year_null", year.isNull()),
        ("year_invalid_format", ~_year_in_range(year)),
        ("count_invalid_format", ~is_whole_number(count)),
    ]
    cso = [
        ("name_null", name.isNull()),
        ("year_null", year.isNull()),
        ("name_empty", trimmed == ""),
        ("year_empty", F.trim(year) == ""),
        ("name_invalid_chars", ~is_valid_name(trimmed)),
        ("year_invalid_format", ~year.rlike(_FOUR_DIGITS)),
        ("rank_invalid_format", ~_optional_digits(rank)),
    ]
    ni = [
        ("name_null", name.isNull()),
        ("name_empty", trimmed == ""),
        ("name_invalid_chars", ~is_valid_name(name, allow_stops=False)),
    ]
    wales = [
        ("name_null", name.isNull()),
        ("name_invalid_chars", ~is_valid_name(stripped, allow_stops=False)),
        ("rank_invalid_format", ~_optional_whole(rank)),
        ("count_invalid_format", ~_optional_whole(count)),
    ]
    return {
        "census": census,
        "england": england,
        "nrs_surnames": nrs,
        "cso_surnames": cso,
        "ni": ni,
        "wales_surnames": wales,
    }


def evaluate_surnames(raw: DataFrame, as_of: str = config.DEFAULT_AS_OF, clean: bool = True) -> DataFrame:
    """Raw surname rows plus `rejection_reason` and the cleaned staging columns; without `clean`, names are raw texts."""
    src = F.col("source_id")
    name, count, rank, year = F.col("name"), F.col("count"), F.col("rank"), F.col("year")
    reason = reason_by_key(src, surname_rules(name, count, rank, year), UNKNOWN_SOURCE)
    is_wales = src == "wales_surnames"
    stripped = F.regexp_replace(F.trim(name), TRAILING_BRACKET, "")
    parsed_count = parse_whole_number(count)
    parsed_rank_or_one = F.coalesce(F.nullif(F.trim(rank).try_cast("bigint"), F.lit(0)), F.lit(1))
    staged_count = (
        F.when(src == "census", parsed_count)
        .when(src == "cso_surnames", parsed_rank_or_one)
        .when(src == "ni", F.lit(1).cast("bigint"))
        .otherwise(F.nullif(parsed_count, F.lit(0)))
    )
    year_value = parse_whole_number(year).cast("int")
    as_of_year = F.year(F.lit(as_of).cast("date"))
    staged_year_value = (
        F.when(src == "ni", as_of_year)
        .when(is_wales, F.lit(config.WALES_SURNAME_YEAR))
        .otherwise(F.when(year_value.between(1, 9999), year_value))
    )
    iso, sub = _place_columns(src)
    source_table = F.coalesce(_map_lookup(config.SOURCE_TABLE, src), src)
    text = F.when(is_wales, stripped).otherwise(name)
    named = with_clean_name(raw, text, "staged_name") if clean else raw.withColumn("staged_name", text)
    return named.select(
        *raw.columns,
        reason.alias("rejection_reason"),
        source_table.alias("source_table"),
        "staged_name",
        staged_count.alias("staged_count"),
        F.make_date(staged_year_value, F.lit(1), F.lit(1)).alias("staged_year"),
        iso.alias("iso_alpha2"),
        sub.cast("string").alias("country_subdivision"),
    )


def staged_surname_rows(evaluated: DataFrame) -> DataFrame:
    """Accepted rows before deduplication, with lineage kept."""
    return evaluated.filter(F.col("rejection_reason").isNull()).select(
        F.col("staged_name").alias("name"),
        F.col("staged_count").alias("count"),
        F.col("staged_year").alias("year"),
        "iso_alpha2",
        "country_subdivision",
        "source_id",
        "file_log_id",
    )


def dedupe_surnames(rows: DataFrame) -> DataFrame:
    """One row per (name, year, place): England sums case variants, Wales defaults to 1, others keep the max.

    Every surname source has its own place, so one aggregation serves all of
    them and the whole table shuffles once.
    """
    keys = ["name", "year", "iso_alpha2", "country_subdivision"]
    agg = rows.groupBy(*keys).agg(
        F.max("count").alias("max_count"),
        F.sum("count").alias("sum_count"),
        F.max(F.col("source_id") == "england").alias("sums"),
        F.max(F.col("source_id") == "wales_surnames").alias("defaults_to_one"),
    )
    count = F.when(F.col("sums"), F.col("sum_count")).otherwise(F.col("max_count"))
    count = F.when(F.col("defaults_to_one"), F.coalesce(count, F.lit(1).cast("bigint"))).otherwise(count)
    return agg.select("name", count.cast("bigint").alias("count"), "year", "iso_alpha2", "country_subdivision")


def stage_surnames(raw: DataFrame, as_of: str = config.DEFAULT_AS_OF, parts: int | None = None) -> DataFrame:
    """Clean, validate and deduplicate raw surname rows by each source's own rules, collapsed by raw text first.

    `parts` is that of `stage_forenames`.
    """
    rows = dealt(staged_surname_rows(evaluate_surnames(raw, as_of, clean=False)), parts)
    count = F.when(F.col("source_id") == "england", F.sum("count")).otherwise(F.max("count"))
    texts = rows.groupBy("name", "year", "source_id").agg(count.alias("count"))
    return dedupe_surnames(dealt(_with_place(with_clean_name(texts, F.col("name"), "name")), parts))


def merge_origins(raw_surnames: DataFrame, source_id: str = "wales_surnames") -> DataFrame:
    """One row for each accepted name of a tagged surname list: best rank and count, and all its origin tags.

    Missing and zero numbers are skipped, and stay NULL where a name has no other.
    """
    rows = evaluate_surnames(raw_surnames.filter(F.col("source_id") == source_id)).filter("rejection_reason IS NULL")
    greatest = lambda column: F.max(F.nullif(parse_whole_number(F.col(column)), F.lit(0)))
    merged = rows.groupBy(F.col("staged_name").alias("name")).agg(
        greatest("rank").alias("rank"), greatest("count").alias("count"), F.collect_set(F.nullif(F.trim("origin"), F.lit(""))).alias("tags"))
    return merged.select("name", "rank", "count", F.nullif(F.array_join(F.array_sort("tags"), ","), F.lit("")).alias("origin"))


def rejected_surname_rows(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter(F.col("rejection_reason").isNotNull()).select(
        "source_table",
        F.col("name").alias("raw_name"),
        "count",
        "rank",
        "year",
        "origin",
        "file_log_id",
        "rejection_reason",
    )


def reject_surnames(raw: DataFrame) -> DataFrame:
    """Every raw surname row that fails its source's rules, with the first failing rule."""
    return rejected_surname_rows(evaluate_surnames(raw))


# ---------------------------------------------------------------- quarantine union


def rejected_rows(raw_forenames: DataFrame, raw_surnames: DataFrame) -> DataFrame:
    """One quarantine table: forename rejects followed by surname rejects, shared columns only."""
    fore = reject_forenames(raw_forenames).select(*REJECTED_COLUMNS)
    sur = reject_surnames(raw_surnames).select(*REJECTED_COLUMNS)
    return fore.unionByName(sur)
