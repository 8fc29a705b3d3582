"""Jobs bound to a directory of Parquet tables: each takes (spark, base_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the named
tables under `base_dir`, build the plan from the operators, and (for the
publishing jobs) write their outputs under the warehouse root of the session.
Parameters have defaults so every job can run unattended; the name-valued
defaults are only examples.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nomina import config
from nomina.functions.names import clean_name, is_valid_name
from nomina.operators import quality
from nomina.plans import analytics, lookups, metrics, pipeline, spelling, studies
from nomina.plans.model import NameModel
from nomina.session import has_warehouse
from nomina.sources.store import TableStore

# Example parameters for the parameterised lookups.
EXAMPLE_FORENAME = "Emvan"
EXAMPLE_SURNAME = "Harerbury"
EXAMPLE_COMPARE = "Emvan, Cana, Alna"
EXAMPLE_MALE_NAME = "Dazaor"
EXAMPLE_FEMALE_NAME = "Emvan"


def _model(spark: SparkSession, base_dir: str, **kw) -> NameModel:
    """The tables of a directory; facts and rankings are stored and used again if the session names a shared folder."""
    store = TableStore.of(spark, base_dir, "facts") if has_warehouse(spark) else None
    return NameModel(spark, base_dir, store=store, **kw)


def _write_staged(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    m, store = _model(spark, base_dir), TableStore.of(spark, base_dir)
    store.replace(f"rejected_{kind}", getattr(m, f"rejected_{kind}"))
    return store.replace(f"staged_{kind}", getattr(m, f"staged_{kind}"))


# ---------------------------------------------------------------- cleaning and staging


def clean_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw forename and surname text with its cleaned form and check results."""
    m = _model(spark, base_dir)
    raw = m.tables.raw_forenames.select("name").unionByName(m.tables.raw_surnames.select("name"))
    distinct = raw.filter(F.col("name").isNotNull()).distinct()
    trimmed = F.trim(F.col("name"))
    return distinct.select(
        F.col("name").alias("raw_name"),
        clean_name(F.col("name")).alias("cleaned_name"),
        is_valid_name(trimmed).alias("valid_name"),
        is_valid_name(trimmed, allow_stops=False).alias("valid_without_stops"),
    )


def stage_forenames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staged and the rejected forenames to the store; returns the staged ones."""
    return _write_staged(spark, base_dir, "forenames")


def reject_forenames(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).rejected_forenames


def stage_surnames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staged and the rejected surnames to the store; returns the staged ones."""
    return _write_staged(spark, base_dir, "surnames")


def reject_surnames(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).rejected_surnames


def merge_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Welsh surname list with one row per name."""
    from nomina.operators import staging

    return staging.merge_origins(_model(spark, base_dir).tables.raw_surnames)


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).rejected


def forename_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).forename_rankings


def surname_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).surname_rankings


# ---------------------------------------------------------------- analytics


def forename_trend_summary(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.forename_trend_summary(m.forenames, m.countries, m.genders)


def surname_trend_summary(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.surname_trend_summary(m.surnames, m.countries)


def name_diversity(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.name_diversity(m.forename_rankings, m.countries, m.genders)


def approx_unique_names(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.approx_unique_names(m.name_sketches, m.countries, m.genders, m.min_year)


def gender_neutral_names(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.gender_neutral_names(m.forenames, m.countries, m.genders)


def cross_country_names(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.cross_country_names(m.forename_rankings, m.countries, m.genders)


def signature_names(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.signature_names(m.forename_rankings, m.countries, m.genders)


def rank_history(spark, base_dir):
    return analytics.rank_history(_model(spark, base_dir).forename_rankings)


def biggest_movers(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.biggest_movers(m.forename_rankings, m.countries, m.genders)


def letter_distribution(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.letter_distribution(m.forenames, m.countries)


def latest_forename_rankings(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.latest_forename_rankings(m.forename_rankings, m.countries, m.genders)


def latest_surname_rankings(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.latest_surname_rankings(m.surname_rankings, m.countries)


def forename_rates(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.forename_rates(m.forenames, m.countries, m.genders)


def surname_rates(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.surname_rates(m.surnames, m.countries)


def forenames_by_country(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.forenames_by_country(m.forenames, m.countries, m.genders)


def forename_year_coverage(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.year_coverage(m.forenames, m.countries)


def surname_year_coverage(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.year_coverage(m.surnames, m.countries)


def forename_share_series(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.forename_share_series(m.forenames, m.countries, m.genders)


def top_name_share(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.top_name_share(m.forename_rankings, m.forenames, m.countries, m.genders)


def saved_top_forenames(spark, base_dir, country: str = "US"):
    m = _model(spark, base_dir)
    return analytics.saved_top_forenames(m.forename_rankings, m.countries, m.genders, country)


def saved_name_history(spark, base_dir, name: str = EXAMPLE_FORENAME, country: str = "US"):
    m = _model(spark, base_dir)
    return analytics.saved_name_history(m.forenames, m.countries, m.genders, name, country)


def saved_top_surnames(spark, base_dir):
    m = _model(spark, base_dir)
    return analytics.saved_top_surnames(m.surname_rankings, m.countries)


def birth_year_quartiles(spark, base_dir):
    return analytics.birth_year_quartiles(_model(spark, base_dir).forenames)


def country_overlap(spark, base_dir):
    return analytics.country_overlap(_model(spark, base_dir).forenames)


def top_ten_runs(spark, base_dir):
    return analytics.top_ten_runs(_model(spark, base_dir).forename_rankings)


def reconcile_official_ranks(spark, base_dir):
    """Printed and computed ranks of forenames, to expose missing, doubled or misread rows."""
    m = _model(spark, base_dir)
    return analytics.reconcile_official_ranks(m.evaluated_forenames.filter("rejection_reason IS NULL"), m.forename_rankings, m.countries, m.genders)


def spelling_groups(spark, base_dir):
    return spelling.spelling_groups(_model(spark, base_dir).forenames)


def suggest_name_repairs(spark, base_dir):
    """Published names that rejected forenames and surnames most likely stand for."""
    m = _model(spark, base_dir)
    kinds = (("forename", m.rejected_forenames, m.forenames), ("surname", m.rejected_surnames, m.surnames))
    fore, sur = (spelling.suggest_repairs(rejected, fact).select(F.lit(kind).alias("name_type"), "*") for kind, rejected, fact in kinds)
    return fore.unionByName(sur)


# ---------------------------------------------------------------- lookups


def list_forenames(spark, base_dir, **params):
    m = _model(spark, base_dir)
    trigrams = m.forename_trigrams if params.get("search") else None
    return lookups.list_forenames(m.forename_blocks, m.countries, m.genders, trigrams=trigrams, **params)


def list_surnames(spark, base_dir, **params):
    m = _model(spark, base_dir)
    trigrams = m.surname_trigrams if params.get("search") else None
    return lookups.list_surnames(m.surname_blocks, m.countries, trigrams=trigrams, **params)


def top_forenames(spark, base_dir, **params):
    m = _model(spark, base_dir)
    return lookups.top_forenames(m.forename_rankings, m.countries, m.genders, **params)


def top_surnames(spark, base_dir, **params):
    m = _model(spark, base_dir)
    return lookups.top_surnames(m.surname_rankings, m.countries, **params)


def forename_series(spark, base_dir, name: str = EXAMPLE_FORENAME, gender: str | None = None):
    m = _model(spark, base_dir)
    return lookups.forename_series(m.forenames, m.countries, m.genders, name, gender)


def surname_series(spark, base_dir, name: str = EXAMPLE_SURNAME):
    m = _model(spark, base_dir)
    return lookups.surname_series(m.surnames, m.countries, name)


def compare_names(spark, base_dir, names: str = EXAMPLE_COMPARE, country: str = "US"):
    m = _model(spark, base_dir)
    return lookups.compare_names(spark, m.forenames, m.countries, m.genders, names, country)


# ---------------------------------------------------------------- metrics and charts


def metric_query(spark, base_dir, dataset="forename_rates", dimensions=("country", "gender"),
                 metric_defs=None, filters=(), row_limit=None, totals=True):
    """Named metrics over any analytic dataset, with totals; by default births and distinct names per country and gender."""
    metric_defs = metric_defs or {"total_count": ("sum", "count"), "distinct_names": ("count_distinct", "name")}
    return metrics.metric_query(analytic_datasets(spark, base_dir)[dataset](), list(dimensions), metric_defs, filters, row_limit, totals=totals)


def metric_series(spark, base_dir, male_name: str = EXAMPLE_MALE_NAME, female_name: str = EXAMPLE_FEMALE_NAME):
    m = _model(spark, base_dir)
    diversity = analytics.name_diversity(m.forename_rankings, m.countries, m.genders)
    tops = analytics.top_name_share(m.forename_rankings, m.forenames, m.countries, m.genders)
    shares = analytics.forename_share_series(m.forenames, m.countries, m.genders)
    return metrics.metric_series(diversity, tops, shares, male_name, female_name)


def rank_band_bars(spark, base_dir, country: str = "US"):
    m = _model(spark, base_dir)
    fore = analytics.latest_forename_rankings(m.forename_rankings, m.countries, m.genders)
    sur = analytics.latest_surname_rankings(m.surname_rankings, m.countries)
    return metrics.rank_band_bars(fore, sur, country)


def letter_share_matrix(spark, base_dir):
    m = _model(spark, base_dir)
    return metrics.letter_share_matrix(analytics.letter_distribution(m.forenames, m.countries))


def year_coverage_matrix(spark, base_dir):
    m = _model(spark, base_dir)
    return metrics.year_coverage_matrix(analytics.year_coverage(m.forenames, m.countries))


def analytic_datasets(spark, base_dir) -> dict[str, Callable[[], DataFrame]]:
    """Every analytic result by name; calling it plans it over the shared facts and rankings."""
    m = _model(spark, base_dir)
    t, places, people = m.tables, (m.countries,), (m.countries, m.genders)
    return {
        "latest_forename_rankings": lambda: analytics.latest_forename_rankings(m.forename_rankings, *people),
        "latest_surname_rankings": lambda: analytics.latest_surname_rankings(m.surname_rankings, *places),
        "forename_rates": lambda: analytics.forename_rates(m.forenames, *people),
        "surname_rates": lambda: analytics.surname_rates(m.surnames, *places),
        "forenames_by_country": lambda: analytics.forenames_by_country(m.forenames, *people),
        "forename_year_coverage": lambda: analytics.year_coverage(m.forenames, *places),
        "surname_year_coverage": lambda: analytics.year_coverage(m.surnames, *places),
        "raw_source_counts": lambda: quality.raw_source_counts(spark, t.raw_forenames, t.raw_surnames),
        "empty_sources": lambda: quality.empty_sources(spark, t.raw_forenames, t.raw_surnames),
        "name_diversity": lambda: analytics.name_diversity(m.forename_rankings, *people),
        "gender_neutral_names": lambda: analytics.gender_neutral_names(m.forenames, *people),
        "cross_country_names": lambda: analytics.cross_country_names(m.forename_rankings, *people),
        "signature_names": lambda: analytics.signature_names(m.forename_rankings, *people),
        "biggest_movers": lambda: analytics.biggest_movers(m.forename_rankings, *people),
        "letter_distribution": lambda: analytics.letter_distribution(m.forenames, *places),
        "source_scorecard": lambda: quality.source_scorecard(spark, t.raw_forenames, t.raw_surnames, t.file_log),
        "rejected_summary": lambda: quality.rejected_summary(m.rejected, t.file_log),
        "forename_share_series": lambda: analytics.forename_share_series(m.forenames, *people),
        "top_name_share": lambda: analytics.top_name_share(m.forename_rankings, m.forenames, *people),
    }


def dashboard_metrics(spark, base_dir):
    """All metrics of the dashboard, per country where a dataset has one."""
    return metrics.dashboard_metrics({name: plan() for name, plan in analytic_datasets(spark, base_dir).items()})


# ---------------------------------------------------------------- quality


def raw_source_counts(spark, base_dir):
    t = _model(spark, base_dir).tables
    return quality.raw_source_counts(spark, t.raw_forenames, t.raw_surnames).select("source", "row_count")


def empty_sources(spark, base_dir):
    t = _model(spark, base_dir).tables
    return quality.empty_sources(spark, t.raw_forenames, t.raw_surnames)


def check_raw_tables_not_empty(spark, base_dir):
    t = _model(spark, base_dir).tables
    return quality.check_raw_tables_not_empty(spark, t.raw_forenames, t.raw_surnames)


def table_row_counts(spark, base_dir):
    m = _model(spark, base_dir)
    fore, sur = (m.tables.has_table(name) for name in ("raw_forenames", "raw_surnames"))
    none = spark.createDataFrame([], "source_id string")
    return quality.table_row_counts(spark, m.tables.raw_forenames if fore else none, m.tables.raw_surnames if sur else none,
                                    m.forenames if fore else None, m.surnames if sur else None)


def check_not_empty(spark, base_dir):
    """Blank names in the staged tables, by place."""
    m = _model(spark, base_dir)
    return quality.check_not_empty([("staged_forenames", m.staged_forenames), ("staged_surnames", m.staged_surnames)])


def rank_by_histogram(spark, base_dir):
    """Ranks of register names within their year, gender and country."""
    from nomina.operators.marts import rank_registered_names
    from nomina.sources.tables import read_table

    return rank_registered_names(read_table(spark, base_dir, "register_names"))


def source_scorecard(spark, base_dir):
    t = _model(spark, base_dir).tables
    return quality.source_scorecard(spark, t.raw_forenames, t.raw_surnames, t.file_log)


def rejected_summary(spark, base_dir):
    m = _model(spark, base_dir)
    return quality.rejected_summary(m.rejected, m.tables.file_log)


def orphan_raw_rows(spark, base_dir):
    t = _model(spark, base_dir).tables
    return quality.orphan_raw_rows(t.raw_forenames, t.raw_surnames, t.file_log)


def duplicate_raw_rows(spark, base_dir):
    t = _model(spark, base_dir).tables
    return quality.duplicate_raw_rows(t.raw_forenames, t.raw_surnames)


def source_freshness(spark, base_dir, as_of: str = "2027-01-01 00:00:00"):
    t = _model(spark, base_dir).tables
    return quality.source_freshness(t.raw_forenames, t.raw_surnames, as_of)


def gate_source_files(spark, base_dir):
    """Judge the files of each source's latest batch, store where they go, and mark failed ones in the stored ledger."""
    m = _model(spark, base_dir)
    gate = quality.gate_source_files(m.tables.file_log, m.rejected)
    return pipeline.record_gate(TableStore.of(spark, base_dir), m.tables.file_log, gate).drop("routed_at")


def check_not_null(spark, base_dir):
    m = _model(spark, base_dir)
    return quality.check_not_null([
        ("raw_forenames", m.tables.raw_forenames, ["name"], "warn"),
        ("raw_surnames", m.tables.raw_surnames, ["name"], "warn"),
        ("staged_forenames", m.staged_forenames, ["name", "gender_code", "birth_count", "year", "source"], "error"),
        ("staged_surnames", m.staged_surnames, ["name", "count", "year"], "error"),
        ("forenames", m.forenames, ["name", "gender_id", "country_id", "year", "count"], "error"),
        ("surnames", m.surnames, ["name", "country_id", "year", "count"], "error"),
    ])


def check_unique_keys(spark, base_dir):
    m = _model(spark, base_dir)
    return quality.check_unique_keys([
        ("staged_forenames", m.staged_forenames, ["name", "gender_code", "year", "source"]),
        ("staged_surnames", m.staged_surnames, ["name", "year", "iso_alpha2", "country_subdivision"]),
        ("forenames", m.forenames, ["name", "gender_id", "country_id", "year"]),
        ("surnames", m.surnames, ["name", "country_id", "year"]),
        ("file_log", m.tables.file_log, ["id"]),
    ])


def check_accepted_values(spark, base_dir):
    m = _model(spark, base_dir)
    return quality.check_accepted_values([
        ("staged_forenames", m.staged_forenames, "gender_code", None, ["M", "F"]),
        ("file_log", m.tables.file_log, "status", None, ["success", "failed", "rejected"]),
        ("raw_forenames", m.tables.raw_forenames, "sex", F.upper(F.trim(F.col("sex"))), ["M", "F"]),
    ])


def check_positive_counts(spark, base_dir):
    m = _model(spark, base_dir)
    return quality.check_positive_counts(m.staged_forenames, m.staged_surnames)


def check_year_bounds(spark, base_dir, as_of: str = config.DEFAULT_AS_OF, min_year: int = config.MIN_FORENAME_YEAR):
    m = _model(spark, base_dir, as_of=as_of)
    return quality.check_year_bounds(m.staged_forenames, m.staged_surnames, m.forenames, as_of, min_year)


def check_member_present(spark, base_dir, codes=("GB-NIR",)):
    m = _model(spark, base_dir)
    return quality.check_member_present(spark, m.surnames, m.countries, codes)


# ---------------------------------------------------------------- publishing


def publish_forename_marts(spark, base_dir):
    """Replace the stored forename fact and rankings in full; returns the rankings."""
    from nomina.operators.marts import forename_rankings

    store = TableStore.of(spark, base_dir)
    return store.replace("forename_rankings", forename_rankings(store.replace("forenames", _model(spark, base_dir).forenames, ("country_id",))))


def publish_surname_marts(spark, base_dir):
    """Replace the stored surname fact and rankings in full; returns the rankings."""
    from nomina.operators.marts import surname_rankings

    store = TableStore.of(spark, base_dir)
    return store.replace("surname_rankings", surname_rankings(store.replace("surnames", _model(spark, base_dir).surnames, ("country_id",))))


# ---------------------------------------------------------------- landing store and files


def _landing(spark, base_dir):
    return _model(spark, base_dir).tables.landing_files


def _sheets(spark, base_dir):
    return _model(spark, base_dir).tables.sheet_rows


def discover_files(spark, base_dir, source_id: str = "ssa", pattern: str = "*"):
    from nomina.sources import landing as L

    return L.discover_files(_landing(spark, base_dir), source_id, pattern)


def file_manifest(spark, base_dir):
    from nomina.sources import landing as L

    return L.file_manifest(_landing(spark, base_dir))


def composite_hash(spark, base_dir):
    from nomina.sources import landing as L

    return L.composite_hash(_landing(spark, base_dir))


def tier_status(spark, base_dir):
    from nomina.sources import landing as L

    return L.tier_status(_landing(spark, base_dir))


def detect_changes(spark, base_dir, force: bool = False):
    from nomina.operators import ledger

    t = _model(spark, base_dir).tables
    return ledger.detect_changes(t.landing_files, t.file_log, force)


def header_contract(spark, base_dir):
    """Check the headers of converted files, and store failing files and their twins under the rejected tier."""
    from nomina.operators import ledger

    landing, store = _landing(spark, base_dir), TableStore.of(spark, base_dir)
    checked = store.replace("checked_headers", ledger.header_contract(landing))
    rejected = ledger.rejected_by_header(checked, landing).select("path", F.col("tier").alias("to_tier"))
    files = landing.filter("tier = 'converted'").join(rejected.distinct(), "path").select("file_id", "to_tier")
    store.replace("files_with_bad_headers", ledger.move_files(landing, files, only=True))
    return checked


def file_revisions(spark, base_dir):
    from nomina.sources.arrivals import file_revisions as revisions

    return revisions(_model(spark, base_dir).tables.table("landing_arrivals"))


def route_landing_files(spark, base_dir):
    """Move landed files to the tiers that their checks earn.

    Writes the moved files, the rejections with time and reason, and the ledger with files that failed
    the gate marked as rejected; returns where each file went.
    """
    from nomina.operators import ledger

    m, store = _model(spark, base_dir), TableStore.of(spark, base_dir)
    landing, log = m.tables.landing_files, m.tables.file_log
    gate = pipeline.record_gate(store, log, quality.gate_source_files(log, m.rejected))
    routes = store.replace("file_routes", ledger.route_files(landing, gate))
    store.replace("rejected_files", routes.filter("cause IS NOT NULL").withColumn("rejected_at", F.current_timestamp()))
    store.replace("landing_files", ledger.move_files(landing, routes.select("file_id", "to_tier")), ("tier",))
    return routes.drop("reason")


def validate_files(spark, base_dir):
    from nomina.operators import ledger

    return ledger.validate_files(_landing(spark, base_dir))


def read_mapped_csv(spark, base_dir, source_id: str = "nrs"):
    from nomina.sources import landing as L

    return L.read_mapped_csv(_landing(spark, base_dir), source_id)


def read_headerless_year_files(spark, base_dir):
    from nomina.sources import landing as L

    return L.read_headerless_year_files(_landing(spark, base_dir))


def read_pxstat(spark, base_dir):
    from nomina.sources import landing as L

    return L.read_pxstat(_landing(spark, base_dir)).select("path", "line_no", "statistic_label", "year", "name", "value")


def explode_archives(spark, base_dir, pattern: str = "*"):
    from nomina.sources import landing as L

    return L.explode_archives(_landing(spark, base_dir), pattern)


def explode_workbooks(spark, base_dir, sheet: str | None = None):
    from nomina.sources import workbooks as W

    return W.explode_workbooks(_sheets(spark, base_dir), sheet)


def filename_attributes(spark, base_dir):
    from nomina.sources import workbooks as W

    paths = _sheets(spark, base_dir).select("path").unionByName(_landing(spark, base_dir).select("path")).distinct()
    return W.filename_attributes(paths)


def resolve_schema_version(spark, base_dir):
    from nomina.sources import workbooks as W

    paths = _sheets(spark, base_dir).filter(F.col("path").startswith(W.RANKED_FOLDER)).select("path").distinct()
    return W.resolve_schema_version(paths).select("path", "source_id", "year", "version", "sheet", "skip_rows",
                                                  "notes_before_header")


def locate_header(spark, base_dir):
    from nomina.sources import workbooks as W

    sheets = _sheets(spark, base_dir)
    paths = sheets.filter(F.col("path").startswith(W.RANKED_FOLDER)).select("path").distinct()
    return W.locate_header_report(sheets, W.resolve_schema_version(paths))


def convert_ranked_sheets(spark, base_dir):
    from nomina.sources import converters as C

    return C.convert_ranked_sheets(_sheets(spark, base_dir))


def convert_nrs_surnames(spark, base_dir):
    from nomina.sources import converters as C

    return C.convert_nrs_surnames(_sheets(spark, base_dir))


def unpivot_year_blocks(spark, base_dir):
    from nomina.sources import converters as C

    return C.unpivot_year_blocks(_sheets(spark, base_dir))


def convert_england_surnames(spark, base_dir):
    from nomina.sources import converters as C

    return C.convert_england_surnames(_landing(spark, base_dir))


def convert_nrs_forenames(spark, base_dir):
    from nomina.sources import converters as C

    return C.convert_nrs_forenames(_landing(spark, base_dir))


def convert_census_surnames(spark, base_dir):
    from nomina.sources import converters as C

    return C.convert_census_surnames(_landing(spark, base_dir))


def convert_pxstat_forenames(spark, base_dir):
    from nomina.sources import converters as C

    return C.convert_pxstat_forenames(_landing(spark, base_dir))


def convert_pxstat_surnames(spark, base_dir, value_meaning: str = "rank"):
    from nomina.sources import converters as C

    return C.convert_pxstat_surnames(_landing(spark, base_dir), value_meaning)


def convert_landing_files(spark, base_dir, write: bool = True):
    """Convert every landed file; with `write`, also store one conformed CSV set per input file."""
    from nomina.sources import converters as C

    out = C.convert_landing_files(_landing(spark, base_dir), _sheets(spark, base_dir))
    if write:  # converted once, then written in both forms
        store = TableStore.of(spark, base_dir)
        out = store.replace("converted_rows", out)
        store.write_csv("converted_files", out.repartition("source_id", "path"), "source_id", "path")
    return out


# ---------------------------------------------------------------- list pages


def _pages(spark, base_dir):
    return _model(spark, base_dir).tables.list_pages


def extract_category_links(spark, base_dir):
    from nomina.sources import pages as P

    return P.extract_category_links(_pages(spark, base_dir))


def extract_ranked_entries(spark, base_dir):
    from nomina.sources import pages as P

    return P.extract_ranked_entries(_pages(spark, base_dir)).select("page_id", "rank", "name", "count", "origin")


def category_page_order(spark, base_dir):
    from nomina.sources import pages as P

    return P.category_page_order(spark, _pages(spark, base_dir))


def merge_tagged_lists(spark, base_dir):
    from nomina.sources import pages as P

    return P.merge_tagged_lists(spark, _pages(spark, base_dir))


def merge_prefer_ranked(spark, base_dir):
    from nomina.sources import pages as P

    return P.merge_prefer_ranked(spark, _pages(spark, base_dir))


def harvest_surname_lists(spark, base_dir, write: bool = True):
    """Both merged surname lists; with `write`, each list is also stored as CSV with a header."""
    from nomina.sources import pages as P

    out = P.harvest_surname_lists(spark, _pages(spark, base_dir))
    if write:
        store = TableStore.of(spark, base_dir)
        out = store.replace("surname_lists", out)
        store.write_csv("surname_list_files", out, "list")
    return out


# ---------------------------------------------------------------- user entries


def validate_user_entries(spark, base_dir):
    from nomina.operators import entries

    return entries.validate_user_entries(_model(spark, base_dir).tables.entry_changes)


def apply_entry_changes(spark, base_dir, write: bool = True):
    """The snapshot after the change set; with `write`, the snapshot and the problem report are stored."""
    from nomina.operators import entries

    t = _model(spark, base_dir).tables
    snapshot, report = entries.apply_entry_changes(t.user_entries, t.entry_changes)
    if write:
        store = TableStore.of(spark, base_dir)
        store.replace("entry_change_report", report)
        return store.replace("user_entries", snapshot)
    return snapshot


# ---------------------------------------------------------------- pipeline


def run_all_sources(spark, base_dir, write: bool = True):
    """Stage, quarantine, gate and publish every source; one report row per source."""

    return pipeline.run_all_sources(_model(spark, base_dir), TableStore.of(spark, base_dir, "published") if write else None)


def stage_with_repeated_loads(spark, base_dir):
    """Staged forenames from each file's current load only."""
    from nomina.operators import staging

    t = _model(spark, base_dir).tables
    return staging.stage_forenames(pipeline.current_load_rows(t.raw_forenames, t.file_log))


def publish_excluding_failed_files(spark, base_dir, write: bool = True):
    """Forename rankings built without the rows of files that failed the gate."""
    from nomina.operators import marts, staging

    m = _model(spark, base_dir)
    gate = quality.gate_source_files(m.tables.file_log, m.rejected)
    raw = pipeline.without_failed_files(m.tables.raw_forenames, gate)
    fact = marts.forename_fact(staging.stage_forenames(raw), m.countries, m.genders, m.min_year)
    rankings = marts.forename_rankings(fact)
    if write:
        return TableStore.of(spark, base_dir).replace("forename_rankings_gated", rankings, ("country_id",))
    return rankings


def ingest_landing_files(spark, base_dir, force: bool = False, write: bool = True):
    """Load changed sources' validated CSVs with lineage and ledger rows; unchanged sources are skipped."""

    t = _model(spark, base_dir).tables
    return pipeline.ingest_landing_files(t.landing_files, t.file_log, TableStore.of(spark, base_dir, "loads") if write else None, force)


def list_dimensions(spark, base_dir):
    """Countries and genders as one list (seeded when a table is missing or empty)."""
    m = _model(spark, base_dir)
    c = m.countries.select(F.lit("country").alias("kind"), F.col("country_id").alias("id"),
                           F.coalesce("subdivision_code", "iso_alpha2").alias("code"), F.col("name").alias("label"), "population")
    g = m.genders.select(F.lit("gender").alias("kind"), F.col("gender_id").alias("id"), "code", "label",
                         F.lit(None).cast("bigint").alias("population"))
    return c.unionByName(g)


def custom_converter(spark, base_dir, source_id: str = "england"):
    """Convert a source's files by a table function in place of the built-in conversion; here, one that reads surname lists."""
    from nomina.sources import converters as C
    from nomina.sources.readers import surname_list

    converters = {source_id: C.table_function_converter(surname_list()), **C.REGISTERED}
    return C.convert_landing_files(_landing(spark, base_dir), _sheets(spark, base_dir), converters=converters).filter(F.col("source_id") == source_id)


def refresh_on_arrival(spark, base_dir):
    """Load, gate and publish landed files as they arrive, to the end of the input; returns the files now loaded."""
    from nomina.streaming import arrivals

    t, store = _model(spark, base_dir).tables, TableStore.of(spark, base_dir, "arrivals")
    arrivals.refresh_on_arrival(spark, t.base_dir, store, t.path("landing_files")).awaitTermination()
    return arrivals.current_files(t.landing_files, t.file_log, store)


def stream_entry_changes(spark, base_dir):
    """Run the entry-change stream over the change table to the end of its input; returns the snapshot."""
    from nomina.streaming.entries import current_entries, maintain_entries

    t, store = _model(spark, base_dir).tables, TableStore.of(spark, base_dir, "entries")
    maintain_entries(spark, t.path("entry_changes"), store).awaitTermination()
    return current_entries(t.user_entries, store)


# ---------------------------------------------------------------- studies


def totals_by_level(spark, base_dir):
    """Births, distinct names and the leading forename at every level of place, gender and year."""
    m = _model(spark, base_dir)
    return studies.totals_by_level(m.forenames, m.countries)


def trend_leaders(spark, base_dir):
    """Which countries take up popular forenames first, and how far the others follow behind."""
    return studies.trend_leaders(_model(spark, base_dir).forename_rankings)


def forecast_counts(spark, base_dir, as_of: str = config.DEFAULT_AS_OF):
    """Births expected for each forename in the coming year, with a backtest on the latest one."""
    return studies.forecast_counts(_model(spark, base_dir).forenames, as_of)


def trace_published_counts(spark, base_dir):
    """The source files whose rows set each published forename count."""
    m = _model(spark, base_dir)
    return studies.trace_published_counts(m.tables.raw_forenames, m.forenames, m.tables.file_log, m.countries, m.genders, m.min_year)


def reconcile_user_entries(spark, base_dir):
    """Whether the published counts confirm each user entry."""
    m = _model(spark, base_dir)
    return studies.reconcile_entries(m.tables.user_entries, m.forenames, m.surnames, m.countries, m.genders)
