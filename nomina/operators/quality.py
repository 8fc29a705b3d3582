"""Data quality: source counts, lineage checks, freshness, assertions and the file gate.

Assertions return the violating rows; an empty result is a pass. Counts per
source are partial aggregates over the raw tables, left-joined to the fixed
source registry so that empty sources show up as zeros.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nomina import config
from nomina.session import dealt_by


def source_registry(spark: SparkSession, sources: Sequence[str] = config.ALL_SOURCES) -> DataFrame:
    """The registered sources as a one-column table (`source_id`), in registry order."""
    return spark.createDataFrame([(s, i) for i, s in enumerate(sources)], "source_id string, _order int")


def raw_rows(raw_forenames: DataFrame, raw_surnames: DataFrame, columns: Sequence[str] = ("source_id",)) -> DataFrame:
    return raw_forenames.select(*columns).unionByName(raw_surnames.select(*columns))


def raw_counts(raw_forenames: DataFrame, raw_surnames: DataFrame) -> DataFrame:
    """Rows per source_id of both raw tables, repeats included."""
    return raw_rows(raw_forenames, raw_surnames).groupBy("source_id").agg(F.count("*").alias("row_count"))


def raw_source_counts(spark: SparkSession, raw_forenames: DataFrame, raw_surnames: DataFrame) -> DataFrame:
    """One row per registered source with its raw row count, zero when it has none."""
    counts = raw_counts(raw_forenames, raw_surnames)
    reg = source_registry(spark)
    return reg.join(counts, "source_id", "left").select(
        F.col("source_id").alias("source"), F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "_order"
    )


def empty_sources(spark: SparkSession, raw_forenames: DataFrame, raw_surnames: DataFrame) -> DataFrame:
    return raw_source_counts(spark, raw_forenames, raw_surnames).select("source", "row_count").orderBy("source")


def check_raw_tables_not_empty(spark: SparkSession, raw_forenames: DataFrame, raw_surnames: DataFrame) -> DataFrame:
    """Registered sources with no raw rows."""
    return raw_source_counts(spark, raw_forenames, raw_surnames).filter(F.col("row_count") == 0).select("source", "row_count")


def check_not_empty(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Count names that are empty or hold only spaces, by table and place; no row means that the check passes."""
    parts = [df.filter(F.trim("name") == "").groupBy("iso_alpha2", "country_subdivision").agg(F.count("*").alias("blank_count")).select(
        F.lit(table).alias("table_name"), "iso_alpha2", "country_subdivision", "blank_count") for table, df in tables]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, raw_forenames: DataFrame, raw_surnames: DataFrame,
                     forenames: DataFrame | None, surnames: DataFrame | None) -> DataFrame:
    """Row counts of the 13 raw source tables and the two facts; an unreadable fact counts 0."""
    raw = raw_source_counts(spark, raw_forenames, raw_surnames).select(
        F.col("source").alias("table_name"), "row_count", "_order"
    )
    facts = []
    for i, (name, df) in enumerate((("forenames", forenames), ("surnames", surnames))):
        order = len(config.ALL_SOURCES) + i
        if df is None:
            facts.append(spark.createDataFrame([(name, 0, order)], "table_name string, row_count bigint, _order int"))
        else:
            facts.append(df.agg(F.count("*").cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(order).alias("_order")))
    out = raw
    for f in facts:
        out = out.unionByName(f)
    return out.orderBy("_order").select("table_name", "row_count")


def source_scorecard(spark: SparkSession, raw_forenames: DataFrame, raw_surnames: DataFrame,
                     file_log: DataFrame) -> DataFrame:
    """Rows held, successful and failed file loads, last run and rows of the last successful batch."""
    counts = raw_source_counts(spark, raw_forenames, raw_surnames)
    success = F.col("status") == "success"
    last_success = F.max(F.when(success, F.col("started_at"))).over(Window.partitionBy("source_id"))
    ledger = file_log.select("source_id", "status", "started_at", "row_count").withColumn("_last_success", last_success)
    stats = ledger.groupBy("source_id").agg(
        F.count_if(success).alias("ingest_success_count"),
        F.count_if(F.col("status") == "failed").alias("ingest_fail_count"),
        F.max("started_at").alias("last_run_at"),
        F.sum(F.when(success & (F.col("started_at") == F.col("_last_success")), F.col("row_count"))).alias("last_success_rows"),
    )
    joined = counts.join(stats, counts.source == stats.source_id, "left")
    return joined.orderBy("_order").select(
        F.col("source").alias("source_id"),
        F.col("row_count").cast("int").alias("row_count"),
        F.coalesce("ingest_success_count", F.lit(0)).cast("int").alias("ingest_success_count"),
        F.coalesce("ingest_fail_count", F.lit(0)).cast("int").alias("ingest_fail_count"),
        "last_run_at",
        F.coalesce("last_success_rows", F.lit(0)).cast("int").alias("last_success_rows"),
    )


def rejected_summary(rejected: DataFrame, file_log: DataFrame) -> DataFrame:
    """Rejected rows per source table, file and reason; unmatched lineage reads `unknown`."""
    files = file_log.select(F.col("id").alias("file_log_id"), "filename")
    counts = rejected.groupBy("source_table", "file_log_id", "rejection_reason").agg(F.count("*").alias("rows"))
    joined = counts.join(files, "file_log_id", "left").withColumn("filename", F.coalesce("filename", F.lit("unknown")))
    return joined.groupBy("source_table", "filename", "rejection_reason").agg(
        F.sum("rows").alias("rejected_count")
    ).orderBy(F.col("source_table"), F.col("rejected_count").desc(), "filename", "rejection_reason")


def orphan_raw_rows(raw_forenames: DataFrame, raw_surnames: DataFrame, file_log: DataFrame) -> DataFrame:
    """Per source: rows with no lineage, with lineage to no ledger row, and with lineage to a non-success row."""
    rows = raw_rows(raw_forenames, raw_surnames, ("source_id", "file_log_id")).groupBy("source_id", "file_log_id").agg(F.count("*").alias("rows"))
    ledger = file_log.select(F.col("id").alias("file_log_id"), F.col("status").alias("_status"), F.lit(True).alias("_known"))
    joined = rows.join(ledger, "file_log_id", "left")
    rows_if = lambda condition: F.sum(F.when(condition, F.col("rows")).otherwise(0))
    return joined.groupBy("source_id").agg(
        F.sum("rows").alias("total_rows"),
        rows_if(F.col("file_log_id").isNull()).alias("null_lineage"),
        rows_if(F.col("file_log_id").isNotNull() & F.col("_known").isNull()).alias("unknown_lineage"),
        rows_if(F.col("_known") & (F.col("_status") != "success")).alias("failed_lineage"),
    )


def duplicate_raw_rows(raw_forenames: DataFrame, raw_surnames: DataFrame) -> DataFrame:
    """Per source: distinct raw rows seen more than once and the extra copies.

    Rows are compared on all their columns with NULL equal to NULL (grouping
    semantics), byte for byte.
    """
    parts = []
    for df in (raw_forenames, raw_surnames):
        groups = dealt_by(df, *df.columns).groupBy(*df.columns).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
        parts.append(groups.select("source_id", "_n"))
    dup = parts[0].unionByName(parts[1])
    return dup.groupBy("source_id").agg(
        F.count("*").alias("duplicate_groups"), F.sum(F.col("_n") - 1).cast("bigint").alias("extra_rows")
    )


def source_freshness(raw_forenames: DataFrame, raw_surnames: DataFrame, as_of: str = "2027-01-01 00:00:00",
                     warn_hours: float = config.FRESHNESS_WARN_HOURS,
                     error_hours: float = config.FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Age of the newest load per source and pass / warn / error against the limits."""
    newest = raw_rows(raw_forenames, raw_surnames, ("source_id", "_loaded_at")).groupBy("source_id").agg(
        F.max("_loaded_at").alias("newest_loaded_at")
    )
    as_of_ts = F.to_timestamp(F.lit(as_of))
    age = (F.unix_micros(as_of_ts) - F.unix_micros(F.col("newest_loaded_at"))) / F.lit(3_600_000_000.0)
    status = (
        F.when(F.col("newest_loaded_at").isNull(), "error")
        .when(F.col("age_hours") <= warn_hours, "pass")
        .when(F.col("age_hours") <= error_hours, "warn")
        .otherwise("error")
    )
    return newest.withColumn("age_hours", age).withColumn("status", status)


# ---------------------------------------------------------------- assertions


def check_not_null(checks: Sequence[tuple[str, DataFrame, Sequence[str], str]]) -> DataFrame:
    """For each (table_name, df, columns, severity): one row per column holding NULLs, in one pass per table."""
    parts = []
    for table_name, df, columns, severity in checks:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])).alias("_c")
        ).select(F.lit(table_name).alias("table_name"), "_c.column_name", F.lit(severity).alias("severity"), "_c.null_count")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("null_count") > 0)


def key_text(columns: Sequence[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def check_unique_keys(checks: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """For each (table_name, df, key columns): key values occurring more than once."""
    parts = []
    for table_name, df, keys in checks:
        dup = df.groupBy(*keys).agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)
        parts.append(dup.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_text"), "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(checks: Sequence[tuple[str, DataFrame, str, object, Sequence[str]]]) -> DataFrame:
    """For each (table_name, df, column, normalised Column or None, accepted): failing values and counts."""
    parts = []
    for table_name, df, column, normalised, accepted in checks:
        value = F.col(column)
        test = value if normalised is None else normalised
        bad = df.filter(value.isNotNull() & ~test.isin(*accepted))
        parts.append(bad.groupBy(value.alias("value")).agg(F.count("*").alias("occurrences")).select(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_positive_counts(staged_forenames: DataFrame, staged_surnames: DataFrame) -> DataFrame:
    """Staged rows with impossible counts, and rows of the US register outside its years."""
    year = F.year("year").cast("int")
    failing = lambda rows, rule, table_name, value: rows.select(
        F.lit(rule).alias("rule"), F.lit(table_name).alias("table_name"), "name", year.alias("year"), value.cast("bigint").alias("value"))
    return (
        failing(staged_forenames.filter("birth_count < 1"), "positive_count", "staged_forenames", F.col("birth_count"))
        .unionByName(failing(staged_surnames.filter("count < 0"), "non_negative_count", "staged_surnames", F.col("count")))
        .unionByName(failing(staged_forenames.filter((F.col("source") == "ssa") & ~year.between(1880, 2030)), "ssa_year_range", "staged_forenames", year))
    )


def check_year_bounds(staged_forenames: DataFrame, staged_surnames: DataFrame, forenames: DataFrame, as_of: str, min_year: int) -> DataFrame:
    """Staged rows of future or implausible years, and published forenames from before `min_year`."""
    year, latest = F.year("year").cast("int"), F.year(F.lit(as_of).cast("date"))
    failing = lambda rows, rule, table_name: rows.select(F.lit(rule).alias("rule"), F.lit(table_name).alias("table_name"), "name", year.alias("year"))
    out = failing(forenames.filter(year < min_year), "below_min_year", "forenames")
    for table_name, rows in (("staged_forenames", staged_forenames), ("staged_surnames", staged_surnames)):
        out = out.unionByName(failing(rows.filter(year > latest), "future_year", table_name))
        out = out.unionByName(failing(rows.filter((year < 1800) | (year > latest + 1)), "year_out_of_range", table_name))
    return out


def check_member_present(spark: SparkSession, fact: DataFrame, countries: DataFrame,
                         codes: Sequence[str] = ("GB-NIR",)) -> DataFrame:
    """Required subdivision codes with no fact rows (a code naming no country also fails)."""
    required = spark.createDataFrame([(c,) for c in codes], "subdivision_code string")
    present = fact.select("country_id").distinct().join(
        countries.select("country_id", "subdivision_code"), "country_id"
    ).select("subdivision_code")
    return required.join(present, "subdivision_code", "left_anti")


# ---------------------------------------------------------------- file gate


def latest_batch(file_log: DataFrame) -> DataFrame:
    """Ledger rows of each source's latest batch (greatest started_at), any status."""
    latest = file_log.groupBy("source_id").agg(F.max("started_at").alias("started_at"))
    return file_log.join(latest, ["source_id", "started_at"], "left_semi")


def gate_source_files(file_log: DataFrame, rejected: DataFrame, thresholds: dict | None = None,
                      default_threshold: int = config.DEFAULT_GATE_THRESHOLD) -> DataFrame:
    """Judge each named file of each source's latest batch by its share of rejected rows.

    A file passes when rejected / rows * 100 (100 for a file without rows) is
    at most its source's threshold. The source verdict is 0 when all files
    pass, 2 when some do and 1 when none do.
    """
    thresholds = dict(config.GATE_THRESHOLDS if thresholds is None else thresholds)
    batch = latest_batch(file_log).filter(F.col("filename").isNotNull() & (F.col("filename") != ""))
    reject_counts = rejected.filter(F.col("file_log_id").isNotNull()).groupBy("file_log_id").agg(
        F.count("*").alias("rejected_rows")
    )
    threshold = F.lit(default_threshold)
    for src, t in thresholds.items():
        threshold = F.when(F.col("source_id") == src, F.lit(t)).otherwise(threshold)
    files = batch.select(
        "source_id", F.col("id").alias("file_log_id"), "filename",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("total_rows"),
    ).join(reject_counts, "file_log_id", "left").withColumn(
        "rejected_rows", F.coalesce("rejected_rows", F.lit(0)).cast("bigint")
    )
    pct = F.when(F.col("total_rows") == 0, F.lit(100.0)).otherwise(
        F.col("rejected_rows").cast("double") / F.col("total_rows").cast("double") * 100.0
    )
    judged = files.withColumn("pct", pct).withColumn("threshold", threshold.cast("int")).withColumn(
        "passed", F.col("pct") <= F.col("threshold")
    )
    w = Window.partitionBy("source_id")
    n_pass = F.sum(F.col("passed").cast("int")).over(w)
    n_all = F.count("*").over(w)
    verdict = F.when(n_pass == n_all, 0).when(n_pass == 0, 1).otherwise(2)
    reason = F.when(~F.col("passed"), F.format_string(
        "%d/%d rows rejected (%.1f%% > %d%%)", F.col("rejected_rows"), F.col("total_rows"), F.col("pct"), F.col("threshold")
    ))
    return judged.select(
        "source_id", "file_log_id", "filename", "rejected_rows", "total_rows", "pct", "threshold", "passed",
        F.when(F.col("passed"), "done").otherwise("rejected").alias("tier"),
        verdict.cast("int").alias("source_verdict"),
        reason.alias("reason"),
    )
