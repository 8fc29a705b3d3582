"""Change detection, file screening and the load ledger.

A source is reloaded only when the SHA-256 over its validated CSV digests
differs from the digest of its last successful batch in the ledger. Loads
write a new raw batch first and append ledger rows last, so a failed load
leaves the previous batch current.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.session import broadcast_if_small
from nomina.sources import landing as L

# Header a converted file must carry, per source.
EXPECTED_HEADERS: dict[str, tuple[str, ...]] = {
    "cso_surnames": ("STATISTIC", "Statistic Label", "TLIST(A1)", "Year", "C04258V05032", "Surnames", "UNIT", "VALUE"),
    "ons": ("name", "sex", "count", "rank", "year"),
    "nrs_surnames": ("name", "count", "year"),
}

_FORENAME_TARGETS = ("name", "sex", "count", "rank", "year")
# Target columns of each source's raw table.
TARGET_COLUMNS: dict[str, tuple[str, ...]] = {
    "ssa": ("name", "sex", "count", "year"),
    "ons": _FORENAME_TARGETS,
    "wales": _FORENAME_TARGETS,
    "nrs": _FORENAME_TARGETS,
    "nisra": _FORENAME_TARGETS,
    "cso_boys": _FORENAME_TARGETS,
    "cso_girls": _FORENAME_TARGETS,
    "census": ("name", "count", "year"),
    "england": ("name", "count", "year"),
    "nrs_surnames": ("name", "count", "rank", "year"),
    "cso_surnames": ("name", "count", "rank", "year"),
    "ni": ("name", "origin"),
    "wales_surnames": ("name", "rank", "count", "origin"),
}


def previous_batch_hash(file_log: DataFrame) -> DataFrame:
    """Per source: SHA-256 of the file_hash values (in filename order) of its latest successful batch."""
    success = file_log.filter(F.col("status") == "success")
    latest = success.groupBy("source_id").agg(F.max("started_at").alias("started_at"))
    batch = success.join(latest, ["source_id", "started_at"], "left_semi")
    return L.composite_of(batch, ["source_id"], ["filename"], "file_hash").select(
        "source_id", F.col("composite").alias("previous_hash"))


def detect_changes(landing: DataFrame, file_log: DataFrame, force: bool = False) -> DataFrame:
    """Per source: the current validated composite, the previous batch's, and load or skip."""
    current = L.composite_hash(landing).filter(F.col("tier") == "validated").select(
        "source_id", F.col("composite").alias("current_hash"))
    sources = landing.select("source_id").unionByName(file_log.select("source_id")).distinct()
    out = sources.join(current, "source_id", "left").join(previous_batch_hash(file_log), "source_id", "left")
    current_hash = F.coalesce("current_hash", F.lit(""))
    changed = F.col("previous_hash").isNull() | (F.col("previous_hash") != current_hash)
    action = F.when(F.lit(force) | changed, "load").otherwise("skip")
    return out.select("source_id", current_hash.alias("current_hash"), "previous_hash", action.alias("action"))


def header_contract(landing: DataFrame, expected: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Converted .csv/.txt files of configured sources whose header differs from the expected list."""
    expected = dict(EXPECTED_HEADERS if expected is None else expected)
    exp = F.lit(None).cast("array<string>")
    for src, cols in expected.items():
        exp = F.when(F.col("source_id") == src, F.array(*[F.lit(c) for c in cols])).otherwise(exp)
    files = landing.filter((F.col("tier") == "converted") & F.col("source_id").isin(*expected)
                           & (F.col("path").endswith(".csv") | F.col("path").endswith(".txt")))
    first = F.try_element_at(L.lines_of(F.col("content")), F.lit(1))
    blank = F.coalesce(F.trim(first), F.lit("")) == ""
    header = L.csv_header(F.col("content"))
    return files.select("source_id", "path", F.when(~blank, header).alias("header"),
                        (blank | (header == exp)).alias("passed"))


def rejected_by_header(checked: DataFrame, landing: DataFrame) -> DataFrame:
    """Converted files to move to the rejected tier: failing files and their twins (same path before the suffix)."""
    stem = F.regexp_replace(F.col("path"), r"\.[^./]*$", "")
    failing = checked.filter(~F.col("passed")).select(stem.alias("_stem"))
    converted = landing.filter(F.col("tier") == "converted").select("source_id", "path", stem.alias("_stem"))
    return converted.join(failing, "_stem", "left_semi").select("source_id", "path", F.lit("rejected").alias("tier"))


def route_files(landing: DataFrame, gate: DataFrame) -> DataFrame:
    """The tier that each landed file belongs in, with cause and reason where it is rejected.

    Converted files are rejected when empty or when their header breaks its contract, and validated
    otherwise. Archived files follow the quality gate, where one failure is enough. All other files,
    and JSON sidecars, stay.
    """
    by_header = rejected_by_header(header_contract(landing), landing).select("path", F.lit(True).alias("bad_header")).distinct()
    judged = gate.groupBy("source_id", "filename").agg(F.bool_and("passed").alias("passed"), F.max("reason").alias("gate_reason"))
    files = landing.select("file_id", "source_id", "path", F.col("tier").alias("from_tier"), "size_bytes", L.file_name(F.col("path")).alias("filename"))
    files = files.join(by_header, "path", "left").join(judged, ["source_id", "filename"], "left")
    moves = ~F.col("path").endswith(".json")
    converted, archived = moves & (F.col("from_tier") == "converted"), moves & (F.col("from_tier") == "archived")
    cause = (F.when(converted & (F.col("size_bytes") == 0), "empty").when(converted & F.col("bad_header"), "header")
             .when(archived & ~F.col("passed"), "gate"))
    tier = (F.when(F.col("cause").isNotNull(), "rejected").when(converted, "validated")
            .when(archived & F.col("passed"), "done").otherwise(F.col("from_tier")))
    reason = (F.when(F.col("cause") == "empty", "the file is empty").when(F.col("cause") == "header", "the header is not the expected one")
              .when(F.col("cause") == "gate", F.col("gate_reason")))
    return files.withColumn("cause", cause).select("file_id", "source_id", "path", "from_tier", tier.alias("to_tier"), "cause", reason.alias("reason"))


def move_files(landing: DataFrame, tiers: DataFrame, only: bool = False) -> DataFrame:
    """Landed files with the path and tier that `tiers` (file_id, to_tier) gives them; with `only`, just these files.

    Only ids and tiers move between tasks where they are few enough to broadcast; the contents stay.
    """
    files = landing.join(broadcast_if_small(tiers), "file_id", "inner" if only else "left")
    tier = F.coalesce("to_tier", "tier")
    path = F.replace("path", F.concat(F.lit("/"), "tier", F.lit("/")), F.concat(F.lit("/"), tier, F.lit("/")))
    return files.withColumns({"path": path, "tier": tier}).select(*landing.columns)


def validate_files(landing: DataFrame, targets: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Converted CSVs: zero-byte files are rejected; target columns missing from the header only warn."""
    targets = dict(TARGET_COLUMNS if targets is None else targets)
    expected = F.lit(None).cast("array<string>")
    for src, cols in targets.items():
        expected = F.when(F.col("source_id") == src, F.array(*[F.lit(c) for c in cols])).otherwise(expected)
    files = landing.filter((F.col("tier") == "converted") & F.col("path").endswith(".csv"))
    header = L.csv_header(F.col("content"))
    missing = F.when(F.col("size_bytes") == 0, F.array().cast("array<string>")).otherwise(
        F.filter(F.coalesce(expected, F.array().cast("array<string>")), lambda c: ~F.array_contains(F.coalesce(header, F.array().cast("array<string>")), c)))
    return files.select("source_id", "path", F.when(F.col("size_bytes") == 0, "rejected").otherwise("passed").alias("verdict"),
                        missing.alias("missing_columns"))


def plan_load(landing: DataFrame, file_log: DataFrame, force: bool = False) -> DataFrame:
    """Ledger rows for the next load: one per validated CSV of every source that must be loaded.

    A source whose files hold no data record at all fails as a whole.
    """
    decisions = detect_changes(landing, file_log, force).filter(F.col("action") == "load").select("source_id")
    files = landing.filter((F.col("tier") == "validated") & F.col("path").endswith(".csv")).join(decisions, "source_id", "left_semi")
    rows = files.select(
        "source_id", "path", L.file_name(F.col("path")).alias("filename"), F.sha2(F.col("content"), 256).alias("file_hash"),
        F.col("size_bytes").cast("bigint").alias("file_size_bytes"), L.csv_data_record_count(F.col("content")).alias("row_count"),
    )
    from pyspark.sql import Window

    source_rows = F.sum("row_count").over(Window.partitionBy("source_id"))
    failed = source_rows == 0
    return rows.select(
        "source_id", "filename", "file_hash", "file_size_bytes",
        F.when(failed, "failed").otherwise("success").alias("status"), "row_count", F.lit(force).alias("forced"),
        F.when(failed, F.lit("no data rows in any file of the source")).alias("error_message"), "path",
    )


def raw_batch_rows(landing: DataFrame, plan: DataFrame, targets: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The raw rows of a planned load: columns bound by header name, empty values as NULL, with the ledger id."""
    targets = dict(TARGET_COLUMNS if targets is None else targets)
    all_cols = ["name", "sex", "count", "rank", "year", "origin"]
    files = landing.filter((F.col("tier") == "validated")).join(
        plan.filter(F.col("status") == "success").select("path", "file_log_id"), "path")
    recs = L.csv_records(files, keep=("source_id", "path", "tier", "file_log_id"))
    cols = []
    for c in all_cols:
        wanted = F.lit(False)
        for src, tcols in targets.items():
            if c in tcols:
                wanted = wanted | (F.col("source_id") == src)
        cols.append(F.when(wanted, F.nullif(L.field(c), F.lit(""))).alias(c))
    return recs.select("source_id", *cols, "file_log_id")
