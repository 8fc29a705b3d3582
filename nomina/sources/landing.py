"""The landing store: files as rows of (source_id, path, tier, modified_at, size_bytes, content).

File contents are parsed by Spark expressions: a file is decoded, split into
lines and exploded into one row per record, and CSV fields are split with a
quote-aware pattern, so parsing stays in the JVM and runs one task per file
split across the cluster. Only ZIP expansion calls Python (`zipfile`), inside
Arrow batches.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nomina import config
from nomina.sources.archives import MEMBER_SCHEMA, expand_zip_batches

# A CSV field: quoted text, which may hold commas, line breaks and doubled quotes, or anything up to a comma.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
_CSV_RECORD = f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def file_name(path: Column) -> Column:
    """The last path segment."""
    return F.element_at(F.split(path, "/"), -1)


def glob_to_regex(pattern: str) -> str:
    """A case-sensitive anchored regex for a glob with * and ? wildcards."""
    return r"\A" + fnmatch.translate(pattern.replace("[", "[[]")).removeprefix("(?s:").removesuffix(r")\Z") + r"\z"


def file_table(landing: DataFrame) -> DataFrame:
    """Landing rows with filename and the lower-case hex SHA-256 of the content."""
    return landing.withColumn("filename", file_name(F.col("path"))).withColumn("sha256", F.sha2(F.col("content"), 256))


def discover_files(landing: DataFrame, source_id: str, pattern: str = "*") -> DataFrame:
    """A source's landed files whose name matches a glob, with size, time and content hash."""
    files = landing.filter(F.col("source_id") == source_id).withColumn("filename", file_name(F.col("path")))
    matched = files.filter(F.col("filename").rlike(glob_to_regex(pattern)))
    return matched.select(
        "source_id", "path", "filename", "size_bytes", F.sha2(F.col("content"), 256).alias("sha256"),
        F.col("modified_at").alias("retrieved_at"),
    )


def file_manifest(landing: DataFrame) -> DataFrame:
    """CSV files per (source_id, tier): name, hash, size and 1-based position in name order."""
    from pyspark.sql import Window

    csv = landing.filter(F.col("path").endswith(".csv")).select(
        "source_id", "tier", file_name(F.col("path")).alias("filename"), "path",
        F.sha2(F.col("content"), 256).alias("sha256"), "size_bytes",
    )
    w = Window.partitionBy("source_id", "tier").orderBy("filename", "path")
    return csv.withColumn("position", F.row_number().over(w).cast("int"))


def composite_of(hashes: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """SHA-256 of the concatenated `value` column in `order`, per group; '' for a group with no rows.

    The per-group list holds one 64-character digest per file of a source, not
    data rows.
    """
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.coalesce(F.col(value), F.lit("")).alias("_v"))))
    joined = F.array_join(F.transform(ordered, lambda s: s["_v"]), "")
    return hashes.groupBy(*keys).agg(F.count(value).alias("n_files"), joined.alias("_joined")).select(
        *keys, "n_files", F.sha2(F.col("_joined"), 256).alias("composite")
    )


def composite_hash(landing: DataFrame) -> DataFrame:
    """One content fingerprint per (source_id, tier): SHA-256 over the CSV digests in name order."""
    pairs = landing.select("source_id", "tier").distinct()
    manifest = file_manifest(landing)
    comp = composite_of(manifest, ["source_id", "tier"], ["position"], "sha256")
    return pairs.join(comp, ["source_id", "tier"], "left").select(
        "source_id", "tier", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("composite", F.lit("")).alias("composite"),
    )


def tier_status(landing: DataFrame, tiers: Sequence[str] = config.STATUS_TIERS) -> DataFrame:
    """Files and bytes of every source in every tier (JSON sidecars excluded), zero-filled."""
    counted = landing.filter(~F.col("path").endswith(".json")).groupBy("source_id", "tier").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    grid = landing.select("source_id").distinct().select(
        "source_id", F.explode(F.array(*[F.lit(t) for t in tiers])).alias("tier")
    )
    return grid.join(counted, ["source_id", "tier"], "left").select(
        "source_id", "tier", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


# ---------------------------------------------------------------- text and CSV parsing


def text_of(content: Column) -> Column:
    """UTF-8 text of a file without a leading byte-order mark."""
    return F.regexp_replace(F.make_valid_utf8(content.cast("string")), r"^\uFEFF", "")


def lines_of(content: Column) -> Column:
    """Lines split at LF, each without a trailing CR."""
    return F.transform(F.split(text_of(content), "\n"), lambda line: F.regexp_replace(line, "\r$", ""))


def csv_lines(content: Column) -> Column:
    """Records of a CSV file as text, header included and blank lines left out; quoted line breaks don't end a record."""
    found = F.regexp_extract_all(text_of(content), F.lit(_CSV_RECORD), 0)
    return F.filter(F.transform(found, lambda line: F.regexp_replace(line, "\r$", "")), lambda line: line != "")


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: commas inside double quotes do not split, and quoted fields are unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1)
    return F.transform(
        raw,
        lambda f: F.when(f.rlike(r'(?s)\A".*"\z'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def csv_records(files: DataFrame, keep: Sequence[str] = ("source_id", "path", "tier")) -> DataFrame:
    """One row per data record of each CSV file: `header` (trimmed names), `fields`, `line_no`.

    Blank lines are not records; `line_no` counts records after the header from 1.
    """
    staged = files.select(*keep, csv_lines(F.col("content")).alias("_lines"))
    header = F.transform(csv_fields(F.try_element_at(F.col("_lines"), F.lit(1))), lambda h: F.trim(h))
    exploded = staged.select(*keep, header.alias("header"), F.posexplode("_lines").alias("line_no", "_line"))
    return exploded.filter(F.col("line_no") >= 1).select(
        *keep, "header", F.col("line_no").cast("int").alias("line_no"), csv_fields(F.col("_line")).alias("fields")
    )


def field(header_name: str, header: Column | None = None, fields: Column | None = None) -> Column:
    """The field under a header name (first occurrence); NULL when the header or the field is missing."""
    header = F.col("header") if header is None else header
    fields = F.col("fields") if fields is None else fields
    pos = F.array_position(header, header_name)
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def csv_data_record_count(content: Column) -> Column:
    """Records after the header of a CSV file, blank lines not counted."""
    return F.greatest(F.size(csv_lines(content)) - 1, F.lit(0)).cast("bigint")


def csv_header(content: Column) -> Column:
    """The header line split on commas, each cell without surrounding white space and double quotes."""
    first = F.try_element_at(lines_of(content), F.lit(1))
    return F.transform(F.split(first, ","), lambda h: F.regexp_replace(h, r'^[\s"]+|[\s"]+$', ""))


FORENAME_COLUMNS = ("name", "sex", "count", "rank", "year")
NRS_FORENAME_MAP = {"Year": "year", "Sex": "sex", "Name": "name", "Number": "count", "Rank": "rank"}


def is_csv(files: DataFrame) -> Column:
    """Whether a file is a CSV, by the name of the archive member where it is one."""
    name = F.coalesce("member", "path") if "member" in files.columns else F.col("path")
    return name.endswith(".csv")


def read_mapped_csv(landing: DataFrame, source_id: str, mapping: Mapping[str, str] | None = None,
                    tiers: Sequence[str] = ("raw", "archived"), columns: Sequence[str] = FORENAME_COLUMNS) -> DataFrame:
    """CSV files of one source with columns bound by each file's own header names."""
    mapping = dict(NRS_FORENAME_MAP if mapping is None else mapping)
    files = landing.filter((F.col("source_id") == source_id) & F.col("tier").isin(*tiers) & is_csv(landing))
    records = csv_records(files)
    by_column = {out: header for header, out in mapping.items()}
    cols = [field(by_column[c]).alias(c) if c in by_column else F.lit(None).cast("string").alias(c) for c in columns]
    return records.select("path", "line_no", *cols)


YEAR_FILE = r"\Ayob([0-9]{4})\.txt\z"


def read_headerless_year_files(landing: DataFrame, source_id: str = "ssa") -> DataFrame:
    """Headerless `yobYYYY.txt` files: name, sex, count per line, year from the file name."""
    files = landing.filter(F.col("source_id") == source_id).withColumn("_fn", file_name(F.col("path")))
    files = files.filter(F.col("_fn").rlike(YEAR_FILE))
    lines = files.select(
        "path", F.regexp_extract("_fn", YEAR_FILE, 1).alias("year"),
        F.posexplode(F.split(F.make_valid_utf8(F.col("content").cast("string")), "\n")).alias("_pos", "_line"),
    )
    stripped = F.regexp_replace(F.regexp_replace(F.col("_line"), "\r$", ""), r"(?U)^\s+|\s+$", "")
    parts = lines.select("path", "year", (F.col("_pos") + 1).cast("int").alias("line_no"), F.split(stripped, ",", -1).alias("_f"), stripped.alias("_s"))
    kept = parts.filter((F.col("_s") != "") & (F.size("_f") >= 3))
    return kept.select("path", "line_no", F.col("_f")[0].alias("name"), F.col("_f")[1].alias("sex"),
                       F.col("_f")[2].alias("count"), "year")


PXSTAT_SOURCES = ("cso_boys", "cso_girls", "cso_surnames")


def read_pxstat(landing: DataFrame, sources: Sequence[str] = PXSTAT_SOURCES) -> DataFrame:
    """Statistical-office CSVs: statistic label, year, name and value found by trimmed header name."""
    files = landing.filter(F.col("source_id").isin(*sources) & is_csv(landing))
    recs = csv_records(files)
    h = F.col("header")
    name_pos = F.array_position(
        F.transform(h, lambda x: F.when(x.endswith("Names") | x.endswith("Surnames"), F.lit(1)).otherwise(F.lit(0))), 1
    )
    year_pos, value_pos, label_pos = F.array_position(h, "Year"), F.array_position(h, "VALUE"), F.array_position(h, "Statistic Label")
    needed = F.greatest(year_pos, value_pos, name_pos)
    usable = recs.filter((year_pos > 0) & (value_pos > 0) & (name_pos > 0) & (F.size("fields") >= needed))

    def trimmed(pos: Column) -> Column:
        return F.regexp_replace(F.try_element_at(F.col("fields"), pos.cast("int")), r"(?U)^\s+|\s+$", "")

    return usable.select(
        "source_id", "path", "line_no",
        F.when(label_pos > 0, trimmed(label_pos)).alias("statistic_label"),
        trimmed(year_pos).alias("year"), trimmed(name_pos).alias("name"), trimmed(value_pos).alias("value"),
    )


# ---------------------------------------------------------------- archives

def archive_members(landing: DataFrame) -> DataFrame:
    """Members of landed ZIP archives as flat files (directories skipped); unreadable archives give none."""
    archives = landing.filter(F.col("path").endswith(".zip")).select("source_id", "path", "tier", "content")
    return archives.mapInArrow(expand_zip_batches, MEMBER_SCHEMA)


def explode_archives(landing: DataFrame, pattern: str = "*") -> DataFrame:
    """ZIP members whose base name matches a glob, with uncompressed size and SHA-256."""
    members = archive_members(landing).filter(F.col("member").rlike(glob_to_regex(pattern)))
    return members.select("archive_path", "member", "size_bytes", "sha256")
