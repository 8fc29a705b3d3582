"""Converters: each source layout to conformed text rows of its source's target columns.

Every converter is a DataFrame -> DataFrame function over landed files or
worksheet rows; values stay text as the layout gives them, so bad values reach
the staging rules and are quarantined there with a reason.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nomina import config
from nomina.functions.names import title_case_words
from nomina.sources import landing as L
from nomina.sources import workbooks as W

CONVERTED_COLUMNS = ("source_id", "path", "name", "sex", "count", "rank", "year")
_WS = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove white space (any Unicode space) at both ends."""
    return F.regexp_replace(col, _WS, "")


def _cell(idx: Column | int) -> Column:
    pos = idx + 1 if isinstance(idx, Column) else F.lit(idx + 1)
    return F.coalesce(strip(F.try_element_at(F.col("cells"), pos.cast("int"))), F.lit(""))


def _tier_of_path(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), 3)


def convert_ranked_sheets(sheet_rows: DataFrame, folder: str = W.RANKED_FOLDER) -> DataFrame:
    """Rank, name and count rows of ranked forename workbooks, with sex and year from the file name."""
    rows = sheet_rows.filter(F.col("path").startswith(folder))
    paths = rows.select("path").distinct()
    attrs = W.filename_attributes(paths)
    versions = W.resolve_schema_version(paths.join(attrs.select("path"), "path", "left_semi"))
    headers = W.locate_header(rows, versions).filter(F.col("header_row_idx").isNotNull())
    data = rows.join(headers, ["path", "sheet"]).filter(F.col("row_idx") > F.col("header_row_idx"))
    conv = data.join(attrs, "path").select(
        "source_id", "path", "row_idx", _cell(0).alias("rank"), _cell(1).alias("name"), _cell(2).alias("count"),
        "sex", F.col("year").cast("string").alias("year"),
    )
    return conv.filter((F.col("name") != "") & (F.col("count") != ""))


def convert_nrs_surnames(sheet_rows: DataFrame, folder: str = "landing/nrs_surnames/", skip_rows: int = 3) -> DataFrame:
    """Scottish surname workbooks by position: year, name, count, rank after three notes and a header."""
    rows = sheet_rows.filter(F.col("path").startswith(folder) & (F.col("row_idx") >= skip_rows))
    header = rows.groupBy("path", "sheet").agg(F.min("row_idx").alias("_header"))
    data = rows.join(header, ["path", "sheet"]).filter(F.col("row_idx") > F.col("_header"))
    out = data.select("path", "row_idx", _cell(0).alias("year"), _cell(1).alias("name"), _cell(2).alias("count"),
                      _cell(3).alias("rank"))
    return out.filter((F.col("name") != "") & (F.col("count") != ""))


_MISSING = ("", "-", "..")
_WHOLE = r"\A[+-]?[0-9]+\z"


def unpivot_year_blocks(sheet_rows: DataFrame, folder: str = "landing/nisra_forenames/",
                        sheets: Mapping[str, str] | None = None, skip_rows: int = 4) -> DataFrame:
    """Wide workbooks with (name, count, rank) blocks per year, unpivoted to one row per name and year."""
    sheets = dict({"Table 1": "M", "Table 2": "F"} if sheets is None else sheets)
    sex = F.lit(None).cast("string")
    for sheet, code in sheets.items():
        sex = F.when(F.col("sheet") == sheet, F.lit(code)).otherwise(sex)
    rows = sheet_rows.filter(F.col("path").startswith(folder) & F.col("sheet").isin(*sheets) & (F.col("row_idx") >= skip_rows))
    first = rows.groupBy("path", "sheet").agg(F.min("row_idx").alias("_header"))
    header_rows = rows.join(first, ["path", "sheet"]).filter(F.col("row_idx") == F.col("_header"))
    blocks = header_rows.select("path", "sheet", "_header", F.posexplode("cells").alias("_pos", "_cell")).filter(
        (F.col("_pos") % 3 == 0) & strip(F.col("_cell")).rlike(r"\A[0-9]{4}")
    ).select("path", "sheet", "_header", "_pos", F.substring(strip(F.col("_cell")), 1, 4).cast("int").alias("year"))
    data = rows.join(blocks, ["path", "sheet"]).filter(F.col("row_idx") > F.col("_header"))
    name, count, rank = _cell(F.col("_pos")), _cell(F.col("_pos") + 1), _cell(F.col("_pos") + 2)
    cells = data.select("path", "row_idx", "year", sex.alias("sex"), name.alias("name"), count.alias("_count"), rank.alias("_rank"))
    rank_missing = F.col("_rank").isin(*_MISSING)
    kept = cells.filter(
        (F.col("name") != "") & F.col("_count").rlike(_WHOLE) & (rank_missing | F.col("_rank").rlike(_WHOLE))
    )
    return kept.select(
        "path", "row_idx", "year", "sex", "name", F.col("_count").try_cast("bigint").alias("count"),
        F.when(~rank_missing, F.col("_rank").try_cast("int")).alias("rank"),
    ).filter(F.col("count").isNotNull())


def convert_nrs_forenames(files: DataFrame, source_id: str = "nrs") -> DataFrame:
    """Scottish forename CSVs: columns by header name; sex starting with b or B is M, anything else F."""
    rows = L.read_mapped_csv(files, source_id)
    sex = F.when(F.lower(strip(F.col("sex"))).startswith("b"), "M").otherwise("F")
    return rows.select("path", "line_no", strip(F.col("name")).alias("name"), sex.alias("sex"),
                       strip(F.col("count")).alias("count"), strip(F.col("rank")).alias("rank"), strip(F.col("year")).alias("year"))


def _mapped_surnames(files: DataFrame, source_id: str, mapping: Mapping[str, str], year: int,
                     name_fn: Callable[[Column], Column] | None = None) -> DataFrame:
    rows = L.read_mapped_csv(files, source_id, mapping, columns=("name", "count"))
    name = strip(F.col("name"))
    trimmed = rows.select("path", "line_no", name.alias("name"), strip(F.col("count")).alias("count"))
    kept = trimmed.filter(F.col("name").isNotNull() & (F.col("name") != "") & F.col("count").isNotNull() & (F.col("count") != ""))
    if name_fn is not None:
        kept = kept.withColumn("name", name_fn(F.col("name")))
    return kept.withColumn("year", F.lit(str(year)))


def convert_england_surnames(files: DataFrame, year: int = config.ENGLAND_SURNAME_YEAR) -> DataFrame:
    """The England surname CSV: Surname and Count, with the fixed snapshot year."""
    return _mapped_surnames(files, "england", {"Surname": "name", "Count": "count"}, year)


def convert_census_surnames(files: DataFrame, default_year: int = config.CENSUS_SURNAME_YEAR) -> DataFrame:
    """The US census surname CSV: title-cased names and counts with the census year."""
    return _mapped_surnames(files, "census", {"name": "name", "count": "count"}, default_year, title_case_words)


def convert_pxstat_forenames(files: DataFrame, sexes: Mapping[str, str] | None = None) -> DataFrame:
    """Irish statistical forename files without their rank rows; bad values pass through."""
    sexes = dict({"cso_boys": "M", "cso_girls": "F"} if sexes is None else sexes)
    rows = L.read_pxstat(files, tuple(sexes))
    sex = F.lit(None).cast("string")
    for src, code in sexes.items():
        sex = F.when(F.col("source_id") == src, F.lit(code)).otherwise(sex)
    kept = rows.filter(F.col("statistic_label").isNull() | ~F.col("statistic_label").endswith("Rank"))
    return kept.select("source_id", "path", "line_no", "name", sex.alias("sex"), F.col("value").alias("count"),
                       F.lit("").alias("rank"), "year")


def convert_pxstat_surnames(files: DataFrame, value_meaning: str = "rank") -> DataFrame:
    """Irish statistical surname files whose value is a rank (count 1) or a count (no rank)."""
    if value_meaning not in ("rank", "count"):
        raise ValueError("value_meaning is rank or count")
    rows = L.read_pxstat(files, ("cso_surnames",))
    label = F.col("statistic_label")
    is_rank = label.endswith("Rank")
    if value_meaning == "rank":
        kept = rows.filter(label.isNull() | is_rank)
        return kept.select("path", "line_no", "name", F.lit("1").alias("count"), F.col("value").alias("rank"), "year")
    kept = rows.filter(label.isNull() | ~is_rank)
    return kept.select("path", "line_no", "name", F.col("value").alias("count"), F.lit("").alias("rank"), "year")


def landed_csv_files(landing: DataFrame, tiers=("raw", "archived")) -> DataFrame:
    """CSV files of the given tiers plus CSV members of ZIP archives (path stays the archive's)."""
    base = landing.filter(F.col("tier").isin(*tiers))
    direct = base.filter(F.col("path").endswith(".csv")).select("source_id", "path", "tier", "content", F.lit(None).cast("string").alias("member"))
    members = L.archive_members(base).filter(F.col("member").endswith(".csv")).select(
        "source_id", F.col("archive_path").alias("path"), "tier", "content", "member")
    return direct.unionByName(members)


Converter = Callable[[DataFrame], DataFrame]

# Converters that users registered, by source: each maps the source's landed files to rows with `path`
# and any of the converted columns.
REGISTERED: dict[str, Converter] = {}


def register_converter(source_id: str) -> Callable[[Converter], Converter]:
    """Decorator that has a source's files converted by a function of one's own, not by the built-in converter."""
    def wrap(converter: Converter) -> Converter:
        REGISTERED[source_id] = converter
        return converter
    return wrap


def table_function_converter(reader) -> Converter:
    """A converter from a Python table function that takes a file's bytes and yields rows, for layouts that SQL can't read."""
    return lambda files: files.lateralJoin(reader(F.col("content").outer())).drop("content")


def _conformed(rows: DataFrame, source_id: Column) -> DataFrame:
    """The converted columns as text, NULL where `rows` lacks one."""
    given = [F.col(c) if c in rows.columns else F.lit(None) for c in CONVERTED_COLUMNS[2:]]
    return rows.select(source_id.alias("source_id"), "path", *[value.cast("string").alias(c) for value, c in zip(given, CONVERTED_COLUMNS[2:])])


def convert_landing_files(landing: DataFrame, sheet_rows: DataFrame, tiers=("raw", "archived"),
                          converters: Mapping[str, Converter] | None = None) -> DataFrame:
    """All landed files of any layout converted to (source_id, path, name, sex, count, rank, year).

    `converters` (by default the registered ones) take the place of the built-in conversion of their
    sources. Every other branch starts from the files of its own sources, so no file is expanded or
    parsed twice.
    """
    converters = REGISTERED if converters is None else converters
    landed = landing.filter(F.col("tier").isin(*tiers))
    sheets = sheet_rows.filter(_tier_of_path(F.col("path")).isin(*tiers))
    csv = lambda *sources: landed_csv_files(landed.filter(F.col("source_id").isin(*sources)), tiers)
    own = F.col("source_id")
    built_in = [
        (("ssa",), F.lit("ssa"), L.read_headerless_year_files(landed)),
        (("nrs",), F.lit("nrs"), convert_nrs_forenames(csv("nrs"))),
        (("cso_boys", "cso_girls"), own, convert_pxstat_forenames(csv("cso_boys", "cso_girls"))),
        (("cso_surnames",), F.lit("cso_surnames"), convert_pxstat_surnames(csv("cso_surnames"))),
        (("england",), F.lit("england"), convert_england_surnames(csv("england"))),
        (("census",), F.lit("census"), convert_census_surnames(csv("census"))),
        (("ons", "wales"), own, convert_ranked_sheets(sheets)),
        (("nisra",), F.lit("nisra"), unpivot_year_blocks(sheets)),
        (("nrs_surnames",), F.lit("nrs_surnames"), convert_nrs_surnames(sheets)),
    ]
    parts = [_conformed(rows, source).filter(~own.isin(*converters)) for sources, source, rows in built_in if not converters.keys() >= set(sources)]
    for source_id, converter in converters.items():
        files = landed.filter(own == source_id).select("path", "content")
        parts.append(_conformed(converter(files), F.lit(source_id)))
    return reduce(DataFrame.unionByName, parts)
