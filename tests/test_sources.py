"""Archives, ranks from histograms, page links and file patterns, on hand-worked rows."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from nomina.operators.marts import rank_registered_names
from nomina.plans import jobs
from nomina.sources import landing as L
from nomina.sources.archives import zip_members
from nomina.sources.converters import convert_england_surnames, landed_csv_files
from nomina.sources.pages import extract_category_links, next_page_url

LANDING = "file_id long, source_id string, path string, tier string, modified_at timestamp, size_bytes long, content binary"


def _file(number, source, name, content, tier="validated"):
    return (number, source, f"landing/{source}/{tier}/{name}", tier, dt.datetime(2024, 1, 1), len(content), content)


def test_csv_inside_an_archive_is_converted_and_a_damaged_archive_gives_nothing(spark):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("folder/names.csv", "Surname,Count\n" + "Smith,12\n" * 50)
    good = out.getvalue()
    damaged = good[:60] + bytes([good[60] ^ 255, good[61] ^ 255]) + good[62:]  # deliberately corrupted for the test
    files = spark.createDataFrame([_file(1, "england", "a.zip", good, "raw"), _file(2, "england", "b.zip", damaged, "raw")], LANDING)
    rows = convert_england_surnames(landed_csv_files(files)).collect()
    assert {r["path"] for r in rows} == {"landing/england/raw/a.zip"} and len(rows) == 50
    assert list(zip_members(damaged)) == []


def test_ranks_from_a_histogram(spark):
    rows = [("a", 5), ("b", 5), ("c", 9), ("d", 1), ("d", 1), ("e", 0), (None, 4)]
    register = spark.createDataFrame([(2000, "F", "GB", n, c) for n, c in rows], "year int, gender_code string, country_code string, name string, count long")
    got = {r["name"]: (r["count"], r["rank"], r["names_tied"], r["pct_of_year_total"]) for r in rank_registered_names(register).collect()}
    assert got == {"c": (9, 1, 1, 42.8571), "a": (5, 2, 2, 23.8095), "b": (5, 2, 2, 23.8095), "d": (2, 4, 1, 9.5238)}


def test_page_links(spark):
    html = '<li><a href="/x">out</a></li><div id="mw-pages"><li><a href="/s">Smith</a></li></div></div></div><li><a>late</a></li><a class="n" href="/w?a=1&amp;b=2">next page</a>'
    page = spark.createDataFrame([(1, "welsh", html)], "page_id long, list_tag string, html string")
    assert [r["text"] for r in extract_category_links(page).collect()] == ["Smith"]
    assert page.select(next_page_url(F.col("html"), "https://h")).first()[0] == "https://h/w?a=1&b=2"


def test_minimum_year_rule_can_fire(spark, small_dir):
    assert jobs.check_year_bounds(spark, small_dir, min_year=1990).filter("rule = 'below_min_year'").count() > 0


def test_brackets_in_a_file_pattern_are_plain(spark):
    names = spark.createDataFrame([("a[1].csv",), ("a1.csv",)], "n string")
    assert [r[0] for r in names.filter(F.col("n").rlike(L.glob_to_regex("a[1].*"))).collect()] == ["a[1].csv"]
