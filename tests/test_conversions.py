"""Each file layout converted from a few hand-written rows, and converters that users bring. All contents are made up for the tests."""

import datetime as dt
import io
import struct
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql.functions import udtf

from nomina.functions.names import folded_initial
from nomina.sources import archives
from nomina.sources import converters as C
from nomina.sources import pages as P
from nomina.sources.readers import surname_list

LANDING = "file_id long, source_id string, path string, tier string, modified_at timestamp, size_bytes long, content binary"
SHEETS = "path string, sheet string, row_idx int, cells array<string>"
PAGES = "page_id long, url string, list_tag string, fetched_at timestamp, html string"


def landed(spark, *files):
    return spark.createDataFrame([(i, s, f"landing/{s}/raw/{n}", "raw", dt.datetime(2024, 1, 1), len(c), c) for i, (s, n, c) in enumerate(files)], LANDING)


def sheets(spark, *tables):
    """Rows of (path, sheet, rows) with their positions."""
    return spark.createDataFrame([(p, s, i, r) for p, s, rows in tables for i, r in enumerate(rows)], SHEETS)


RANKED = "landing/ons_forenames/raw/"
NOTE = ["note"]
TABLES = [
    (RANKED + "boys2020.xlsx", "6", [NOTE] * 7 + [["Rank", "Name", "Count"], ["1", " Leo ", "30"], ["=2", "Al"], ["3", "", "5"], ["=2", "Bo", "7"]]),
    (RANKED + "boys2020.xlsx", "3", [NOTE] * 4 + [["x", "name"], ["1", "Rhys", "4"]]),
    (RANKED + "girls2022.xlsx", "Table_6", [NOTE] * 4 + [["any", "header"], ["1", "Ann", "9"], []]),
    (RANKED + "babies2022.xlsx", "Table_6", [NOTE] * 4 + [["Rank", "Name"], ["1", "Lost", "9"]]),
    ("landing/nisra_forenames/raw/n.xlsx", "Table 1", [NOTE] * 4 + [["2001 Name", "Number of Babies", "Rank", "2002 Name", "Number", "Rank"],
                                                                    ["Jack", "5", "1", "Leo", "..", "1"], ["Al", "3", "-", " Bo ", "2", "x"], ["Cy", "2"], ["Di", "", "1", "Ed", "4", "2"]]),
    ("landing/nisra_forenames/raw/n.xlsx", "Notes", [["Jack", "5", "1"]]),
    ("landing/nrs_surnames/raw/s.xlsx", "A", [NOTE] * 3 + [["Year", "Surname", "Number", "Rank"], ["2001", "Smith", "9", "1"], ["2001", "", "9", "1"], ["2001", "Roy", "8"]]),
]


def zipped(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name.replace("_", "."), text)
    return out.getvalue()


PXSTAT = b'\xef\xbb\xbf"Statistic Label","Year","Boys Names","VALUE"\r\n"Boys Names","2001"," Sean ","7"\r\n"Names Rank","2001","Sean","1"\r\n"Boys Names","2001","Rory",".."\r\n'
FILES = [
    ("ssa", "yob2001.txt", b"Ann,F,5\n"),
    ("nrs", "n.csv", b"Year,Sex,Name,Number,Rank\n2001,boy,Iain,3,1\n2001,Girl,Una,2,\n"),
    ("cso_boys", "b.csv", PXSTAT),
    ("cso_surnames", "s.csv", PXSTAT.replace(b"Boys Names", b"Surnames")),
    ("england", "e.csv", b'Count,Surname\n5,"Smith, Jr"\n,Gone\n'),
    ("census", "c.zip", zipped(c_csv="name,rank,count\nO'NEIL-FITZ,1,9\n", readme_txt="name,count\nno,1\n")),
    ("census", "c.json", b"{}"), ("census", "none.csv", b""),
]
CONVERTED = {
    ("ssa", "Ann", "F", "5", None, "2001"), ("nrs", "Iain", "M", "3", "1", "2001"), ("nrs", "Una", "F", "2", "", "2001"),
    ("cso_boys", "Sean", "M", "7", "", "2001"), ("cso_boys", "Rory", "M", "..", "", "2001"), ("cso_surnames", "Sean", None, "1", "1", "2001"),
    ("england", "Smith, Jr", None, "5", None, "2014"), ("census", "O'Neil-Fitz", None, "9", None, "2010"),
}


def converted(spark, files=FILES, tables=(), **kw):
    rows = C.convert_landing_files(landed(spark, *files), sheets(spark, *tables) if tables else spark.createDataFrame([], SHEETS), **kw).collect()
    return {(r["source_id"], r["name"], r["sex"], r["count"], r["rank"], r["year"]) for r in rows}


def test_every_layout_is_converted(spark):
    assert converted(spark) == CONVERTED
    assert {s for s, *_ in converted(spark, tables=TABLES)} == {"ssa", "nrs", "cso_boys", "cso_surnames", "england", "census", "ons", "wales", "nisra", "nrs_surnames"}


def test_a_users_converter_takes_the_place_of_the_built_in_one(spark):
    class PackedNames:
        """Records of a made-up binary layout: a count of two bytes and a name of eight."""

        def eval(self, content: bytes):
            for count, name in struct.iter_unpack("<H8s", content):
                yield name.rstrip(b"\0").decode(), str(count)

    packed = struct.pack("<H8s", 7, b"Smith") + struct.pack("<H8s", 300, b"Jones")
    reader = C.table_function_converter(udtf(PackedNames, returnType="name string, count string"))
    files = [f for f in FILES if f[0] != "england"] + [("england", "e.bin", packed), ("england", "e.csv", b"Count,Surname\n")]
    rest = {r for r in CONVERTED if r[0] != "england"}
    assert converted(spark, [f for f in files if f[1] != "e.csv"], converters={"england": reader}) == rest | {("england", "Smith", None, "7", None, None), ("england", "Jones", None, "300", None, None)}

    @C.register_converter("cso_boys")
    def nothing(rows):
        return rows.limit(0)

    try:
        assert converted(spark) == {r for r in CONVERTED if r[0] != "cso_boys"}
    finally:
        C.REGISTERED.clear()


def test_a_surname_list_is_read_from_archives_and_with_any_line_ends(spark):
    archive = zipped(e_csv="Surname,Count\nRoy,3\n", readme_txt="Surname,Count\nNo,1\n")
    files = [("england", "a.zip", archive), ("england", "old.csv", b"Number;Name\r5;Lee\r"), ("england", "long.csv", b"Surname,Count\nFox,4," + b"x" * 200_000),
             ("england", "cut.zip", archive[:40] + b"\r0\n")]  # made up: an archive that broke off
    reader = C.table_function_converter(surname_list())
    assert converted(spark, files, converters={"england": reader}) == {("england", n, None, c, None, None) for n, c in (("Roy", "3"), ("Lee", "5"), ("Fox", "4"))}


def test_archive_members_come_in_bounded_batches():
    blob = zipped(**{f"m{i}_csv": str(i) * 1000 for i in range(10)})
    given = pa.RecordBatch.from_pylist([{"source_id": "s", "path": p, "tier": "raw", "content": c} for p, c in (("a", blob), ("b", b"no archive"), ("c", None), ("d", blob))])
    batches = list(archives.expand_zip_batches(iter([given]), 3000))
    assert [b.num_rows for b in batches] == [3] * 6 + [2]
    members = [(r["archive_path"], r["member"], r["content"]) for b in batches for r in b.to_pylist()]
    assert members == [(p, f"m{i}.csv", str(i).encode() * 1000) for p in "ad" for i in range(10)]


def page(number, tag, html):
    return (number, f"https://h/{number}", tag, dt.datetime(2024, 1, 1), html)


def members(*names):
    return '<div id="mw-pages">' + "".join(f'<li><a href="/x">{n}</a></li>' for n in names) + "</div></div></div>"


def test_only_links_of_the_member_block_count(spark):
    block = members("A", "B\nC")
    pages = [page(1, "welsh", "<li><a>out</a></li>" + block + "<li><a>late</a></li>"), page(2, "welsh", "<p id=\"mw-pages\">" + block[19:]),
             page(3, "welsh", block[:-6] + "<li><a>open</a></li>"), page(4, "other", block)]
    got = P.extract_category_links(spark.createDataFrame(pages, PAGES)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "A"), (1, 2, "B\nC")]


def test_name_lists_are_merged(spark):
    ranked = "<dd>1. <a>JONES</a> 1,234</dd><dd>2. <a href='/r'>Rees</a></dd><dd>none</dd>"
    pages = spark.createDataFrame([
        page(1, "anglicised", members("Byrne (surname)", "List of names", "O&#039;Neil")), page(2, "irish_origin", members("BYRNE", "Irish surnames", "Clan X", "Daly")),
        page(3, "welsh", members("Jones", "Welsh surnames", "Pugh")), page(4, "eaw_top250", ranked)], PAGES)
    assert [tuple(r)[2:5] for r in P.extract_ranked_entries(pages).orderBy("rank").collect()] == [(1, "JONES", 1234), (2, "Rees", None)]
    got = {tuple(r) for r in P.harvest_surname_lists(spark, pages).collect()}
    assert got == {("ni", "Byrne", None, None, "anglicised,irish_origin"), ("ni", "O'Neil", None, None, "anglicised"), ("ni", "Daly", None, None, "irish_origin"),
                   ("wales", "JONES", 1, 1234, "welsh,eaw_top250"), ("wales", "Rees", 2, None, "eaw_top250"), ("wales", "Pugh", None, None, "welsh")}


@pytest.mark.parametrize("name, letter", [("Élan", "E"), ("ẞan", "S"), ("Ếva", "E"), ("Ẁyn", "W"), ("ßa", "S"), ("Øya", "O"), ("zoe", "Z"), ("'t", "'")])
def test_initials_lose_their_accents(spark, name, letter):
    assert spark.createDataFrame([(name,)], "n string").select(folded_initial("n")).first()[0] == letter
