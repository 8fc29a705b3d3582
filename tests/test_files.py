import io
import zipfile

from pyspark.sql import functions as F

from nomina.sources import landing as L

LANDING = "file_id long, source_id string, path string, tier string, size_bytes long, content binary"


def _files(spark, rows):
    return spark.createDataFrame([(i, s, p, t, len(c), bytearray(c)) for i, (s, p, t, c) in enumerate(rows)], LANDING)


def test_mapped_csv_binds_by_header_and_honours_quotes(spark):
    a = b"\xef\xbb\xbfYear,Sex,Name,Number,Rank\r\n2020,Boy,Jack,500,1\r\n\r\n2020,Girl,\"Ann, Jr\",\"4\"\"2\",2\r\n"
    b = b"Year,Sex,Number,Name,Rank\n2021,Boy,7,Leo,\n"
    files = _files(spark, [("nrs", "landing/nrs/raw/a.csv", "raw", a), ("nrs", "landing/nrs/raw/b.csv", "raw", b)])
    got = sorted(tuple(r) for r in L.read_mapped_csv(files, "nrs").collect())
    assert got == [
        ("landing/nrs/raw/a.csv", 1, "Jack", "Boy", "500", "1", "2020"),
        ("landing/nrs/raw/a.csv", 2, "Ann, Jr", "Girl", '4"2', "2", "2020"),
        ("landing/nrs/raw/b.csv", 1, "Leo", "Boy", "7", "", "2021"),
    ]


def test_headerless_year_files(spark):
    text = b"Mary,F,1000\n\n  Ann ,F,5,extra\r\nshort,F\n"
    files = _files(spark, [("ssa", "landing/ssa/raw/yob2020.txt", "raw", text), ("ssa", "landing/ssa/raw/notes.txt", "raw", text)])
    got = [tuple(r) for r in L.read_headerless_year_files(files).orderBy("line_no").collect()]
    assert got == [("landing/ssa/raw/yob2020.txt", 1, "Mary", "F", "1000", "2020"),
                   ("landing/ssa/raw/yob2020.txt", 3, "Ann ", "F", "5", "2020")]


def test_zip_members_and_manifest(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("data/", "")
        zf.writestr("data/names.csv", "name,count\nSMITH,3\n")
        zf.writestr("readme.txt", "made up for the test")
    files = _files(spark, [("census", "landing/census/raw/x.zip", "raw", buf.getvalue()),
                           ("census", "landing/census/raw/bad.zip", "raw", b"not a zip")])
    got = sorted((r.member, r.size_bytes) for r in L.explode_archives(files).collect())
    assert got == [("names.csv", 19), ("readme.txt", 20)]
    assert [r.member for r in L.explode_archives(files, "*.csv").collect()] == ["names.csv"]


def test_composite_hash_ignores_names_and_is_empty_without_csv(spark):
    import hashlib

    a, b = b"x", b"y"
    files = _files(spark, [("s", "landing/s/validated/a.csv", "validated", a), ("s", "landing/s/validated/b.csv", "validated", b),
                           ("s", "landing/s/raw/a.json", "raw", b"{}")])
    got = {r.tier: (r.n_files, r.composite) for r in L.composite_hash(files).collect()}
    digest = hashlib.sha256((hashlib.sha256(a).hexdigest() + hashlib.sha256(b).hexdigest()).encode()).hexdigest()
    assert got == {"validated": (2, digest), "raw": (0, "")}
    assert F is not None
