"""Spellings, repairs, likeness of countries, merged lists, file deliveries and routes, on hand-worked rows."""

import datetime as dt

from nomina.operators.ledger import route_files
from nomina.operators.staging import merge_origins
from nomina.plans import analytics
from nomina.plans.metrics import DASHBOARD_METRICS
from nomina.plans.spelling import spelling_groups, suggest_repairs
from nomina.sources import landing as L
from nomina.sources.arrivals import file_revisions
from nomina.sources.pages import category_page_order

FACT = "name string, gender_id int, country_id int, year date, count long"
LANDING = "file_id long, source_id string, path string, tier string, modified_at timestamp, size_bytes long, content binary"


def _fact(spark, rows):
    return spark.createDataFrame([(n, g, c, dt.date(y, 1, 1), k) for n, g, c, y, k in rows], FACT)


def _file(number, source, tier, name, content=b"x"):
    return (number, source, f"landing/{source}/{tier}/{name}", tier, dt.datetime(2024, 1, 1), len(content), content)


def test_spellings_share_their_letters(spark):
    fact = _fact(spark, [("Zoë", 1, 1, 2000, 5), ("Zoe", 1, 1, 2000, 3), ("Zoe", 1, 1, 2001, 2), ("D'Anna", 1, 1, 2000, 1), ("Danna", 1, 1, 2000, 4), ("Łena", 1, 1, 2000, 1), ("Lena", 1, 1, 2000, 1), ("-", 1, 1, 2000, 1)])
    got = {r["name_key"]: (r["spellings"], r["main_spelling"], r["births"]) for r in spelling_groups(fact).collect()}
    assert got == {"zoe": (["Zoe", "Zoë"], "Zoe", 10), "danna": (["D'Anna", "Danna"], "Danna", 5)}


def test_repairs_equal_a_search_of_all_names(spark):
    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    names = {"Anna": 5, "Hanna": 9, "Ann": 9, "É": 2, "Bo": 3, "Jo": 3, "Peter": 1}
    raw = ["Ann4", " ANN4 ", "B0", "?", "", "P3t3r", "Pet3r", "x" * 3000 + "1"]
    rejected = spark.createDataFrame([(r, "name_invalid_chars") for r in [*raw, "B0"]] + [("Jo", "sex_invalid")], "raw_name string, rejection_reason string")
    got = {r["raw_name"]: (r["rejected_rows"], r["suggestion"], r["total_count"]) for r in suggest_repairs(rejected, _fact(spark, [(n, 1, 1, 2000, k) for n, k in names.items()])).collect()}
    want = {}
    for text in raw:
        near = sorted((-k, n) for n, k in names.items() if one_edit(text.strip(" ").lower(), n.lower()))
        want[text] = (2 if text == "B0" else 1, near[0][1] if near else None, -near[0][0] if near else None)
    assert got == want and want["Ann4"][1] == "Ann" and want["?"][1] == "É"


def test_birth_years_and_country_overlap(spark):
    fact = _fact(spark, [("A", 1, 1, 2000, 1), ("A", 1, 1, 2001, 1), ("A", 1, 1, 2003, 2), ("A", 1, 2, 2000, 1), ("B", 1, 2, 2000, 3), ("C", 1, 3, 2000, 7)])
    ages = {(r["name"], r["country_id"]): r[3:] for r in analytics.birth_year_quartiles(fact).collect()}
    assert ages[("A", 1)] == (4, 2000, 2001, 2003) and ages[("B", 2)] == (3, 2000, 2000, 2000)
    overlap = {r[:4]: r[4:] for r in analytics.country_overlap(fact).collect()}
    assert overlap == {(2000, 1, 1, 2): (1, 25.0), (2000, 1, 1, 3): (0, 0.0), (2000, 1, 2, 3): (0, 0.0)}


def test_merged_list_keeps_best_numbers_and_all_tags(spark):
    rows = [("wales_surnames", "JONES", None, " 3 ", None, "welsh"), ("wales_surnames", "Jones (surname)", "40", "2", None, "eaw_top250"),
            ("wales_surnames", "Rees", "0", "", None, " "), ("wales_surnames", "R33s", "1", "1", None, "welsh"), ("census", "Smith", "1", "1", "2010", None)]
    raw = spark.createDataFrame(rows, "source_id string, name string, count string, rank string, year string, origin string")
    assert sorted(merge_origins(raw).collect()) == [("Jones", 3, 40, "eaw_top250,welsh"), ("Rees", None, None, None)]


def test_revisions_between_deliveries(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [(3, at(1), b"name,count\nAnn,1\nAnn,1\nBo,2\n"), (1, at(2), b'count,name\r\n2,Bo\r\n\r\n1,Ann\r\n5,"Jo, Al"\r\n'), (2, at(2), b'name,count\nAnn,1\n"Jo, Al",5\nBo,2'), (4, at(3), b"")]
    files = spark.createDataFrame([(i, "census", "a/b.csv", t, c) for i, t, c in rows], "arrival_id long, source_id string, path string, arrived_at timestamp, content binary")
    got = sorted((r["arrival_id"], r["previous_id"], r["change"], r["name"], r["copies"]) for r in file_revisions(files).collect())
    assert got == [(1, 3, "added", "Jo, Al", 1), (1, 3, "removed", "Ann", 1), (4, 2, "removed", "Ann", 1), (4, 2, "removed", "Bo", 1), (4, 2, "removed", "Jo, Al", 1)]


def test_quoted_line_breaks_stay_in_their_record(spark):
    text = b'name,count\n"An\nna, ""A""",1\r\n\n,2\nBo,\n'
    files = spark.createDataFrame([_file(1, "census", "raw", "a.csv", text)], LANDING)
    assert [r["fields"] for r in L.csv_records(files).collect()] == [['An\nna, "A"', "1"], ["", "2"], ["Bo", ""]]
    assert files.select(L.csv_data_record_count(files.content)).first()[0] == 3


def test_files_go_where_their_checks_send_them(spark):
    files = [_file(1, "ons", "converted", "bad.csv", b"a,b\n"), _file(2, "ons", "converted", "bad.txt", b"name,sex,count,rank,year\n"), _file(3, "ons", "converted", "bad.json"),
             _file(4, "ssa", "converted", "none.csv", b""), _file(5, "ssa", "converted", "fine.csv"), _file(6, "ssa", "archived", "x.txt"), _file(7, "ssa", "archived", "y.txt"), _file(8, "ssa", "archived", "z.txt"), _file(9, "ssa", "done", "x.txt")]
    gate = spark.createDataFrame([("ssa", "x.txt", True, None), ("ssa", "x.txt", False, "many"), ("ssa", "y.txt", True, None)], "source_id string, filename string, passed boolean, reason string")
    got = {r["file_id"]: (r["to_tier"], r["cause"]) for r in route_files(spark.createDataFrame(files, LANDING), gate).collect()}
    assert got == {1: ("rejected", "header"), 2: ("rejected", "header"), 3: ("converted", None), 4: ("rejected", "empty"), 5: ("validated", None),
                   6: ("rejected", "gate"), 7: ("done", None), 8: ("archived", None), 9: ("done", None)}


def test_long_page_chains_are_ordered(spark):
    page = lambda i: (i, f"https://h/{i}", "welsh", dt.datetime(2024, 1, 1), f'<a href="https://h/{i + 1}">next page</a>' if i < 150 else "")
    ring = [(900 + i, f"https://r/{i}", "welsh", dt.datetime(2024, 1, 1), f'<a href="https://r/{1 - i}">next page</a>') for i in (0, 1)]
    pages = spark.createDataFrame([page(i) for i in range(1, 151)] + ring, "page_id long, url string, list_tag string, fetched_at timestamp, html string")
    got = category_page_order(spark, pages).collect()
    assert {r["page_id"]: r["position"] for r in got} == {i: i for i in range(1, 151)}
    assert {r["first_url"] for r in got} == {"https://h/1"}


def test_dashboard_has_its_metrics():
    assert len(DASHBOARD_METRICS) == 19 and sum(map(len, DASHBOARD_METRICS.values())) == 43
