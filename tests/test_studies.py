"""Studies on small made-up tables, each against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from nomina.plans import studies

FACT = "name string, gender_id int, country_id int, year date, count long"
PLACES = {1: ("US", None), 2: ("GB", "GB-ENG"), 3: ("GB", "GB-WLS")}


def day(year):
    return dt.date(year, 1, 1)


@pytest.fixture(scope="module")
def dims(spark):
    countries = spark.createDataFrame([(i, *codes) for i, codes in PLACES.items()], "country_id int, iso_alpha2 string, subdivision_code string")
    return countries, spark.createDataFrame([(1, "F"), (2, "M")], "gender_id int, code string")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    cells = [(n, g, c, y) for n in ("Ann", "Bo", "Émi", "Zed", "ann") for g in (1, 2) for c in PLACES for y in range(2008, 2021) if rng.random() < 0.7]
    return {cell: rng.randrange(1, 9) for cell in cells}


@pytest.fixture(scope="module")
def fact(spark, rows):
    return spark.createDataFrame([(n, g, c, day(y), k) for (n, g, c, y), k in rows.items()], FACT)


def test_totals_at_all_levels(spark, dims, fact, rows):
    sums = defaultdict(lambda: defaultdict(int))
    for (n, g, c, y), k in rows.items():
        for place in ((PLACES[c][0], c), (PLACES[c][0], None), (None, None)):
            for gender in (g, None):
                for year in (y, None):
                    sums[(*place, gender, year)][n] += k
    expected = set()
    for key, names in sums.items():
        top = min(names, key=lambda n: (-names[n], n))
        expected.add((*key, sum(names.values()), len(names), top, names[top]))
    got = [tuple(r) for r in studies.totals_by_level(fact, dims[0]).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_leaders_arrive_first(spark):
    ranks = [("Base", 1, 2000, 1), ("Base", 2, 2001, 1), ("Early", 1, 2001, 5), ("Early", 2, 2003, 5), ("Led", 1, 2002, 100), ("Led", 2, 2006, 3), ("Led", 1, 2001, 101),
             ("Back", 1, 2009, 9), ("Back", 2, 2007, 9), ("Tied", 1, 2005, 9), ("Tied", 2, 2005, 9), ("Alone", 1, 2005, 9), ("Far", 3, 2030, 1)]
    table = spark.createDataFrame([(n, 1, c, day(y), r) for n, c, y, r in ranks], "name string, gender_id int, country_id int, year date, rank int")
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in studies.trend_leaders(table).collect()}
    assert got[1, 2] == (2001, 3, 1, 4.0) and got[2, 1] == (2001, 3, 1, 2.0)
    assert got[1, 3] == (2030, 0, 0, None) and len(got) == 6


def test_forecasts_do_not_see_the_year_they_are_tested_on(spark, fact, rows):
    before = {tuple(r)[:3]: r for r in studies.forecast_counts(fact).collect()}
    changed = fact.selectExpr("name", "gender_id", "country_id", "year", "IF(year(year) = 2020, count * 50, count) AS count")
    after = {tuple(r)[:3]: r for r in studies.forecast_counts(changed).collect()}
    assert before.keys() == after.keys() == {cell[:3] for cell in rows}
    for key, r in before.items():
        assert r["year"] == 2021 and r["last_count"] == rows.get((*key, 2020), 0) and r["forecast"] >= 0
        assert r["backtest"] == after[key]["backtest"] >= 0
    steady = spark.createDataFrame([("Ann", 1, 1, day(y), 40) for y in range(2000, 2021)] + [("New", 1, 1, day(2020), 7), ("Ann", 1, 1, day(2090), 1)], FACT)
    got = {r["name"]: tuple(r)[4:] for r in studies.forecast_counts(steady).collect()}
    assert got["Ann"] == (40, 40.0, 40.0) and got["New"][::2] == (7, 0.0)


def test_entries_are_compared_with_all_that_they_state(spark, dims, fact, rows):
    surnames = spark.createDataFrame([("Mc Bo", 2, day(2001), 12)], "name string, country_id int, year date, count long")
    total = lambda **want: [k for (n, g, c, y), k in rows.items() if n.lower() == want["n"] and want.get("g", g) == g and (want.get("iso") in (None, *PLACES[c])) and want.get("y", y) == y]
    anns, bos = total(n="ann", iso="GB", g=1), total(n="bo", y=2010)
    entries = [(1, " ANN ", "forename", "GB", "F", None, sum(anns)), (2, "Bo", "forename", None, None, dt.date(2010, 6, 5), -1), (3, "Bo", "forename", None, None, day(2010), None),
               (4, "emi", "forename", None, None, None, 1), (5, "mc bo", "surname", "GB-ENG", "M", None, 12), (6, "Bo", "nickname", None, None, None, 1), (7, None, None, None, None, None, None),
               (1, " ANN ", "forename", "GB", "F", None, sum(anns))]
    table = spark.createDataFrame(entries, "id long, name string, name_type string, country_code string, gender_code string, year date, count long")
    got = sorted((r["id"], r["matching_rows"], r["published_count"], r["verdict"]) for r in studies.reconcile_entries(table, fact, surnames, *dims).collect())
    assert got == [(1, len(anns), sum(anns), "confirmed")] * 2 + [(2, len(bos), sum(bos), "different"), (3, len(bos), sum(bos), "no_count"), (4, 0, None, "unknown"),
                                                                  (5, 1, 12, "confirmed"), (6, 0, None, "unknown"), (7, 0, None, "unknown")]


def test_counts_are_traced_to_the_files_that_set_them(spark, small_dir):
    from nomina.plans.model import NameModel

    m = NameModel(spark, small_dir)
    log = spark.read.parquet(f"{small_dir}/file_log.parquet")
    keys = ["name", "gender_id", "country_id", "year"]
    traced = studies.trace_published_counts(m.tables.raw_forenames, m.forenames, log, m.countries, m.genders).collect()
    assert {tuple(r[k] for k in keys) for r in traced} == {(r["name"], r["gender_id"], r["country_id"], r["year"].year) for r in m.forenames.collect()}
    place = {(r["subdivision_code"] or r["iso_alpha2"]): r["country_id"] for r in m.countries.collect()}
    gender = {r["code"]: r["gender_id"] for r in m.genders.collect()}
    groups = defaultdict(list)
    for r in m.evaluated_forenames.filter(f"rejection_reason IS NULL AND birth_count > 0 AND year(staged_year) >= {m.min_year}").collect():
        groups[r["staged_name"], gender[r["gender_code"]], place[r["country_subdivision"] or r["iso_alpha2"]], r["staged_year"].year, r["source"]].append((r["birth_count"], r["file_log_id"]))
    expected = defaultdict(int)
    for key, found in groups.items():
        for count, file in found:
            expected[(*key[:4], file)] += count == max(found, key=lambda x: x[0])[0]
    got = {(*(r[k] for k in keys), r["file_log_id"]): r["raw_rows"] for r in traced}
    assert got == {k: n for k, n in expected.items() if n}
