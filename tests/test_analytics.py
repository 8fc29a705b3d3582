import datetime as dt

from pyspark.sql import functions as F

from nomina.operators import marts, quality
from nomina.plans import analytics

FACT = "name string, gender_id int, country_id int, year date, count long"


def _dims(spark):
    countries = spark.createDataFrame([(1, "United States", "US", "USA", None, 1_000_000)],
                                      "country_id int, name string, iso_alpha2 string, iso_alpha3 string, subdivision_code string, population long")
    genders = spark.createDataFrame([(1, "F", "Female"), (2, "M", "Male")], "gender_id int, code string, label string")
    return countries, genders


def _d(y):
    return dt.date(y, 1, 1)


def test_trend_direction_thresholds(spark):
    countries, genders = _dims(spark)
    rows = []
    for name, recent in (("Rise", 111), ("Flat", 110), ("Dip", 90), ("Fall", 89)):
        rows.append((name, 1, 1, _d(2015), 100))
        rows.append((name, 1, 1, _d(2020), recent))
    fact = spark.createDataFrame(rows, FACT)
    got = {r.name: r.trend_direction for r in analytics.forename_trend_summary(fact, countries, genders).collect()}
    assert got == {"Rise": "rising", "Flat": "stable", "Dip": "stable", "Fall": "falling"}


def test_gender_neutral_thresholds(spark):
    countries, genders = _dims(spark)
    rows = []
    for name, m, f in (("Kept", 10, 50), ("Unbalanced", 10, 51), ("Rare", 9, 9)):
        rows += [(name, 2, 1, _d(2020), m), (name, 1, 1, _d(2020), f)]
    got = {r.name for r in analytics.gender_neutral_names(spark.createDataFrame(rows, FACT), countries, genders).collect()}
    assert got == {"Kept"}


def test_biggest_movers_needs_consecutive_years(spark):
    countries, genders = _dims(spark)
    rows = [("Gap", 1, 1, _d(2018), 5), ("Gap", 1, 1, _d(2020), 50), ("Other", 1, 1, _d(2018), 10), ("Other", 1, 1, _d(2020), 1)]
    rankings = marts.forename_rankings(spark.createDataFrame(rows, FACT))
    assert analytics.biggest_movers(rankings, countries, genders).count() == 0


def test_letter_distribution_zero_fills(spark):
    countries, _ = _dims(spark)
    rows = [("Émile", 1, 1, _d(2020), 3), ("Zoe", 1, 1, _d(2020), 1), ("1st", 1, 1, _d(2020), 4), ("Old", 1, 1, _d(2019), 9)]
    out = {r.first_letter: (r.letter_count, r.letter_pct) for r in analytics.letter_distribution(spark.createDataFrame(rows, FACT), countries).collect()}
    assert len(out) == 26 and out["E"] == (3, 37.5) and out["Z"] == (1, 12.5) and out["A"] == (0, 0.0)


def test_gate_thresholds(spark):
    log = spark.createDataFrame(
        [(1, "ons", "a.csv", 100, "success", dt.datetime(2026, 1, 1)), (2, "ons", "b.csv", 100, "success", dt.datetime(2026, 1, 1)),
         (3, "ons", "c.csv", None, "failed", dt.datetime(2026, 1, 1))],
        "id long, source_id string, filename string, row_count long, status string, started_at timestamp")
    rejected = spark.createDataFrame([(1,)] * 5 + [(2,)] * 6, "file_log_id long")
    got = {r.filename: (r.passed, r.source_verdict, r.reason) for r in quality.gate_source_files(log, rejected).collect()}
    assert got == {
        "a.csv": (True, 2, None),
        "b.csv": (False, 2, "6/100 rows rejected (6.0% > 5%)"),
        "c.csv": (False, 2, "0/0 rows rejected (100.0% > 5%)"),
    }


def test_rankings_match_brute_force(spark, small_dir):
    from nomina.plans.model import NameModel

    m = NameModel(spark, small_dir)
    got = {(r.name, r.gender_id, r.country_id, r.year): (r.rank, r.pct_of_year_total) for r in m.forename_rankings.collect()}
    fact = [tuple(r) for r in m.forenames.select("name", "gender_id", "country_id", "year", "count").collect()]
    groups = {}
    for name, g, c, y, n in fact:
        groups.setdefault((g, c, y), []).append((name, n))
    from decimal import ROUND_HALF_UP, Decimal

    for (g, c, y), members in groups.items():
        total = sum(n for _, n in members)
        for name, n in members:
            rank = 1 + sum(1 for _, other in members if other > n)
            pct = float((Decimal(n) * 100 / Decimal(total)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
            assert got[(name, g, c, y)] == (rank, pct)
    assert F is not None
