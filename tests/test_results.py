"""Lookups, analytics and metrics over a small fact, each compared with hand-worked rows or plain Python."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from nomina.operators import marts, staging
from nomina.plans import analytics, metrics

FACT = "name string, gender_id int, country_id int, year date, count long"
COUNTRIES = "country_id int, name string, iso_alpha2 string, iso_alpha3 string, subdivision_code string, population long"

# name, gender, country, year, count
ROWS = [
    ("Ann", 1, 1, 2000, 60), ("Bea", 1, 1, 2000, 40), ("Ann", 1, 1, 2001, 30), ("Bea", 1, 1, 2001, 60), ("Cleo", 1, 1, 2001, 30),
    ("Max", 2, 1, 2001, 50), ("Sam", 2, 1, 2001, 20), ("Sam", 1, 1, 2001, 15),
    ("Ann", 1, 2, 2001, 1), ("Sam", 2, 2, 2001, 9), ("Bea", 1, 2, 2001, 3),
]


@pytest.fixture(scope="module")
def data(spark):
    countries = spark.createDataFrame([(1, "United States", "US", "USA", None, 1_000_000), (2, "Wales", "GB", "GBR", "GB-WLS", 2_000)], COUNTRIES)
    genders = spark.createDataFrame([(1, "F", "Female"), (2, "M", "Male")], "gender_id int, code string, label string")
    fact = spark.createDataFrame([(n, g, c, dt.date(y, 1, 1), k) for n, g, c, y, k in ROWS], FACT)
    surnames = spark.createDataFrame([(n, c, dt.date(y, 1, 1), k) for n, _, c, y, k in ROWS if n != "Sam"], "name string, country_id int, year date, count long")
    return {"countries": countries, "genders": genders, "fact": fact, "surnames": surnames,
            "rankings": marts.forename_rankings(fact), "surname_rankings": marts.surname_rankings(surnames)}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_summaries_of_history(data):
    people = (data["countries"], data["genders"])
    surname = {r["name"]: tuple(r)[3:] for r in analytics.surname_trend_summary(data["surnames"], data["countries"]).filter("country_code = 'US'").collect()}
    assert surname["Ann"] == (2000, 60, 60.0, 2000, 2001, "stable") and surname["Bea"] == (2001, 60, 60.0, 2000, 2001, "stable")
    diversity = {tuple(r)[1:4]: tuple(r)[4:] for r in analytics.name_diversity(data["rankings"], *people).collect()}
    assert diversity[("US", "Female", 2001)] == (4, 4.0, 135, 135.0, 100.0) and diversity[("GB-WLS" if ("GB-WLS", "Male", 2001) in diversity else "GB", "Male", 2001)] == (1, 500.0, 9, 4500.0, 100.0)
    history = {(r["name"], r["gender_id"], r["year"]): (r["rank"], r["prev_year"], r["prev_rank"]) for r in analytics.rank_history(data["rankings"].filter("country_id = 1")).collect()}
    assert history[("Ann", 1, 2001)] == (2, 2000, 1) and history[("Cleo", 1, 2001)] == (2, None, None) and history[("Ann", 1, 2000)] == (1, None, None)
    movers = {r["name"]: (r["current_rank"], r["prev_rank"], r["rank_change"], r["abs_rank_change"], r["count_per_m"]) for r in analytics.biggest_movers(data["rankings"], *people).collect()}
    assert movers == {"Ann": (2, 1, -1, 1, 30.0), "Bea": (1, 2, 1, 1, 60.0)}


def test_names_across_countries(data):
    people = (data["countries"], data["genders"])
    everywhere = rows(analytics.cross_country_names(data["rankings"], *people))
    share = {("Bea", "Female"): [40.0, 44.4444, 75.0], ("Ann", "Female"): [60.0, 22.2222, 25.0], ("Sam", "Male"): [28.5714, 100.0]}
    assert [(n, g) for n, g, _ in everywhere] == sorted(share, key=lambda k: -statistics.mean(share[k]))
    assert all(v == pytest.approx(statistics.mean(share[n, g]), abs=1e-4) for n, g, v in everywhere)
    signature = {(r["name"], r["country"]): (r["local_pct"], r["global_avg_pct"], r["distinctiveness_ratio"]) for r in analytics.signature_names(data["rankings"], *people).collect()}
    assert len(signature) == 6 and signature[("Sam", "Wales")] == (100.0, 64.2857, 1.56) and signature[("Ann", "United States")] == (22.2222, 23.6111, 0.94)


def test_latest_rankings_rates_and_coverage(data):
    people = (data["countries"], data["genders"])
    latest = {(r["name"], r["country"], r["gender"]): (r["rank"], r["count_per_m"]) for r in analytics.latest_forename_rankings(data["rankings"], *people).collect()}
    assert len(latest) == 9 and latest[("Bea", "Wales", "Female")] == (1, 1500.0)
    assert {r["year"] for r in analytics.latest_surname_rankings(data["surname_rankings"], data["countries"]).collect()} == {2001}
    assert sorted(r["count_per_m"] for r in analytics.surname_rates(data["surnames"], data["countries"]).filter("country = 'Wales'").collect()) == [500.0, 1500.0]
    assert analytics.forename_rates(data["fact"], *people).count() == len(ROWS)
    totals = {(r["country"], r["gender"]): tuple(r)[2:] for r in analytics.forenames_by_country(data["fact"], *people).collect()}
    assert totals[("United States", "Female")] == (6, 4, 235, 235.0)
    assert sorted(rows(analytics.year_coverage(data["fact"], data["countries"]))) == [("United States", "2000", 2), ("United States", "2001", 6)]
    tops = {(r["top_name"], r["year"], r["gender"]): r["top_name_pct"] for r in analytics.top_name_share(data["rankings"], data["fact"], *people).collect()}
    assert tops == {("Ann", 2000, "Female"): 60.0, ("Bea", 2001, "Female"): 44.4444, ("Max", 2001, "Male"): 71.4286}
    shares = analytics.forename_share_series(data["fact"], *people).collect()
    assert len(shares) == 8 and sum(r["pct_of_year_total"] for r in shares if r["gender"] == "Female" and r["year"] == 2001) == pytest.approx(100, abs=1e-3)
    assert [r["name"] for r in analytics.saved_top_forenames(data["rankings"], *people, top_k=3).collect()] == ["Bea", "Max", "Ann"]
    assert rows(analytics.saved_top_surnames(data["surname_rankings"], data["countries"], max_rank=1)) == [("Ann", "United States", 2000, 60, 1), ("Bea", "United States", 2001, 60, 1), ("Bea", "Wales", 2001, 3, 1)]


PLAIN = {"sum": sum, "avg": statistics.mean, "mean": statistics.mean, "max": max, "min": min, "distinct": lambda v: len(set(v)), "count_distinct": lambda v: len(set(v))}


def test_every_dashboard_metric_equals_plain_python(spark):
    wanted, datasets, expected = metrics.DASHBOARD_METRICS, {}, set()
    for k, (name, asked) in enumerate(wanted.items()):
        columns = sorted({column for _, column in asked})
        values = [("US" if i % 3 else "IE", *[(i * 7 + j * 5 + k) % 11 for j in range(len(columns))]) for i in range(8)]
        placed = k % 2 == 0
        df = spark.createDataFrame(values, "country string, " + ", ".join(f"{c} int" for c in columns))
        datasets[name] = df if placed else df.drop("country")
        for country in ("US", "IE") if placed else (None,):
            own = [v for v in values if country in (None, v[0])]
            expected |= {(name, f"{kind}_{column}", country, round(float(PLAIN[kind]([v[1 + columns.index(column)] for v in own])), 6)) for kind, column in asked}
    got = {(r["dataset"], r["metric"], r["country"], round(r["value"], 6)) for r in metrics.dashboard_metrics(datasets).collect()}
    assert got == expected and len({(d, m) for d, m, *_ in got}) == 43


def test_totals_of_every_level_come_with_the_groups(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 4), ("b", None, 8)], "p string, q string, n int")
    got = {tuple(r) for r in metrics.metric_query(df, ["p", "q"], {"n": ("sum", "n"), "most": ("max", "n")}, totals=True).collect()}
    assert got == {("a", "x", "p,q", 1, 1), ("a", "y", "p,q", 2, 2), ("b", "x", "p,q", 4, 4), ("b", None, "p,q", 8, 8),
                   ("a", None, "p", 3, 2), ("b", None, "p", 12, 8), (None, "x", "q", 5, 4), (None, "y", "q", 2, 2), (None, None, "q", 8, 8), (None, None, "", 15, 8)}
    assert rows(metrics.metric_query(df, ["p"], {"n": ("sum", "n")}, [("q", "in", ["x", "y"]), ("n", ">", 1)], row_limit=1)) == [("a", 2)]


def test_charts(data):
    letters = analytics.letter_distribution(data["fact"], data["countries"])
    matrix = {r["country"]: r for r in metrics.letter_share_matrix(letters).collect()}
    assert matrix["Wales"]["S"] == 69.23 and matrix["Wales"]["Z"] == 0.0
    people = (data["countries"], data["genders"])
    bars = metrics.rank_band_bars(analytics.latest_forename_rankings(data["rankings"], *people), analytics.latest_surname_rankings(data["surname_rankings"], data["countries"]), forename_band=(1, 1))
    assert sorted(rows(bars), key=str) == [("forename", "Bea", "Female", 44.4444), ("forename", "Max", "Male", 71.4286), ("surname", "Ann", None, 17.6471), ("surname", "Cleo", None, 17.6471), ("surname", "Max", None, 29.4118)]


def test_merged_sketches_estimate_distinct_names(spark, data):
    raw = [("ssa", f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i // 100 % 10]}{'efghijklmn'[i // 1000]}", "F", str(i % 3), None, str(2000 + i % 2)) for i in range(9000)]
    raw += [("wales", n, "M", "5", None, "2001") for n in ("Rhys", "RHYS", " rhys", "Huw")]
    rejected_or_not = staging.evaluate_forenames(spark.createDataFrame([(*r, 1, None) for r in raw], "source_id string, name string, sex string, count string, rank string, year string, file_log_id long, _loaded_at timestamp"))
    sketches = analytics.name_sketches(staging.staged_forename_rows(rejected_or_not))
    got = {tuple(r)[:3]: r[3] for r in analytics.approx_unique_names(sketches, data["countries"], data["genders"], 1975).collect()}
    assert got.pop(("Wales", "Male", 2001)) == 2
    assert {k: v == pytest.approx(3000, rel=0.05) for k, v in got.items()} == {("United States", "Female", 2000): True, ("United States", "Female", 2001): True}
    assert analytics.estimate_names(sketches, "iso_alpha2").filter("iso_alpha2 = 'US'").first()[1] == pytest.approx(6000, rel=0.05)


def test_runs_in_the_top_ten(spark):
    ranks = [("Ann", 2000, 3), ("Ann", 2001, 2), ("Ann", 2002, 2), ("Ann", 2003, 11), ("Ann", 2004, 10), ("Bea", 2000, 1), ("Bea", 2002, 1)]
    rankings = spark.createDataFrame([(n, 1, 1, dt.date(y, 1, 1), 5, r) for n, y, r in ranks], FACT + ", rank int")
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in analytics.top_ten_runs(rankings).collect()) == [
        ("Ann", 2000, 2002, 3, 2, 2001, 15), ("Ann", 2004, 2004, 1, 10, 2004, 5), ("Bea", 2000, 2000, 1, 1, 2000, 5), ("Bea", 2002, 2002, 1, 1, 2002, 5)]


def test_printed_ranks_beside_computed_ones(spark, data):
    printed = [("ANN", "=2"), ("Ann", " 02 "), ("bea", "1"), ("Bea", "3"), ("Cleo", "0"), ("Cleo", "2.0"), ("Unknown", "1"), ("Cleo", None)]
    raw = spark.createDataFrame([("ssa", n, "F", "1", r, "2001", 1, None) for n, r in printed], "source_id string, name string, sex string, count string, rank string, year string, file_log_id long, _loaded_at timestamp")
    got = analytics.reconcile_official_ranks(staging.evaluate_forenames(raw), data["rankings"], data["countries"], data["genders"])
    assert sorted(rows(got)) == [("Ann", 1, 1, 2001, 2, [2], True), ("Bea", 1, 1, 2001, 1, [1, 3], False)]
