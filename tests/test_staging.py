from pyspark.sql import functions as F

from nomina.operators import marts, staging
from nomina.operators.rules import reason_by_key

RAW_FORE = "source_id string, name string, sex string, count string, rank string, year string, file_log_id long"
RAW_SUR = "source_id string, name string, count string, rank string, year string, origin string, file_log_id long"


def test_first_failing_rule_wins(spark):
    rows = [
        ("ssa", None, "X", "5", None, "2019", 1),
        ("ssa", "Anne", "f", " 12 ", None, " 2019", 1),
        ("ssa", "Anne", "F", "1e3", None, "2019", 1),
        ("ssa", "Anne", "F", "12", None, "20x1", 1),
        ("cso_boys", "Liam", "M", "", None, " 2019", 1),
        ("cso_boys", "Liam", "M", "", None, "2019", 1),
        ("cso_boys", "Liam", "M", "..", None, "2019", 1),
    ]
    ev = staging.evaluate_forenames(spark.createDataFrame(rows, RAW_FORE))
    reasons = [r[0] for r in ev.select("rejection_reason").collect()]
    assert reasons == [
        "name_null", None, "count_invalid_format", "year_invalid_format", "year_invalid_format", None, "count_invalid_format",
    ]
    staged = staging.stage_forenames(spark.createDataFrame(rows, RAW_FORE)).orderBy("source").collect()
    assert [(r.source, r.name, r.gender_code, r.birth_count, r.year.year) for r in staged] == [
        ("cso", "Liam", "M", 1, 2019), ("ssa", "Anne", "F", 12, 2019),
    ]


def test_surname_policies(spark):
    rows = [
        ("england", "SMITH", "10", None, "2014", None, 1),
        ("england", "Smith", "5", None, "2014", None, 1),
        ("census", "SMITH", "10", None, "2010", None, 1),
        ("census", "Smith", "5", None, "2010", None, 1),
        ("census", "Jones", "0", None, "2010", None, 1),
        ("wales_surnames", "Jones (surname)", "1,234", "3", None, "eaw_top250", 1),
        ("wales_surnames", "Evans (surname)", None, None, None, "welsh", 1),
        ("ni", "St. John", None, None, None, "irish_origin", 1),
        ("cso_surnames", "Murphy", "1", "0", "2020", None, 1),
    ]
    raw = spark.createDataFrame(rows, RAW_SUR)
    rejected = {(r.source_table, r.raw_name): r.rejection_reason for r in staging.reject_surnames(raw).collect()}
    assert rejected == {
        ("census_surnames", "Jones"): "count_not_positive",
        ("wales_surnames", "Jones (surname)"): "count_invalid_format",
        ("ni_surnames", "St. John"): "name_invalid_chars",
    }
    staged = {(r.name, r.country_subdivision or r.iso_alpha2): r["count"] for r in staging.stage_surnames(raw).collect()}
    assert staged == {("Smith", "GB-ENG"): 15, ("Smith", "US"): 10, ("Evans", "GB-WLS"): 1, ("Murphy", "IE"): 1}


def test_accepted_plus_rejected_equals_raw(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_forenames.parquet")
    ev = staging.evaluate_forenames(raw)
    staged = staging.staged_forename_rows(ev).count()
    rejected = staging.rejected_forename_rows(ev).count()
    assert staged + rejected == raw.count()


def test_rank_ties_share_and_leave_gaps(spark):
    fact = spark.createDataFrame(
        [("A", 1, 1, "2020-01-01", 50), ("B", 1, 1, "2020-01-01", 50), ("C", 1, 1, "2020-01-01", 25)],
        "name string, gender_id int, country_id int, year string, count long",
    ).withColumn("year", F.col("year").cast("date"))
    got = [(r.name, r.rank, r.pct_of_year_total) for r in marts.forename_rankings(fact).orderBy("name").collect()]
    assert got == [("A", 1, 40.0), ("B", 1, 40.0), ("C", 3, 20.0)]


def test_place_join_matches_subdivision_or_iso(spark):
    countries = spark.createDataFrame(
        [(1, "US", None), (2, "GB", "GB-ENG"), (3, "GB", "GB-WLS")], "country_id int, iso_alpha2 string, subdivision_code string")
    staged = spark.createDataFrame([("a", "US", None), ("b", "GB", "GB-WLS"), ("c", "GB", None)],
                                   "name string, iso_alpha2 string, country_subdivision string")
    got = sorted((r.name, r.country_id) for r in marts.resolve_country(staged, countries).collect())
    assert got == [("a", 1), ("b", 3)]


def test_sources_with_the_same_rules_share_their_compiled_form(spark):
    rules = staging.forename_rules(*(F.col(c) for c in ("name", "sex", "count", "year")))
    assert str(reason_by_key(F.col("source_id"), rules, "unknown")).count("name_null") == 2  # strict and lenient sources
    rows = spark.createDataFrame([("a", 0), ("b", 0), ("b", 1), ("c", 0), ("d", 0), (None, 0)], "key string, n int")
    shared = [("zero", F.col("n") == 0)]
    reasons = rows.select(reason_by_key(F.col("key"), {"a": shared, "c": [("never", F.col("n") < 0)], "b": shared}, "unknown")).collect()
    assert [r[0] for r in reasons] == ["zero", "zero", None, None, "unknown", "unknown"]
