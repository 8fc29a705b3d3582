from pyspark.sql import functions as F

from nomina.functions import clean_name, exact_round, folded_initial, is_valid_name, title_case_words


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_clean_name_examples(spark):
    raw = [" o'leary ", "SMITH-JONES", "a j", "MCDONALD", "mcneill", "mcallister", "éabha", "mackayla", "\tanne"]
    assert _one(spark, raw, clean_name) == [
        "O'Leary", "Smith-Jones", "A.J.", "McDonald", "McNeill", "Mcallister", "Éabha", "MacKayla", "\tAnne",
    ]


def test_clean_name_is_idempotent_on_ascii(spark):
    raw = ["o'brien", "mary-jane", "a b c", "mcgregor", "van der berg"]
    once = _one(spark, raw, clean_name)
    assert _one(spark, once, clean_name) == once


def test_name_checks(spark):
    names = ["Seán", "J4ck", "D’Arcy", "St. John", " ", "Anne\n"]
    assert _one(spark, names, lambda c: is_valid_name(F.trim(c))) == [True, False, False, True, False, False]
    assert _one(spark, names, lambda c: is_valid_name(F.trim(c), allow_stops=False)) == [True, False, False, False, False, False]


def test_census_title_case_splits_on_digits(spark):
    assert _one(spark, ["SMITH", "o'brien", "2nd"], title_case_words) == ["Smith", "O'Brien", "2Nd"]


def test_folded_initial(spark):
    assert _one(spark, ["Émile", "Łukasz", "Øyvind", "ßara", "Zoe", "1abc"], folded_initial) == ["E", "L", "O", "S", "Z", "1"]


def test_exact_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8, 0), (-1, 8, 0), (1, 3, 0), (5, 0, 0), (50, 125, 0)], "n long, d long, k int")
    got = [r[0] for r in df.select(exact_round(F.col("n"), F.col("d"), 2, shift=0)).collect()]
    assert got == [0.13, -0.13, 0.33, None, 0.4]
