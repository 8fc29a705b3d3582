"""Work that must not grow faster than the tables it reads. All rows are made up for the tests."""

import datetime as dt
from unittest.mock import MagicMock

from pyspark.sql import functions as F

from nomina.operators import quality, staging
from nomina.plans.model import in_name_blocks
from nomina.plans.spelling import suggest_repairs
from nomina.session import dealt_by, parts_of
from nomina.sources.store import TableStore


def test_parts_of_a_larger_table_are_no_larger(spark):
    parts = lambda n: dealt_by(spark.range(n), "id", rows_each=50).select(F.spark_partition_id()).distinct().count()
    assert parts(100) <= 4 and parts(1000) == 20


def test_repeated_rows_are_counted_after_they_are_dealt_out(spark):
    rows = spark.createDataFrame([("ssa", "Ann"), ("ssa", "Ann"), ("ssa", "Ann"), ("ssa", None), ("ssa", None), ("ssa", "ann"), ("ons", "Ann")], "source_id string, name string")
    found = quality.duplicate_raw_rows(rows, rows.limit(1))
    assert [tuple(r) for r in found.collect()] == [("ssa", 2, 3)]
    plan = quality.duplicate_raw_rows(rows, rows)._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def _plan(rows):
    return rows._jdf.queryExecution().sparkPlan().toString()


def test_more_rows_are_staged_in_more_parts(spark):
    assert parts_of(spark.range(1000), rows_each=50) == 20 and parts_of(spark.range(1), rows_each=50) == spark.sparkContext.defaultParallelism


def test_forenames_are_grouped_after_they_are_dealt_out(spark):
    rows = [("ssa", "ann", "F", "3", "2001"), ("ssa", "Ann", "F", "5", "2001"), ("cso_girls", "Ann", "f", "", "2001"), ("ons", "Bo", "M", "4", "2002")]
    raw = spark.createDataFrame([(*r, None, None) for r in rows], "source_id string, name string, sex string, count string, year string, rank string, file_log_id long")
    dealt = staging.stage_forenames(raw, parts=3)
    assert sorted(map(str, dealt.collect())) == sorted(map(str, staging.stage_forenames(raw).collect())) and dealt.count() == 3
    assert _plan(dealt).count("REPARTITION_BY_NUM") == 2


def test_surnames_are_grouped_after_they_are_dealt_out(spark):
    rows = [("england", "SMITH", "3", "2014"), ("england", "Smith", "5", "2014"), ("ni", "Smith", None, None), ("census", "Smith", "7", "2010")]
    raw = spark.createDataFrame([(*r, None, None, None) for r in rows], "source_id string, name string, count string, year string, rank string, origin string, file_log_id long")
    dealt = staging.stage_surnames(raw, parts=3)
    assert sorted(map(str, dealt.collect())) == sorted(map(str, staging.stage_surnames(raw).collect()))
    assert sorted(r["count"] for r in dealt.collect()) == [1, 7, 8] and _plan(dealt).count("REPARTITION_BY_NUM") == 2


def test_blocks_are_sorted_once(spark):
    fact = spark.createDataFrame([("Bo", dt.date(2001, 1, 1)), ("Ann", dt.date(2001, 1, 1))], "name string, year date")
    assert "Sort [block#" in _plan(in_name_blocks(fact)) and _plan(in_name_blocks(fact)).count("Sort [") == 1


def test_parts_are_written_without_a_sort(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen, rows = spark.conf.get(setting), [], MagicMock()
    rows.write.mode().option().partitionBy().parquet.side_effect = lambda path: seen.append(int(spark.conf.get(setting)))
    store = TableStore(spark, str(tmp_path))
    store.replace_parts("t", rows, "source_id")
    assert seen[0] >= 13 and spark.conf.get(setting) == before
    stored = store.replace_parts("u", spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "n int, source_id string").coalesce(1), "source_id")
    assert sorted(map(tuple, stored.collect())) == [(1, "a"), (2, "b"), (3, "a")]


def test_tasks_put_their_own_csv_files_in_place(spark, tmp_path):
    rows = MagicMock()
    TableStore(spark, str(tmp_path)).write_csv("t", rows, "path")
    rows.write.mode().option.assert_called_with("mapreduce.fileoutputcommitter.algorithm.version", "2")


def test_rejected_rows_are_judged_once_for_their_repairs(spark):
    rejected = spark.createDataFrame([("Ann4", "name_invalid_chars")], "raw_name string, rejection_reason string")
    found = suggest_repairs(rejected, spark.createDataFrame([("Ann", 3)], "name string, count long"))
    assert [tuple(r) for r in found.collect()] == [("Ann4", 1, "Ann", 3)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("name_invalid_chars") == 1
