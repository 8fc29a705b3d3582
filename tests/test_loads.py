"""Loads and publishing runs replace what changed and nothing else. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nomina.operators.entries import apply_entry_changes
from nomina.plans import jobs, pipeline
from nomina.plans.model import NameModel
from nomina.sources.store import TableStore
from nomina.streaming import arrivals
from nomina.streaming.entries import current_entries, maintain_entries

LANDING = "file_id long, source_id string, path string, tier string, modified_at timestamp, size_bytes long, content binary"
LOG = "id long, source_id string, filename string, file_hash string, file_size_bytes long, status string, row_count long, error_message string, forced boolean, started_at timestamp, completed_at timestamp"
FORENAMES = "source_id string, name string, sex string, count string, rank string, year string, file_log_id long, _loaded_at timestamp"
SURNAMES = "source_id string, name string, count string, rank string, year string, origin string, file_log_id long, _loaded_at timestamp"


def landed(number, source, name, content, tier="validated"):
    return (number, source, f"landing/{source}/{tier}/{name}", tier, dt.datetime(2024, 1, 1), len(content), content)


def log_row(number, source, rows, status="success"):
    return (number, source, f"{number}.csv", "x", 1, status, rows, None, False, dt.datetime(2024, 1, number), None)


def data_folder(spark, path, forenames, surnames=(), log=()):
    """A data directory with the given (source, name, sex, count, year, file) and (source, name, count, year, file) rows."""
    tables = {
        "raw_forenames": ([(s, n, x, c, None, y, f, None) for s, n, x, c, y, f in forenames], FORENAMES),
        "raw_surnames": ([(s, n, c, None, y, None, f, None) for s, n, c, y, f in surnames], SURNAMES),
        "file_log": (list(log), LOG),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return str(path)


def files_of(store, table):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(store.path(table)) for f in names if f.endswith(".parquet")}


def run(spark, folder, store):
    return {r["source_id"]: tuple(r)[1:] for r in pipeline.run_all_sources(NameModel(spark, folder), store).collect()}


def mart(store, name="forename_rankings"):
    return sorted((r["name"], r["country_id"], r["year"].year, r["count"], r["rank"], r["pct_of_year_total"]) for r in store.read(name).collect())


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


US = [("ssa", "ANN", "F", "30", "2000", 1), ("ssa", "Bea", "F", "10", "2000", 1)]
IRISH = [("cso_girls", "Aoife", "F", "5", "2000", 2), ("cso_boys", "Sean", "M", "7", "2000", 3)]


def test_a_changed_source_gives_the_marts_of_a_full_run_and_leaves_other_countries_alone(spark, store, tmp_path):
    surnames = [("england", "Smith", "5", "2014", 4), ("england", "SMITH", "2", "2014", 4), ("census", "Jones", "7", "2010", 5)]
    folder = data_folder(spark, tmp_path / "in", US + IRISH, surnames)
    assert run(spark, folder, store)["ssa"] == (2, 2, 0, None)
    assert mart(store) == [("Ann", 1, 2000, 30, 1, 75.0), ("Aoife", 6, 2000, 5, 1, 100.0), ("Bea", 1, 2000, 10, 2, 25.0), ("Sean", 6, 2000, 7, 1, 100.0)]
    assert mart(store, "surname_rankings") == [("Jones", 1, 2010, 7, 1, 100.0), ("Smith", 2, 2014, 7, 1, 100.0)]
    before = {t: files_of(store, t) for t in ("evaluated_forenames", "published_forenames", "forenames", "forename_rankings", "surnames")}

    data_folder(spark, folder, US + IRISH + [("cso_girls", "Aoife", "F", "9", "2000", 2), ("cso_girls", "4", "F", "9", "2000", 2)], surnames)
    assert run(spark, folder, store)["cso_girls"] == (3, 2, 1, None)
    fresh = TableStore(spark, str(tmp_path / "fresh"))
    run(spark, folder, fresh)
    assert mart(store) == mart(fresh) and ("Aoife", 6, 2000, 9, 1, 100.0) in mart(store)
    for table, old in before.items():
        new = files_of(store, table)
        changed = {f.split(table)[1].split("/")[1] for f in old.keys() ^ new.keys()}
        assert changed == {"surnames": set(), "evaluated_forenames": {"source_id=cso_girls"}, "published_forenames": {"source_id=cso_girls"}}.get(table, {"country_id=6"})
        assert all(new[f] == time for f, time in old.items() if f in new)


def test_a_run_over_unchanged_input_writes_nothing(spark, store, tmp_path):
    folder = data_folder(spark, tmp_path / "in", US)
    first = run(spark, folder, store)
    before = files_of(store, "")
    assert run(spark, folder, store) == first and files_of(store, "") == before


def test_lost_sources_leave_the_marts(spark, store, tmp_path):
    folder = data_folder(spark, tmp_path / "in", US + IRISH)
    run(spark, folder, store)
    data_folder(spark, folder, US + IRISH[1:])  # one of two Irish sources
    assert "cso_girls" not in run(spark, folder, store)
    assert {r[0] for r in mart(store)} == {"Ann", "Bea", "Sean"}
    data_folder(spark, folder, US)  # the last one of a country
    run(spark, folder, store)
    assert {r[0] for r in mart(store)} == {"Ann", "Bea"} == {r["name"] for r in store.read("forenames").collect()}
    data_folder(spark, folder, [("ssa", "4", "F", "1", "2000", 1)])  # no valid row is left
    assert run(spark, folder, store) == {"ssa": (1, 0, 1, None)}
    assert store.read("forenames") is None


def test_a_source_whose_files_all_fail_keeps_its_marts(spark, store, tmp_path):
    folder = data_folder(spark, tmp_path / "in", US + IRISH, log=[log_row(1, "ssa", 2), log_row(2, "cso_girls", 1)])
    assert run(spark, folder, store)["ssa"] == (2, 2, 0, 0)
    before = mart(store)
    bad = [("ssa", "Cleo", "F", "1", "2000", 3), ("ssa", "4", "F", "1", "2000", 3)]
    data_folder(spark, folder, bad + IRISH, log=[log_row(1, "ssa", 2), log_row(2, "cso_girls", 1), log_row(3, "ssa", 2)])
    assert run(spark, folder, store)["ssa"] == (2, 1, 1, 1)
    assert mart(store) == before
    assert {r["id"]: r["status"] for r in store.read("file_log").collect()} == {1: "success", 2: "success", 3: "rejected"}
    routes = {r["file_log_id"]: (r["tier"], r["reason"]) for r in store.read("gate_routing").collect()}
    assert routes == {2: ("done", None), 3: ("rejected", "1/2 rows rejected (50.0% > 1%)")}


def test_folders_keep_their_own_loads_and_marts(spark, tmp_path):
    one, other = data_folder(spark, tmp_path / "a" / "in", US + IRISH), data_folder(spark, tmp_path / "b" / "in", US[:1])
    published = lambda folder: {r["name"] for r in TableStore.of(spark, folder, "published").read("forenames").collect()}
    for folder in (one, other, one):
        jobs.run_all_sources(spark, folder)
    assert published(one) == {"Ann", "Bea", "Aoife", "Sean"} and published(other) == {"Ann"}
    files = spark.createDataFrame([landed(1, "england", "a.csv", b"name,count,year\nSmith,5,2014\n")], LANDING)
    for folder in (one, other):
        files.write.parquet(f"{folder}/landing_files.parquet")
        assert [(r["filename"], r["row_count"]) for r in jobs.ingest_landing_files(spark, folder).collect()] == [("a.csv", 1)]
        assert jobs.ingest_landing_files(spark, folder).count() == 0


def test_row_rules_are_counted_while_rows_are_written(spark, store, tmp_path):
    rows = [("ssa", "Ann", "F", "5", "2029", 1), ("ons", "Bo", "M", "-2", "2001", 1), ("ons", "Cy", "M", "3", "2001", 1)]
    run(spark, data_folder(spark, tmp_path / "in", rows, [("england", "Smith", "-5", "2014", 1)]), store)
    failed = {(r["table_name"], r["rule"]): r["failing_rows"] for r in store.read("assertion_results").filter("failing_rows > 0").collect()}
    assert failed == {("staged_forenames", "future_year"): 1, ("staged_forenames", "year_out_of_range"): 1, ("staged_forenames", "positive_count"): 1, ("staged_surnames", "positive_count"): 1}


def test_a_load_replaces_only_its_sources_and_adds_to_the_ledger(spark, store):
    log = spark.createDataFrame([], LOG)
    england, census = landed(1, "england", "a.csv", b"name,count,year\nSmith,5,2014\n"), landed(2, "census", "b.csv", b"name,count,year\nJones,7,2010\n")
    changed = landed(1, "england", "a.csv", b'count,name,extra,year\n6,"Smith, J",x,2014\n\n,Brown,y,2014\n')
    seen = []
    for files in ([england, census], [england, census], [changed, census]):
        loaded = pipeline.ingest_landing_files(spark.createDataFrame(files, LANDING), log, store).collect()
        seen.append((sorted(r["source_id"] for r in loaded), store.read("file_log_appended").count(), {f for f in files_of(store, "raw_landed") if "=census" in f}))
    assert [s[:2] for s in seen] == [(["census", "england"], 2), ([], 2), (["england"], 3)]
    assert seen[0][2] == seen[1][2] == seen[2][2] != set()
    ids = {r["source_id"]: r["id"] for r in store.read("file_log_appended").orderBy("started_at").collect()}
    rows = {(r["source_id"], r["name"], r["count"], r["year"], r["file_log_id"]) for r in store.read("raw_landed").collect()}
    assert rows == {("england", "Smith, J", "6", "2014", ids["england"]), ("england", "Brown", None, "2014", ids["england"]), ("census", "Jones", "7", "2010", ids["census"])}


def test_a_load_without_records_fails_and_keeps_the_rows_before(spark, store):
    log = spark.createDataFrame([], LOG)
    load = lambda content: pipeline.ingest_landing_files(spark.createDataFrame([landed(1, "england", "a.csv", content)], LANDING), log, store).collect()
    load(b"name,count,year\nSmith,5,2014\n")
    failed = load(b"name,count,year\n\n")
    assert [(r["status"], r["row_count"]) for r in failed] == [("failed", 0)] and failed[0]["error_message"]
    assert [r["name"] for r in store.read("raw_landed").collect()] == ["Smith"]


@pytest.mark.parametrize("as_folder", [True, False])
def test_entry_stream_equals_one_batch(spark, small_dir, store, tmp_path, as_folder):
    entries, changes = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("user_entries", "entry_changes"))
    path = f"{small_dir}/entry_changes.parquet"
    if as_folder:
        path = str(tmp_path / "changes")
        changes.union(changes.limit(40)).repartition(3).write.parquet(path)
    for _ in range(2):  # a restart has nothing left to do
        maintain_entries(spark, path, store, max_files_per_trigger=1).awaitTermination()
    got, expected = current_entries(entries, store), apply_entry_changes(entries, changes)[0]
    assert store.read("entry_states").select("batch").distinct().count() == (3 if as_folder else 1)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_a_late_request_touches_only_its_entry(spark, store, tmp_path):
    schema = "change_id long, op string, entry_id long, name string, name_type string, country_code string, gender_code string, year int, count long, notes string, changed_at timestamp"
    entries = spark.createDataFrame([(i, n, "forename", None, None, None, 1, None) for i, n in enumerate("abcd")], "id long, name string, name_type string, country_code string, gender_code string, year date, count long, notes string")
    change = lambda number, op, entry, name, day: (number, op, entry, name, None, None, None, None, 2, None, dt.datetime(2024, 1, day))
    path, seen = str(tmp_path / "changes"), []
    for batch in ([change(1, "update", 0, "x", 9), change(2, "delete", 1, None, 5), change(3, "create", None, "new", 5)],
                  [change(4, "update", 0, "late", 3), change(5, "update", 9, "unknown", 3), change(6, "update", 2, "", 3)],
                  [change(7, "update", 1, "too late", 8)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(path)
        maintain_entries(spark, path, store).awaitTermination()
        seen.append(sorted(r["name"] for r in current_entries(entries, store).collect()))
    assert seen == [["c", "d", "new", "x"]] * 3
    assert sorted((r["batch"], r["id"]) for r in store.read("entry_states").filter("batch > 0").collect()) == [(1, 0), (1, 9), (2, 1)]


def test_arrivals_end_in_the_same_state_in_any_batches(spark, store, tmp_path):
    base = data_folder(spark, tmp_path / "base", [])
    first = [landed(1, "england", "a.csv", b"name,count,year\nSmith,5,2014\n"), landed(2, "census", "b.csv", b"name,count,year\nJones,7,2010\n")]
    second = [landed(3, "england", "c.csv", b"name,count,year\nBrown,2,2014\nGreen,2,2014\n")]
    folder, log = str(tmp_path / "in"), spark.createDataFrame([], LOG)
    for files in (first, second, []):
        if files:
            spark.createDataFrame(files, LANDING).coalesce(1).write.mode("append").parquet(folder)
        arrivals.refresh_on_arrival(spark, base, store, folder).awaitTermination()
    got = arrivals.current_files(spark.createDataFrame(first + second, LANDING), log, store).collect()
    assert {(r["source_id"], r["filename"], r["row_count"]) for r in got} == {("england", "a.csv", 1), ("england", "c.csv", 2), ("census", "b.csv", 1)}
    assert store.read("file_log_appended").count() == 4  # census once, england once and then both of its files
    assert {r["name"] for r in store.read("surnames").collect()} == {"Smith", "Brown", "Green", "Jones"}


def test_facts_are_built_again_only_when_the_tables_change(spark, store, tmp_path):
    folder = data_folder(spark, tmp_path / "in", US)
    names = lambda: {r["name"] for r in NameModel(spark, folder, store=store).forename_rankings.collect()}
    assert names() == {"Ann", "Bea"}
    before = files_of(store, "")
    assert names() == {"Ann", "Bea"} and files_of(store, "") == before
    data_folder(spark, folder, US + IRISH)
    assert names() == {"Ann", "Bea", "Aoife", "Sean"}


def test_staging_stores_what_it_accepts_and_rejects(spark, tmp_path):
    folder = data_folder(spark, tmp_path / "in", US + [("ssa", "4", "F", "1", "2000", 1)], [("census", "Jones", "x", "2010", 5)])
    assert jobs.stage_forenames(spark, folder).count() == 2 and jobs.stage_surnames(spark, folder).count() == 0
    stored = TableStore.of(spark, folder)
    assert stored.read("staged_forenames").count() == 2 and stored.read("staged_surnames").count() == 0
    assert [r["rejection_reason"] for n in ("forenames", "surnames") for r in stored.read(f"rejected_{n}").collect()] == ["name_invalid_chars", "count_invalid_format"]
    assert stored.read("staged_forenames").filter(F.col("name").isNull()).isEmpty()
