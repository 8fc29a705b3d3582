"""The end-to-end load: stage and quarantine every source, gate files, publish marts, check, report.

A run works on the sources whose rows or ledger entries changed since the last one. Their rows are
cleaned and judged once and stored by source. A source whose latest files all fail the gate (verdict 1)
keeps what it has published; the others (0 or 2) replace it. Only the marts of the countries that these
sources cover are built again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from nomina import config
from nomina.operators import ledger, marts, quality, staging
from nomina.plans.model import NameModel
from nomina.session import parts_of
from nomina.sources.store import TableStore

RESULTS = "run_at timestamp, table_name string, rule string, failing_rows long"


class Kind(NamedTuple):
    """What differs between the loads of forenames and of surnames."""

    name: str
    raw: str
    count: str  # the staged count
    staged: Callable
    rejected: Callable
    dedupe: Callable
    rank: Callable


KINDS = (
    Kind("forenames", "raw_forenames", "birth_count", staging.staged_forename_rows, staging.rejected_forename_rows, staging.dedupe_forenames, marts.forename_rankings),
    Kind("surnames", "raw_surnames", "staged_count", staging.staged_surname_rows, staging.rejected_surname_rows, staging.dedupe_surnames, marts.surname_rankings),
)


def current_load_rows(raw: DataFrame, file_log: DataFrame) -> DataFrame:
    """Raw rows from each file's current load: the last success row (by started_at, then id) per source and file."""
    success = file_log.filter(F.col("status") == "success").select("id", "source_id", "filename", "started_at")
    latest = success.groupBy("source_id", "filename").agg(F.max(F.struct("started_at", "id")).alias("_last"))
    current_ids = latest.select(F.col("_last.id").alias("file_log_id"))
    return raw.join(current_ids, "file_log_id", "left_semi")


def without_failed_files(raw: DataFrame, gate: DataFrame) -> DataFrame:
    """Raw rows minus those loaded from files that failed the gate; rows without known lineage stay."""
    failed = gate.filter(~F.col("passed")).select("file_log_id")
    return raw.join(failed, "file_log_id", "left_anti")


def _digest(table: DataFrame, *by: str) -> DataFrame:
    """Rows and a sum of row hashes, which no order of the rows changes."""
    return table.groupBy(*by).agg(F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)"))).alias("digest"))


def source_states(model: NameModel, raw: DataFrame) -> dict[str, str]:
    """For each source with raw rows, a text that changes with its rows, its ledger entries or the dimensions."""
    t = model.tables
    shared = [row["digest"] for table in (t.countries, t.genders) for row in _digest(table).collect()]
    loads = _digest(t.file_log, "source_id").withColumnRenamed("digest", "loads")
    rows = _digest(raw, "source_id").join(loads, "source_id", "left").collect()  # one row a source
    return {r["source_id"]: f"{r['digest']}/{r['loads']}/{shared}/{model.as_of}/{model.min_year}" for r in rows}


def _row_rules(kind: Kind, as_of: str) -> dict[str, Column]:
    """Rules that no accepted row may break."""
    year, latest = F.year("staged_year"), int(as_of[:4])
    rules = {
        "not_null": F.col("staged_name").isNull() | F.col("staged_year").isNull(),
        "not_empty": F.trim("staged_name") == "",
        "positive_count": F.col(kind.count) < (1 if kind.name == "forenames" else 0),
        "future_year": year > latest,
        "year_out_of_range": (year < 1800) | (year > latest + 1),
    }
    if kind.name == "forenames":
        rules["accepted_gender"] = ~F.coalesce(F.col("gender_code").isin("M", "F"), F.lit(False))
    return rules


def _of(sources: Iterable[str]) -> Column:
    return F.col("source_id").isin(*sources)


def stage_sources(model: NameModel, store: TableStore, kind: Kind, sources: Iterable[str]) -> DataFrame:
    """Clean and judge the raw rows of `sources`, replace theirs in the store, and return those of all sources.

    The row rules are counted while the rows are written, and added to the table of results.
    """
    rules, seen = _row_rules(kind, model.as_of), Observation()
    rows = getattr(model, f"evaluated_{kind.name}").filter(_of(sources))
    accepted = F.col("rejection_reason").isNull()
    checked = rows.observe(seen, *[F.count_if(accepted & rule).alias(name) for name, rule in rules.items()])
    stored = store.replace_parts(f"evaluated_{kind.name}", checked, "source_id")
    results = [(dt.datetime.now(dt.timezone.utc), f"staged_{kind.name}", rule, seen.get[rule]) for rule in rules]
    store.append("assertion_results", store.spark.createDataFrame(results, RESULTS).coalesce(1))
    return stored


def refresh_marts(model: NameModel, store: TableStore, kind: Kind, published: DataFrame, sources: Iterable[str]) -> None:
    """Build the fact and the rankings of the countries that `sources` report on, and put them in place.

    A country that has lost all its rows gives no part to put in place; then all countries are built.
    """
    def fact_of(rows: DataFrame) -> DataFrame:
        staged = kind.dedupe(staging.dealt(kind.staged(rows), parts_of(rows)))
        if kind.name == "surnames":
            return marts.surname_fact(staged, model.countries)
        return marts.forename_fact(staged, model.countries, model.genders, model.min_year)

    places = {config.SOURCE_PLACES[s] for s in sources if s in config.SOURCE_PLACES}
    codes = {place.subdivision or place.iso_alpha2 for place in places}
    countries = [r["country_id"] for r in model.countries.collect() if (r["subdivision_code"] or r["iso_alpha2"]) in codes]
    if not countries:
        return
    seen = Observation()
    fact = fact_of(published.filter(_of(s for s, place in config.SOURCE_PLACES.items() if place in places)))
    fact = fact.observe(seen, *[F.count_if(F.col("country_id") == c).alias(str(c)) for c in countries])
    stored = store.replace_parts(kind.name, fact, "country_id")
    empty = [c for c in countries if not seen.get[str(c)]]
    if empty and stored is not None and not stored.filter(F.col("country_id").isin(empty)).isEmpty():
        stored, countries = store.replace(kind.name, fact_of(published), ("country_id",)), None
    if stored is None:
        return
    if countries is None:
        store.replace(f"{kind.name[:-1]}_rankings", kind.rank(stored), ("country_id",))
    else:
        store.replace_parts(f"{kind.name[:-1]}_rankings", kind.rank(stored.filter(F.col("country_id").isin(countries))), "country_id")


def record_gate(store: TableStore, file_log: DataFrame, gate: DataFrame) -> DataFrame:
    """Store where the gate sends each file, with time and reason, and the ledger with failed files marked rejected."""
    routing = store.replace("gate_routing", gate.withColumn("routed_at", F.current_timestamp()))
    failed = routing.filter("NOT passed").select(F.col("file_log_id").alias("id"), F.lit("rejected").alias("_failed")).distinct()
    marked = file_log.join(failed, "id", "left").withColumn("status", F.coalesce("_failed", "status"))
    store.replace("file_log", marked.select(*file_log.columns))
    return routing


def source_report(evaluated: Iterable[DataFrame], gate: DataFrame) -> DataFrame:
    """Per source found in the raw tables: raw, staged and rejected rows, and the gate verdict."""
    rows = reduce(DataFrame.unionByName, [rows.select("source_id", "rejection_reason") for rows in evaluated])
    counts = rows.groupBy("source_id").agg(
        F.count("*").alias("raw_rows"), F.count_if(F.col("rejection_reason").isNull()).alias("staged_rows"),
        F.count("rejection_reason").alias("rejected_rows"))
    verdicts = gate.groupBy("source_id").agg(F.first("source_verdict").cast("int").alias("verdict"))
    return counts.join(verdicts, "source_id", "left").select("source_id", "raw_rows", "staged_rows", "rejected_rows", "verdict")


def _quarantine(evaluated: Iterable[DataFrame]) -> DataFrame:
    parts = [kind.rejected(rows).select(*staging.REJECTED_COLUMNS) for kind, rows in zip(KINDS, evaluated)]
    return reduce(DataFrame.unionByName, parts)


def run_all_sources(model: NameModel, store: TableStore | None = None) -> DataFrame:
    """Stage, quarantine and gate every source, publish the marts of sources that may publish, and report.

    Without a store only the report is made. With one, a source that has not changed since the last run
    is neither cleaned nor written again, and a run over unchanged input writes nothing.
    """
    log = model.tables.file_log
    if store is None:
        evaluated = [model.evaluated_forenames, model.evaluated_surnames]
        return source_report(evaluated, quality.gate_source_files(log, _quarantine(evaluated)))

    known = store.read("source_states")
    before = {(r["kind"], r["source_id"]): r["state"] for r in known.collect()} if known is not None else {}
    now = {(kind.name, s): state for kind in KINDS for s, state in source_states(model, getattr(model.tables, kind.raw)).items()}
    if now == before:
        return store.read("run_report")
    of_kind = lambda keys, kind: sorted(s for k, s in keys if k == kind.name)
    changed = [key for key in now if now[key] != before.get(key)]
    evaluated = []
    for kind in KINDS:
        sources = of_kind(changed, kind)
        name = f"evaluated_{kind.name}"
        rows = stage_sources(model, store, kind, sources) if sources else store.read(name, getattr(model, name).schema)
        evaluated.append((getattr(model, name).limit(0) if rows is None else rows).filter(_of(of_kind(now, kind))))

    gate = record_gate(store, log, quality.gate_source_files(log, _quarantine(evaluated)))
    blocked = {r["source_id"] for r in gate.filter("source_verdict = 1").select("source_id").distinct().collect()}
    for kind, rows in zip(KINDS, evaluated):
        publishing = [s for s in of_kind(changed, kind) if s not in blocked]
        name = f"published_{kind.name}"
        published = store.replace_parts(name, rows.filter(_of(publishing)), "source_id") if publishing else store.read(name, rows.schema)
        gone = of_kind(before.keys() - now.keys(), kind)
        if published is not None and (publishing or gone):
            refresh_marts(model, store, kind, published.filter(_of(of_kind(now, kind))), [*publishing, *gone])
    report = store.replace("run_report", source_report(evaluated, gate))
    states = [(kind, source, state) for (kind, source), state in now.items()]
    store.replace("source_states", store.spark.createDataFrame(states, "kind string, source_id string, state string"))
    return report


def ingest_landing_files(landing: DataFrame, file_log: DataFrame, store: TableStore | None = None, force: bool = False) -> DataFrame:
    """Load the validated CSVs of changed sources; returns a row for each file of these sources.

    With a store, the raw rows of each loaded source take the place of its earlier ones, and the ledger
    gets a row for each file. The ledger comes last: a load that stopped before it is done again in full.
    """
    columns = ["source_id", "filename", "file_hash", "file_size_bytes", "status", "row_count", "forced", "error_message"]
    if store is None:
        return ledger.plan_load(landing, file_log, force).select(*columns)
    started = dt.datetime.now(dt.timezone.utc)
    identity = F.abs(F.xxhash64("source_id", "filename", "file_hash", F.lit(started.isoformat())))
    plan = ledger.plan_load(landing, loaded_ledger(file_log, store), force)
    batch = store.replace("load_batch", plan.withColumns({"started_at": F.lit(started), "id": identity}))
    if not batch.isEmpty():
        rows = ledger.raw_batch_rows(landing, batch.withColumnRenamed("id", "file_log_id")).withColumn("_loaded_at", F.lit(started))
        store.replace_parts("raw_landed", rows, "source_id")
        store.append("file_log_appended", batch.select("id", "started_at", *columns).withColumn("completed_at", F.current_timestamp()))
    return batch.select(*columns)


def loaded_ledger(file_log: DataFrame, store: TableStore) -> DataFrame:
    """The ledger with the rows that loads have added to it."""
    added = store.read("file_log_appended")
    return file_log if added is None else file_log.unionByName(added.select(*file_log.columns))
