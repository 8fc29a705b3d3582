"""User-submitted name entries: request validation and batch application of change sets.

A change set is applied per entry id in (changed_at, change_id) order. Created
entries get ids of a range of their own; each id's chain of updates and deletes
is resolved with a window over that id only, so no step gathers the whole
change set in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A created entry gets this number plus its change_id, so its id needs no look at other ids and is the
# same whenever the request is applied.
FIRST_CREATED_ID = 1 << 40

ENTRY_COLUMNS = ("id", "name", "name_type", "country_code", "gender_code", "year", "count", "notes")


def entry_rules() -> list[tuple[str, Column]]:
    """Rules for create and update requests, in order."""
    name, name_type, gender, year, count = (F.col(c) for c in ("name", "name_type", "gender_code", "year", "count"))
    return [
        ("name_missing", name.isNull() | (name == "")),
        ("name_too_long", F.char_length(name) > 100),
        ("name_type_invalid", name_type.isNotNull() & ~name_type.isin("forename", "surname")),
        ("gender_invalid", gender.isNotNull() & ~gender.isin("M", "F")),
        ("year_out_of_range", year.isNotNull() & ~year.between(1800, 2100)),
        ("count_negative", count.isNotNull() & (count < 0)),
    ]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (repeated rows are copies)."""
    return changes.dropDuplicates(["change_id"])


def validate_user_entries(changes: DataFrame) -> DataFrame:
    """Each distinct create or update request with its first failing rule (NULL when valid)."""
    from nomina.operators.rules import first_failing

    reqs = distinct_changes(changes).filter(F.col("op").isin("create", "update"))
    reason = first_failing(entry_rules())
    return reqs.select("change_id", "op", reason.alias("reason")).select(
        "change_id", "op", F.col("reason").isNull().alias("valid"), "reason")


def valid_changes(changes: DataFrame) -> DataFrame:
    """Deletions, and the create and update requests that break no rule."""
    from nomina.operators.rules import first_failing

    return changes.filter((F.col("op") == "delete") | (F.col("op").isin("create", "update") & first_failing(entry_rules()).isNull()))


def as_entries(changes: DataFrame, *extra: str) -> DataFrame:
    """Request rows as entry rows with the id that they concern.

    A created entry without a name_type is a forename, and the year is 1 January.
    """
    created = F.col("op") == "create"
    return changes.select(
        F.when(created, F.col("change_id") + FIRST_CREATED_ID).otherwise(F.col("entry_id")).alias("id"), "name",
        F.when(created & F.col("name_type").isNull(), "forename").otherwise(F.col("name_type")).alias("name_type"), "country_code", "gender_code",
        F.when(F.col("year").isNotNull(), F.make_date(F.col("year"), F.lit(1), F.lit(1))).alias("year"), "count", "notes", *extra)


def apply_entry_changes(entries: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a change set to a snapshot; returns (new snapshot, report of skipped requests).

    The report lists not-found updates and deletes and invalid requests by change_id.
    """
    from nomina.operators.rules import first_failing

    distinct = distinct_changes(changes)
    checked = distinct.withColumn("_reason", F.when(F.col("op").isin("create", "update"), first_failing(entry_rules())))
    valid = checked.filter(F.col("_reason").isNull())

    created = as_entries(valid.filter(F.col("op") == "create"))

    # Updates and deletes, per id, in order. An edit applies when the id exists in the snapshot and no
    # earlier applied delete removed it; later edits of a deleted id are not found.
    edits = valid.filter(F.col("op").isin("update", "delete")).withColumn("id", F.col("entry_id"))
    known = entries.select("id", F.lit(True).alias("_exists"))
    ev = edits.join(known, "id", "left")
    step = F.struct("changed_at", "change_id")
    first_delete = F.min(F.when((F.col("op") == "delete") & F.col("_exists"), step)).over(Window.partitionBy("id"))
    ev = ev.withColumn("_applied", F.coalesce(F.col("_exists"), F.lit(False)) & (first_delete.isNull() | (step <= first_delete)))
    latest = Window.partitionBy("id").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    last = ev.filter("_applied").withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
    updated = as_entries(last.filter(F.col("op") == "update"))
    touched = last.select("id")
    snapshot = (entries.select(*ENTRY_COLUMNS).join(touched, "id", "left_anti")
                .unionByName(updated.select(*ENTRY_COLUMNS)).unionByName(created.select(*ENTRY_COLUMNS)))
    report = checked.filter(F.col("_reason").isNotNull()).select("change_id", F.col("_reason").alias("problem")).unionByName(
        ev.filter(~F.col("_applied")).select("change_id", F.lit("not_found").alias("problem")))
    return snapshot.select(*ENTRY_COLUMNS), report
