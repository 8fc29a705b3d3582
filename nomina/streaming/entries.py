"""The user entry snapshot maintained from a stream of change requests.

The stream keeps one small state for each entry: its latest valid update, and whether any request
deleted it. That settles the entry whatever order the requests arrive in, and repeated requests change
nothing. Each micro-batch stores the states of the entries that it touched; the snapshot is what the
latest state of each entry makes of the entries that were there before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nomina.operators import entries as E
from nomina.sources.store import TableStore
from nomina.sources.tables import stream_table


def entry_states(changes: DataFrame) -> DataFrame:
    """For each entry that valid requests create, update or delete: its latest content, and whether it was deleted."""
    valid = E.valid_changes(changes)
    content = F.when(F.col("op") != "delete", F.struct("changed_at", "change_id", *E.ENTRY_COLUMNS[1:]))
    return E.as_entries(valid, "op", "changed_at", "change_id").groupBy("id").agg(
        F.max(content).alias("latest"), F.max(F.col("op") == "delete").alias("deleted"), F.max(F.col("op") == "create").alias("created"))


def maintain_entries(spark: SparkSession, changes: str, store: TableStore, trigger_once: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the table of requests `changes`, a folder that grows or one file.

    With `trigger_once` it ends when all requests that have arrived are processed. A batch that is
    repeated after a stop replaces what it stored before.
    """
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}

    def keep(states: DataFrame, number: int) -> None:
        store.replace_parts("entry_states", states.withColumn("batch", F.lit(number)), "batch")

    states = entry_states(stream_table(spark, changes, **options))
    writer = states.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", store.path("_streams/entries"))
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")).start()


def current_entries(entries: DataFrame, store: TableStore) -> DataFrame:
    """The snapshot `entries` with all requests applied that the stream has processed."""
    states = store.read("entry_states")
    if states is None:
        return entries.select(*E.ENTRY_COLUMNS)
    last = states.groupBy("id").agg(F.max_by(F.struct("latest", "deleted", "created"), "batch").alias("last")).select("id", "last.*")
    present = last.filter("latest IS NOT NULL AND NOT deleted")
    replaced = present.filter("created").unionByName(present.join(entries.select("id"), "id", "left_semi").filter("NOT created"))
    return entries.select(*E.ENTRY_COLUMNS).join(last, "id", "left_anti").unionByName(replaced.select("id", *[f"latest.{c}" for c in E.ENTRY_COLUMNS[1:]]))
