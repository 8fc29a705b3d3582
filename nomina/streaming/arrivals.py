"""Sources loaded, gated and published as their files arrive in the landing store.

Each micro-batch stores its files, reloads the sources that they change, and publishes from what the
load wrote. Every step can be repeated: a batch is stored under its number, an unchanged source is
known by its content hash, and a finished publication by its input. A restart therefore goes on from
the last committed batch, and the end result does not depend on how the files were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nomina import config
from nomina.operators.quality import latest_batch
from nomina.plans import pipeline
from nomina.plans.model import NameModel
from nomina.sources.store import TableStore
from nomina.sources.tables import Tables, stream_table


class LoadedTables(Tables):
    """The raw tables and the ledger as loads wrote them, and the dimensions of a data directory."""

    def __init__(self, spark: SparkSession, base_dir: str, store: TableStore):
        super().__init__(spark, base_dir)
        self.store = store

    def table(self, name: str) -> DataFrame:
        if name == "file_log":
            return pipeline.loaded_ledger(super().table(name), self.store)
        sources = {"raw_forenames": config.FORENAME_SOURCES, "raw_surnames": config.SURNAME_SOURCES}.get(name)
        if sources is None:
            return super().table(name)
        return self.store.read("raw_landed").filter(F.col("source_id").isin(*sources))


def _newest_files(arrived: DataFrame, number: int) -> DataFrame:
    """The newest content of every file that has arrived for the sources of one batch."""
    sources = arrived.filter(F.col("batch") == number).select("source_id").distinct()
    files = arrived.drop("batch").join(sources, "source_id", "left_semi")
    newest = files.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("last")).select("path", "last.*")
    return files.join(newest, ["path", "modified_at", "file_id"], "left_semi")


def refresh_on_arrival(spark: SparkSession, base_dir: str, store: TableStore, arrivals: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process all files that have arrived since the last run; returns the streaming query.

    `arrivals` is a table with a row for each landed file, as a folder that grows or as one file.
    `base_dir` holds the ledger of earlier loads and the dimensions. A source whose files all fail the
    gate keeps its published rows.
    """
    file_log = Tables(spark, base_dir).file_log
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}

    def refresh(batch: DataFrame, number: int) -> None:
        arrived = store.replace_parts("arrived_files", batch.withColumn("batch", F.lit(number)), "batch")
        if arrived is None:
            return
        pipeline.ingest_landing_files(_newest_files(arrived, number), file_log, store)
        if store.read("raw_landed") is not None:
            model = NameModel(spark, base_dir)
            model.tables = LoadedTables(spark, base_dir, store)
            pipeline.run_all_sources(model, store)

    writer = stream_table(spark, arrivals, **options).writeStream.foreachBatch(refresh)
    return writer.option("checkpointLocation", store.path("_streams/arrivals")).trigger(availableNow=True).start()


def current_files(landing: DataFrame, file_log: DataFrame, store: TableStore) -> DataFrame:
    """Files of the latest successful load of each source that has validated CSV files."""
    sources = landing.filter((F.col("tier") == "validated") & F.col("path").endswith(".csv")).select("source_id").distinct()
    loads = pipeline.loaded_ledger(file_log, store).filter("status = 'success'")
    return latest_batch(loads).join(sources, "source_id", "left_semi").select("source_id", "filename", "file_hash", "file_size_bytes", "row_count")
