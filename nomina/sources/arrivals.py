"""Deliveries of files that arrive again and again under one path."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nomina.sources import landing as L

RECORD_COLUMNS = ("name", "sex", "count", "rank", "year", "origin")


def file_revisions(arrivals: DataFrame) -> DataFrame:
    """Records that each delivery of a CSV file added to or removed from the delivery before it.

    Each record counts for its own delivery and against the next one, so every file is parsed once and
    all differences come from a single aggregation. Order of records and columns doesn't matter.
    """
    files = arrivals.filter(F.col("path").endswith(".csv"))
    versions = Window.partitionBy("source_id", "path").orderBy("arrived_at", "arrival_id")
    order = files.select("arrival_id", F.lag("arrival_id").over(versions).alias("before"), F.lead("arrival_id").over(versions).alias("after"))
    records = L.csv_records(files, keep=("source_id", "path", "arrival_id")).select(
        "source_id", "path", "arrival_id", *[F.nullif(L.field(c), F.lit("")).alias(c) for c in RECORD_COLUMNS])
    own = F.struct(F.col("arrival_id").alias("version"), F.col("before").alias("previous_id"), F.lit(1).alias("copies"))
    following = F.struct(F.col("after").alias("version"), F.col("arrival_id").alias("previous_id"), F.lit(-1).alias("copies"))
    counted = records.join(order, "arrival_id").select("source_id", "path", *RECORD_COLUMNS, F.inline(F.array(own, following)))
    counted = counted.filter("version IS NOT NULL AND previous_id IS NOT NULL")
    changes = counted.groupBy("source_id", "path", F.col("version").alias("arrival_id"), "previous_id", *RECORD_COLUMNS).agg(F.sum("copies").alias("more"))
    return changes.filter("more <> 0").select(
        "source_id", "path", "arrival_id", "previous_id", F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
        *RECORD_COLUMNS, F.abs("more").alias("copies"))
