"""Intermediate tables of a run, written to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nomina.session import checkpoint_dir

# A table is broadcast only when it is known to hold at most this many 8-byte keys.
BROADCAST_KEYS = 1_000_000


class Scratch:
    """A new folder under the shared checkpoint folder; each saved table cuts the lineage before it.

    A lost executor costs only the tasks that it ran: what was saved is read again.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        shared = checkpoint_dir(spark)
        if not shared:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        self.spark = spark
        self.path = f"{shared.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._saved: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` and return the stored table."""
        df.write.parquet(f"{self.path}/{name}")
        self._saved.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this object saved and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for name in self._saved & set(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._saved.discard(name)


def broadcast_keys(stored: DataFrame) -> DataFrame:
    """Hint a broadcast for a stored table of keys that is small enough, whatever the planner guesses."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_KEYS else stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Text and label of about `most` documents at most, chosen by a hash of doc_id.

    Documents without a text or with a null label are left out. The chosen ids are bounded by `most`
    and broadcast, so the texts stay where they are.
    """
    labels = labels.where(F.col(label).isNotNull())
    share = min(1.0, most / max(1, labels.count()))
    # Evenly spread from 0 to 2^20, in steps so fine that no share rounds to nothing.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) + F.shiftrightunsigned(F.xxhash64("doc_id"), 20) / float(1 << 44)
    chosen = labels.where(place < share * (1 << 20)).select("doc_id", label)
    rows = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("string"))
    return rows.join(F.broadcast(chosen), "doc_id").select("text", label)
