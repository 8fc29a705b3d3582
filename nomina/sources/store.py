"""Tables that jobs keep for one data folder: plain Parquet folders that Spark writes.

A data folder has tables of its own, so jobs over different folders never touch each other's. Where a
table is split by source or country, a job replaces only the parts that it has new rows for; Spark
moves them in place when all of them are written, so a failed job leaves the old ones readable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nomina.session import warehouse_root

# Parts of a table that a task writes side by side; tables split by source or country have fewer.
OPEN_PARTS = 32
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def parts_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Have tasks keep a file open for each part, so that they needn't hold and sort all their rows to write part after part."""
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, OPEN_PARTS)
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str, area: str = "tables") -> TableStore:
        """The tables kept for a data folder; different areas hold different tables of the same names."""
        folder = base_dir.rstrip("/")
        digest = hashlib.sha256(folder.encode()).hexdigest()[:12]
        return cls(spark, f"{warehouse_root(spark)}/{folder.rsplit('/', 1)[-1]}-{digest}/{area}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The stored table, or None where nothing is stored."""
        if not self._exists(self.path(name)):
            return None
        if schema:
            return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:  # a table split into parts has no file while it has no rows
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def is_complete(self, name: str) -> bool:
        """Whether a job has written the whole table to its end."""
        return self._exists(f"{self.path(name)}/_SUCCESS")

    def _exists(self, path: str) -> bool:
        file = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(file)

    def replace(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace the whole table; returns it as stored."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name, rows.schema)

    def replace_parts(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Replace only the parts that `rows` has rows for; returns the whole table as stored."""
        with parts_side_by_side(self.spark):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name, rows.schema)

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def write_csv(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        """Write rows as CSV files with a header, in a folder for each value of the given columns.

        There may be very many folders, so each task moves its own files in place, not the job all of them at its end.
        """
        writer = rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        writer.partitionBy(*partition_by).csv(self.path(name), header=True, encoding="UTF-8", escape='"')
