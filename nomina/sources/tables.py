"""Access to the named Parquet tables of one data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nomina import config
from nomina.session import DIMENSION_BROADCAST_ROWS, bounded_count, broadcast_if_small


def table_path(base_dir: str, name: str) -> str:
    """Where a data directory holds a table: one Parquet file, or a folder of them."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table of a data directory; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a table as a stream of its files, whether it is a folder that grows or a single file."""
    folder, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(spark.read.parquet(path).schema).options(**options)
    return reader.parquet(f"{folder}/[{name[0]}]{name[1:]}")  # a pattern may name a file, a plain path only a folder


COUNTRY_SCHEMA = T.StructType([
    T.StructField("country_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("iso_alpha2", T.StringType()),
    T.StructField("iso_alpha3", T.StringType()),
    T.StructField("subdivision_code", T.StringType()),
    T.StructField("population", T.LongType()),
])
GENDER_SCHEMA = T.StructType([
    T.StructField("gender_id", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
])


class Tables:
    """The raw, ledger and dimension tables of one directory.

    Dimensions are read once per instance and broadcast only after a row-count
    check; fact-sized tables are plain lazy scans.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def has_table(self, name: str) -> bool:
        try:
            self.table(name).schema
        except Exception:
            return False
        return True

    @property
    def raw_forenames(self) -> DataFrame:
        return self.table("raw_forenames")

    @property
    def raw_surnames(self) -> DataFrame:
        return self.table("raw_surnames")

    @property
    def file_log(self) -> DataFrame:
        return self.table("file_log")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def list_pages(self) -> DataFrame:
        return self.table("list_pages")

    @property
    def user_entries(self) -> DataFrame:
        return self.table("user_entries")

    @property
    def entry_changes(self) -> DataFrame:
        return self.table("entry_changes")

    def _dimension(self, name: str, schema: T.StructType, seed) -> DataFrame:
        if self.has_table(name):
            df = self.table(name).select(*schema.fieldNames())
            if bounded_count(df, DIMENSION_BROADCAST_ROWS) > 0:
                return broadcast_if_small(df)
        return self.spark.createDataFrame(list(seed), schema)

    @cached_property
    def countries(self) -> DataFrame:
        """The country dimension, or its seed when the table is missing or empty."""
        return self._dimension("countries", COUNTRY_SCHEMA, config.COUNTRY_SEED)

    @cached_property
    def genders(self) -> DataFrame:
        """The gender dimension, or its seed when the table is missing or empty."""
        return self._dimension("genders", GENDER_SCHEMA, config.GENDER_SEED)
