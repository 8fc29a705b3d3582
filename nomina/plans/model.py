"""The derived tables of one data directory, shared by queries.

Staged and rejected rows are plans only; but for a count of the raw rows, nothing runs until a caller acts
on them. Facts and rankings are built once for each state of the raw tables and stored, if the model has a
store: the many queries over them then read a small table of names and counts, not the raw texts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nomina import config
from nomina.operators import marts, staging
from nomina.session import parts_of
from nomina.sources.store import TableStore
from nomina.sources.tables import Tables

# Tables that the facts are made from.
_INPUTS = ("raw_forenames", "raw_surnames", "countries", "genders")


def in_name_blocks(fact: DataFrame) -> DataFrame:
    """Order a fact by name and number its partitions, so that a page of names lies in one or two blocks."""
    blocks = fact.repartitionByRange("name").withColumn("block", F.spark_partition_id())
    return blocks.sortWithinPartitions("block", "name")  # the order that a table split by block is written in


def name_trigrams(fact: DataFrame) -> DataFrame:
    """Every three neighbouring letters of the distinct names, in order of these letters."""
    names = fact.select("name").distinct().filter(F.length("name") >= 3)
    starts = F.explode(F.sequence(F.lit(1), F.length(F.lower("name")) - 2)).alias("at")
    found = names.select("name", starts).select(F.lower("name").substr(F.col("at"), F.lit(3)).alias("trigram"), "name").distinct()
    return found.repartitionByRange("trigram").sortWithinPartitions("trigram")


class NameModel:
    def __init__(self, spark: SparkSession, base_dir: str, as_of: str = config.DEFAULT_AS_OF,
                 min_year: int = config.MIN_FORENAME_YEAR, store: TableStore | None = None):
        self.spark = spark
        self.store = store
        self.tables = Tables(spark, base_dir)
        self.as_of = as_of
        self.min_year = min_year

    @property
    def countries(self) -> DataFrame:
        return self.tables.countries

    @property
    def genders(self) -> DataFrame:
        return self.tables.genders

    @cached_property
    def evaluated_forenames(self) -> DataFrame:
        return staging.evaluate_forenames(self.tables.raw_forenames)

    @cached_property
    def evaluated_surnames(self) -> DataFrame:
        return staging.evaluate_surnames(self.tables.raw_surnames, self.as_of)

    @cached_property
    def staged_forenames(self) -> DataFrame:
        return staging.stage_forenames(self.tables.raw_forenames, parts_of(self.tables.raw_forenames))

    @cached_property
    def staged_surnames(self) -> DataFrame:
        return staging.stage_surnames(self.tables.raw_surnames, self.as_of, parts_of(self.tables.raw_surnames))

    @cached_property
    def rejected_forenames(self) -> DataFrame:
        return staging.rejected_forename_rows(self.evaluated_forenames)

    @cached_property
    def rejected_surnames(self) -> DataFrame:
        return staging.rejected_surname_rows(self.evaluated_surnames)

    @cached_property
    def rejected(self) -> DataFrame:
        cols = staging.REJECTED_COLUMNS
        return self.rejected_forenames.select(*cols).unionByName(self.rejected_surnames.select(*cols))

    @cached_property
    def _state(self) -> str:
        """A text that changes with the files of the raw tables, and with the parameters of this model."""
        paths = [self.tables.path(name) for name in _INPUTS if self.tables.has_table(name)]
        files = self.spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")  # reads no content
        total = F.sum(F.xxhash64("path", "length", "modificationTime", F.lit(self.as_of), F.lit(self.min_year)).cast("decimal(38,0)"))
        return files.agg(F.hex(F.xxhash64(total, F.count("*")))).first()[0]

    def _built_once(self, name: str, table: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        if self.store is None:
            return table
        place = f"{name}-{self._state}"
        return self.store.read(place, table.schema) if self.store.is_complete(place) else self.store.replace(place, table, partition_by)

    @cached_property
    def forename_blocks(self) -> DataFrame:
        """The published forename fact in blocks of neighbouring names."""
        fact = marts.forename_fact(self.staged_forenames, self.countries, self.genders, self.min_year)
        return self._built_once("forenames", in_name_blocks(fact), ("block",))

    @cached_property
    def surname_blocks(self) -> DataFrame:
        """The published surname fact in blocks of neighbouring names."""
        return self._built_once("surnames", in_name_blocks(marts.surname_fact(self.staged_surnames, self.countries)), ("block",))

    @cached_property
    def forenames(self) -> DataFrame:
        """The published forename fact."""
        if self.store is None:
            return marts.forename_fact(self.staged_forenames, self.countries, self.genders, self.min_year)
        return self.forename_blocks.drop("block")

    @cached_property
    def surnames(self) -> DataFrame:
        """The published surname fact."""
        if self.store is None:
            return marts.surname_fact(self.staged_surnames, self.countries)
        return self.surname_blocks.drop("block")

    @cached_property
    def forename_trigrams(self) -> DataFrame:
        return self._built_once("forename_trigrams", name_trigrams(self.forenames))

    @cached_property
    def surname_trigrams(self) -> DataFrame:
        return self._built_once("surname_trigrams", name_trigrams(self.surnames))

    @cached_property
    def name_sketches(self) -> DataFrame:
        """Mergeable sketches of the accepted forenames."""
        from nomina.plans.analytics import name_sketches

        return self._built_once("name_sketches", name_sketches(staging.staged_forename_rows(self.evaluated_forenames)))

    @cached_property
    def forename_rankings(self) -> DataFrame:
        return self._built_once("forename_rankings", marts.forename_rankings(self.forenames))

    @cached_property
    def surname_rankings(self) -> DataFrame:
        return self._built_once("surname_rankings", marts.surname_rankings(self.surnames))
