"""nomina: a Spark-native engine for name-frequency statistics.

It ingests birth-registration forename counts and surname counts from many
differently shaped national sources, conforms and cleans them, quarantines bad
rows with a reason and lineage, gates files on their reject rate, publishes
fact and ranking tables, and answers lookup and analytic queries over
``(name, gender, country, year, count)``.

Every operator is a DataFrame -> DataFrame (or Column -> Column) function so
that Catalyst plans the whole query; jobs in :mod:`nomina.plans.jobs` bind
them to a directory of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
