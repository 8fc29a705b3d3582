"""Relational helpers shared by the analytic queries: labels, latest periods, coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def year_int(col: str = "year") -> Column:
    return F.year(F.col(col)).cast("int")


def with_country_labels(df: DataFrame, countries: DataFrame, name_as: str = "country",
                        code_as: str | None = "country_code", population: bool = False) -> DataFrame:
    """Join the country name (and ISO code, population) on country_id; a broadcast star join."""
    cols = [F.col("country_id"), F.col("name").alias(name_as)]
    if code_as:
        cols.append(F.col("iso_alpha2").alias(code_as))
    if population:
        cols.append(F.col("population"))
    return df.join(countries.select(*cols), "country_id", "inner")


def with_gender_labels(df: DataFrame, genders: DataFrame, label_as: str | None = "gender",
                       code_as: str | None = None) -> DataFrame:
    cols = [F.col("gender_id")]
    if label_as:
        cols.append(F.col("label").alias(label_as))
    if code_as:
        cols.append(F.col("code").alias(code_as))
    return df.join(genders.select(*cols), "gender_id", "inner")


def latest_period(df: DataFrame, keys: Sequence[str], period: str = "year") -> DataFrame:
    """Rows whose period is the latest of their group.

    The per-group maximum is a partial aggregate (one row per group), joined
    back with a left semi join; no window has to gather a whole country.
    """
    latest = df.groupBy(*keys).agg(F.max(period).alias(period))
    return df.join(latest, [*keys, period], "left_semi")


def multi_period_only(df: DataFrame, key: str = "country_id", period: str = "year") -> DataFrame:
    """Rows of groups (countries by default) covering more than one distinct period."""
    covered = df.groupBy(key).agg(F.count_distinct(period).alias("_periods")).filter(F.col("_periods") > 1).select(key)
    return df.join(covered, key, "left_semi")


def previous_in_series(df: DataFrame, keys: Sequence[str], order: str = "year",
                       carry: Sequence[str] = ("rank",)) -> DataFrame:
    """Add prev_<col> for `order` and each carried column: the values of the previous row of the series.

    A series is one name in one place, so a window partition holds at most a
    few hundred years.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    out = df
    for c in [order, *carry]:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def country_matches(code: str | None) -> Column:
    """A country filter: the code matches its ISO code or its subdivision code, so GB matches four."""
    if code is None:
        return F.lit(True)
    return (F.col("iso_alpha2") == code) | (F.col("subdivision_code") == code)
