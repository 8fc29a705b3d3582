"""Chart data: named metrics over any analytic result, series, rank bands and matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nomina.plans.analytics import LETTERS

_AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "count_distinct": F.count_distinct,
    "distinct": F.count_distinct,
}

# Metrics of the dashboard's charts: aggregates and columns for each dataset.
DASHBOARD_METRICS = {
    "latest_forename_rankings": [("sum", "count"), ("avg", "rank"), ("avg", "pct_of_year_total")],
    "latest_surname_rankings": [("sum", "count"), ("avg", "rank"), ("avg", "pct_of_year_total")],
    "forename_rates": [("sum", "count"), ("distinct", "name")],
    "surname_rates": [("sum", "count"), ("distinct", "name")],
    "forenames_by_country": [("sum", "row_count"), ("sum", "unique_names"), ("sum", "total_births")],
    "forename_year_coverage": [("sum", "row_count")],
    "surname_year_coverage": [("sum", "row_count")],
    "raw_source_counts": [("max", "row_count")],
    "empty_sources": [("max", "row_count")],
    "name_diversity": [("max", "unique_names"), ("max", "unique_names_per_m"), ("sum", "total_births"), ("avg", "top10_concentration_pct")],
    "gender_neutral_names": [("sum", "male_count"), ("sum", "female_count"), ("sum", "total_count"), ("avg", "pct_of_births"), ("avg", "balance_pct")],
    "cross_country_names": [("max", "avg_pct_of_births")],
    "signature_names": [("max", "local_pct"), ("max", "global_avg_pct"), ("max", "distinctiveness_ratio")],
    "biggest_movers": [("max", "abs_rank_change"), ("avg", "rank_change"), ("sum", "count")],
    "letter_distribution": [("sum", "letter_count"), ("avg", "letter_pct")],
    "source_scorecard": [("max", "row_count"), ("sum", "ingest_success_count"), ("sum", "ingest_fail_count"), ("max", "last_success_rows")],
    "rejected_summary": [("sum", "rejected_count")],
    "forename_share_series": [("sum", "count"), ("avg", "pct_of_year_total")],
    "top_name_share": [("avg", "top_name_pct")],
}

_OPERATORS = {
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<=": lambda c, v: c <= v,
    "<": lambda c, v: c < v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "in": lambda c, v: c.isin(*v),
}


def metric(kind: str, column: str) -> Column:
    """A named aggregate: sum, avg (mean), max, min or count_distinct of a column."""
    try:
        return _AGGREGATES[kind.lower()](F.col(column))
    except KeyError as exc:
        raise ValueError(f"unknown metric {kind!r}") from exc


def metric_query(dataset: DataFrame, dimensions: Sequence[str], metrics: Mapping[str, tuple[str, str]],
                 filters: Sequence[tuple[str, str, object]] = (), row_limit: int | None = None,
                 order_by: Sequence[str] | None = None, totals: bool = False) -> DataFrame:
    """Group a dataset by `dimensions` and evaluate named metrics under simple filters.

    `metrics` maps an output name to (aggregate, column); `filters` are
    (column, operator, value) with operators ==, !=, <, <=, >, >= and in.
    A row limit applies after sorting by the dimensions (or `order_by`). With
    `totals`, every combination of fewer dimensions follows from the same pass:
    `level` names those that a row is grouped by, and the others are NULL.
    """
    rows = dataset
    for column, op, value in filters:
        if op not in _OPERATORS:
            raise ValueError(f"unknown operator {op!r}")
        rows = rows.filter(_OPERATORS[op](F.col(column), value))
    values = [metric(kind, col).alias(name) for name, (kind, col) in metrics.items()]
    if totals and dimensions:
        level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
        out = rows.cube(*dimensions).agg(level.alias("level"), *values)
    else:
        out = rows.groupBy(*dimensions).agg(*values)
    if row_limit is not None:
        out = out.orderBy(*(order_by or dimensions)).limit(row_limit)
    return out


def metric_series(diversity: DataFrame, top_names: DataFrame, shares: DataFrame, male_name: str,
                  female_name: str) -> DataFrame:
    """Five yearly chart series per country, stacked as (series, year, country, value).

    diversity: max unique_names_per_m of female rows; top10_share: max female
    top-ten share; top_name_share: mean female top-name share; male_name_share
    and female_name_share: summed yearly share of the chosen names.
    """
    female = diversity.filter(F.col("gender") == "Female")
    parts = [
        metric_query(female, ["year", "country"], {"value": ("max", "unique_names_per_m")}).withColumn("series", F.lit("diversity")),
        metric_query(female, ["year", "country"], {"value": ("max", "top10_concentration_pct")}).withColumn("series", F.lit("top10_share")),
        metric_query(top_names.filter(F.col("gender") == "Female"), ["year", "country"],
                     {"value": ("avg", "top_name_pct")}).withColumn("series", F.lit("top_name_share")),
        metric_query(shares, ["year", "country"], {"value": ("sum", "pct_of_year_total")},
                     filters=[("name", "==", male_name), ("gender", "==", "Male")]).withColumn("series", F.lit("male_name_share")),
        metric_query(shares, ["year", "country"], {"value": ("sum", "pct_of_year_total")},
                     filters=[("name", "==", female_name), ("gender", "==", "Female")]).withColumn("series", F.lit("female_name_share")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("series", F.col("year").cast("int").alias("year"), "country", F.col("value").cast("double").alias("value"))


def rank_band_bars(latest_forenames: DataFrame, latest_surnames: DataFrame, country: str = "US",
                   forename_band: tuple[int, int] = (1, 10), surname_band: tuple[int, int] = (2, 11)) -> DataFrame:
    """Summed share by name within a rank band of one country's latest rankings.

    The surname band skips rank 1 by default, where a census catch-all row sits.
    """
    fore = metric_query(
        latest_forenames.filter((F.col("country_code") == country) & F.col("rank").between(*forename_band)),
        ["name", "gender"], {"value": ("sum", "pct_of_year_total")},
    ).select(F.lit("forename").alias("kind"), "name", "gender", "value")
    sur = metric_query(
        latest_surnames.filter((F.col("country_code") == country) & F.col("rank").between(*surname_band)),
        ["name"], {"value": ("sum", "pct_of_year_total")},
    ).select(F.lit("surname").alias("kind"), "name", F.lit(None).cast("string").alias("gender"), "value")
    return fore.unionByName(sur)


def pivot_matrix(dataset: DataFrame, rows: str, columns: str, value: str, values: Sequence | None = None,
                 kind: str = "max", fill: object = None) -> DataFrame:
    """A rows x columns matrix of one aggregate; pass `values` to fix the columns and skip a discovery pass."""
    grouped = dataset.groupBy(rows)
    pivoted = grouped.pivot(columns, list(values)) if values is not None else grouped.pivot(columns)
    out = pivoted.agg(metric(kind, value))
    if fill is not None:
        out = out.fillna(fill)
    return out


def letter_share_matrix(letters: DataFrame) -> DataFrame:
    """Country by initial letter A-Z of the largest letter share."""
    out = pivot_matrix(letters, "country", "first_letter", "letter_pct", LETTERS, fill=0.0)
    return out.select("country", *[F.col(c).cast("double").alias(c) for c in LETTERS])


def year_coverage_matrix(coverage: DataFrame) -> DataFrame:
    """Country by year matrix of published forename row counts (zero where a country lacks a year)."""
    return pivot_matrix(coverage, "country", "year", "row_count", kind="sum", fill=0)


def dashboard_metrics(datasets: Mapping[str, DataFrame], metrics: Mapping[str, Sequence[tuple[str, str]]] = DASHBOARD_METRICS) -> DataFrame:
    """All named metrics of all datasets as rows, per country where the dataset has that column."""
    parts = []
    for dataset, wanted in metrics.items():
        rows = datasets[dataset]
        by = [c for c in rows.columns if c == "country"]
        values = metric_query(rows, by, {f"{kind}_{column}": (kind, column) for kind, column in wanted})
        country = F.col("country") if by else F.lit(None).cast("string").alias("country")
        listed = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in values.columns if c not in by]
        parts.append(values.select(F.lit(dataset).alias("dataset"), country, F.inline(F.array(*listed))).select("dataset", "metric", "country", "value"))
    return reduce(DataFrame.unionByName, parts)
