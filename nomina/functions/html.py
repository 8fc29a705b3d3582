"""HTML entity decoding as an Arrow-batched (pandas) UDF; the worker side needs only the standard library."""

from __future__ import annotations

import html

import pandas as pd


def unescape_series(values: pd.Series) -> pd.Series:
    """Decode HTML entities (named, decimal and hex) in each value; NULL stays NULL."""
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def html_unescape(col):
    """Column of text with HTML entities decoded (&#039; -> ', &amp; -> &)."""
    from pyspark.sql import functions as F

    return F.pandas_udf(unescape_series, "string")(col)
