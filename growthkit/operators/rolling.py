"""Trailing means over an ordered series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_mean(
    df: DataFrame, order_col: str, value_col: str, window: int, out_col: str
) -> DataFrame:
    """Mean of ``value_col`` over the current and ``window - 1`` preceding rows.

    Rows, not time, define the window; missing values are skipped and the mean
    is NULL only when every value in the window is missing.  The window has no
    partition key, so it runs in one task: use it on a series that is already
    reduced to one row per period (such as one row per day).
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    w = Window.orderBy(order_col).rowsBetween(1 - window, 0)
    return df.withColumn(out_col, F.avg(F.col(value_col)).over(w))
