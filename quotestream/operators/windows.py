"""Assigning ticks to sliding windows, and presenting window bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.schema import DEFAULT_WINDOW, Windowing


def with_window(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW, time_col: str = "ts") -> DataFrame:
    """Add a ``window`` struct column, one copy of each row per window that holds it.

    ``F.window`` becomes an ``Expand`` inside whole-stage code generation, so the
    copies are made on the fly and never shuffled as raw rows; downstream
    aggregations combine them map-side first.  On a stream with a watermark on
    ``time_col`` the window keeps the watermark, so append mode can close it.
    """
    return ticks.withColumn("window", F.window(time_col, w.length, w.slide, w.offset))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by leading ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def window_counts(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Number of ticks per window and symbol; rows without a symbol are not counted."""
    counted = ticks.where(F.col("symbol").isNotNull()).select("symbol", "ts")
    return (
        with_window(counted, w)
        .groupBy("window", "symbol")
        .agg(F.count(F.lit(1)).alias("n_ticks"))
    )
