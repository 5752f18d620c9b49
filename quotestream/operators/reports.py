"""Per-window text reports and the comma-separated tick export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.text import profit_message, tick_line, volume_message
from quotestream.operators.ranking import max_profit, top_volume
from quotestream.schema import DEFAULT_WINDOW, Windowing


def profit_report(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """One message per window naming the most profitable symbol, or saying none was."""
    return max_profit(ticks, w).select("window", profit_message(F.col("symbol"), F.col("profit"), w.length).alias("message"))


def volume_report(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """One message per window naming the most traded symbol and its total volume."""
    return top_volume(ticks, w).select(
        "window", volume_message(F.col("symbol"), F.col("total_volume")).alias("message")
    )


def format_ticks(ticks: DataFrame) -> DataFrame:
    """Each bar as ``symbol,volume,high,low,close,open`` text; nothing is dropped for nulls."""
    line = tick_line(F.col("symbol"), F.col("volume"), F.col("high"), F.col("low"), F.col("close"), F.col("open"))
    keep = [c for c in ("tick_id",) if c in ticks.columns]
    return ticks.select(*keep, line.alias("line"))
