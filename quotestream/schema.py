"""Schemas and the window specification shared by all analytics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of a landed feed line: one row per line of an incoming JSON file.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The five measures of one OHLCV bar, in the order the feed's priceData holds them.
MEASURES = ("open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")

# A decoded tick.  Prices may also be DECIMAL(18,4) when exactness matters.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Windowing:
    """A sliding event-time window: ``length`` long, a new one every ``slide``.

    Windows are aligned to the Unix epoch (shifted by ``offset``) and hold rows
    with ``start <= ts < end``, so each row falls in ``length / slide`` windows.
    ``slide == length`` gives tumbling windows.
    """

    length: str = "10 minutes"
    slide: str = "5 minutes"
    offset: str = "0 seconds"


# The feed's own schedule: summarise the last 10 minutes, every 5 minutes.
DEFAULT_WINDOW = Windowing()
SHORT_WINDOW = Windowing("4 minutes", "2 minutes")
TUMBLING_WINDOW = Windowing("5 minutes", "5 minutes")
DAILY_WINDOW = Windowing("1 day", "12 hours")
