"""The original schedule: windows cut by wall clock from the job's start.

The original jobs poll the feed folder every 60 s; a file is picked up by
the first poll at or after its arrival.  Every 300 s from the start, a window
covers the files picked up by the polls of the last 600 s, so the first
window fires 300 s after the start, half full.  Files that arrived before
the start are never read.  This replays that schedule over stored lines as a
batch job: the poll that picks up each file becomes its clock, and windows
are aligned to the start instead of the epoch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators.aggregates import symbol_window_summary
from quotestream.operators.windows import flatten_window
from quotestream.schema import MEASURES, Windowing
from quotestream.sources.decode import decode_quotes
from quotestream.sources.tables import read_feed_table, table_path

POLL_SECONDS = 60
WINDOW_SECONDS = 600
SLIDE_SECONDS = 300


def timer_windows(lines: DataFrame, start: datetime) -> DataFrame:
    """Per-symbol window measures on the original wall-clock schedule from ``start``.

    A window ending at ``start + k * 300 s`` holds the files whose poll time
    ``T`` satisfies ``end - 600 s < T <= end``.  Poll times are shifted back
    by one microsecond so that Spark's ``[start, end)`` windows hold exactly
    those files.
    """
    start_us = int(start.timestamp()) * 1_000_000 + start.microsecond
    poll_us = POLL_SECONDS * 1_000_000
    after = F.unix_micros(F.col("arrival_ts")) - F.lit(start_us)
    polls = F.greatest(F.lit(1), F.ceil(after / F.lit(poll_us)))
    poll_time = F.timestamp_micros(F.lit(start_us) + polls * F.lit(poll_us) - F.lit(1))
    seen = lines.where(after >= 0).withColumn("arrival_ts", poll_time)
    offset_us = start_us % (SLIDE_SECONDS * 1_000_000)
    w = Windowing(f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds", f"{offset_us} microseconds")
    ticks = decode_quotes(seen, clock="arrival", fields=MEASURES, price_type="decimal(18,4)")
    return flatten_window(symbol_window_summary(ticks, w))


def reference_timer_windows(spark: SparkSession, tables_dir: str, start: datetime | None = None) -> DataFrame:
    """Replay the wall-clock schedule over the stored feed, starting at the first arrival by default."""
    lines = read_feed_table(spark, table_path(tables_dir, "feed_lines"))
    if start is None:
        start = lines.agg(F.min("arrival_ts")).first()[0]
    return timer_windows(lines, start)
