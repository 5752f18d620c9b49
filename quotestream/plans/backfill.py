"""Whole-backlog batch jobs: decode every stored feed file by quote time and write results by day.

Both jobs read all of ``feed_lines`` at once.  Ticks are timed by their
payload timestamp, so nothing is late; repeated lines and files all count.
Results go to Parquet tables partitioned by the UTC date of
``window_start``, written with dynamic partition overwrite, so a rerun
replaces exactly the days it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators.aggregates import symbol_window_summary
from quotestream.operators.ranking import window_leaders
from quotestream.operators.windows import flatten_window
from quotestream.schema import DEFAULT_WINDOW, MEASURES, Windowing
from quotestream.session import run_dir
from quotestream.sinks.files import write_by_day
from quotestream.sources.decode import decode_elements
from quotestream.sources.tables import read_feed_table, table_path

SUMMARY_COLUMNS = ["window_start", "window_end", "symbol", "n_ticks", "sma", "avg_open", "total_volume", "gain", "loss"]
LEADER_COLUMNS = ["window_start", "window_end", "profit_symbol", "profit", "volume_symbol", "total_volume"]


def window_summary_backfill(
    lines: DataFrame, out_path: str, quarantine_path: str, w: Windowing = DEFAULT_WINDOW
) -> None:
    """Decode ``lines`` once; write the per-window symbol measures and the rejected rows.

    Prices are decoded as exact DECIMAL(28,8), so the means do not depend on
    how the backlog is split.  The decoded elements are written to the
    shared folder once and read for both writes.
    """
    elements = decode_elements(
        lines, clock="event", fields=MEASURES, price_type="decimal(28,8)", keep=["file_name", "line_no", "value"]
    )
    elements = elements.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    decoded = run_dir(lines.sparkSession, "decoded_elements")
    elements.write.parquet(decoded)
    elements = lines.sparkSession.read.schema(elements.schema).parquet(decoded)
    rejected = elements.where(F.col("reason").isNotNull())
    rejected.select("file_name", "line_no", "element_no", "value", "reason").write.mode("overwrite").parquet(quarantine_path)
    ticks = elements.where(F.col("reason").isNull()).select("symbol", "ts", *MEASURES)
    summary = flatten_window(symbol_window_summary(ticks, w)).select(*SUMMARY_COLUMNS)
    write_by_day(summary, out_path)


def window_leaders_backfill(lines: DataFrame, out_path: str, w: Windowing = DEFAULT_WINDOW) -> None:
    """Decode ``lines`` once and write each window's most profitable and most traded symbol.

    Profit uses elements valid as full quotes; volume uses every element with
    a valid symbol, priceData and volume, so a bad price does not remove a
    quote from the volume totals.  Both leaders come from one aggregation.
    """
    elements = decode_elements(lines, clock="event", fields=MEASURES, price_type="decimal(28,8)")
    quote_ok = F.col("reason").isNull()
    volume_ok = F.col("volume_reason").isNull()
    ticks = elements.where(quote_ok | volume_ok).select(
        "symbol",
        "ts",
        F.when(quote_ok, F.col("open")).alias("open"),
        F.when(quote_ok, F.col("close")).alias("close"),
        F.when(volume_ok, F.col("volume")).alias("volume"),
    )
    leaders = flatten_window(window_leaders(ticks, w)).select(*LEADER_COLUMNS)
    write_by_day(leaders, out_path)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(tables_dir, "feed_lines"))


def backfill_window_summary(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the summary backfill over the stored feed into fresh tables and read the result back."""
    base = run_dir(spark, "backfill_window_summary")
    out_path = out_path or f"{base}/summary"
    window_summary_backfill(_feed(spark, tables_dir), out_path, f"{base}/quarantine")
    return spark.read.parquet(out_path).select(*SUMMARY_COLUMNS)


def backfill_window_leaders(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the leaders backfill over the stored feed into a fresh table and read the result back."""
    out_path = out_path or f"{run_dir(spark, 'backfill_window_leaders')}/leaders"
    window_leaders_backfill(_feed(spark, tables_dir), out_path)
    return spark.read.parquet(out_path).select(*LEADER_COLUMNS)
