"""Jobs over sound bars: cleaning the stored tick history, daily candles and the best trade of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators import bars, correlations, trends
from quotestream.session import run_dir
from quotestream.sinks.files import write_by_day
from quotestream.sources.tables import read_quote_ticks

BAR_COLUMNS = ["tick_id", "symbol", "ts", "open", "high", "low", "close", "volume", "source_file", "arrival_ts"]


def write_clean_history(ticks: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write the sound bars, and the rejected rows with a ``reason``, as tables by UTC day of ``ts``.

    A rerun replaces the days that it writes.
    """
    write_by_day(bars.clean_bars(ticks), out_path, "ts")
    write_by_day(ticks.withColumn("reason", bars.bar_fault()).where(F.col("reason").isNotNull()), quarantine_path, "ts")


def clean_tick_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the stored tick history into a fresh table and read it back."""
    base = run_dir(spark, "clean_tick_history")
    out_path = out_path or f"{base}/bars"
    write_clean_history(read_quote_ticks(spark, tables_dir).select(*BAR_COLUMNS), out_path, f"{base}/quarantine")
    return spark.read.parquet(out_path).select(*BAR_COLUMNS)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.clean_bars(read_quote_ticks(spark, tables_dir).drop("source_file"))


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One open, high, low, close and volume candle per symbol and day."""
    return bars.daily_candles(_bars(spark, tables_dir))


def best_intraday_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most that one purchase and one later sale could have made on each symbol each day."""
    return bars.best_intraday_trade(_bars(spark, tables_dir))


def exponential_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's exponential moving averages over 12 and 26 bars, after every bar."""
    return trends.exponential_averages(_bars(spark, tables_dir))


def moving_average_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade, with its profit, of holding each symbol while it is above the mean of its last 20 bars."""
    return trends.average_trades(_bars(spark, tables_dir))


def price_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely every two symbols move together from day to day, to find pairs to trade and to spread risk."""
    return correlations.price_correlations(daily_candles(spark, tables_dir))


def filled_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A candle per symbol and minute in which the market traded, quiet ones with the last price."""
    return bars.filled_candles(_bars(spark, tables_dir))


def volume_quantiles(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store a summary of volumes per symbol and day, and read usual and extreme volumes per day and month from them.

    A rerun with the same ``out_path`` replaces the days that it writes.
    """
    out_path = out_path or f"{run_dir(spark, 'volume_quantiles')}/summaries"
    summaries = bars.volume_summaries(_bars(spark, tables_dir)).hint("rebalance", "day").write.partitionBy("day")
    summaries.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out_path)
    return bars.volume_quantiles(spark.read.schema("symbol string, n_bars long, volumes binary, day date").parquet(out_path))
