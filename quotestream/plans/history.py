"""Analytics over the stored tick history (``quote_ticks``), one job per result.

Prices are stored as DECIMAL(18,4), so window sums are exact and results do
not depend on how rows are partitioned.  Symbols are compared exactly as
stored: a lower-case or padded spelling is a symbol of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators import aggregates, indicators, ranking, reports
from quotestream.operators.windows import flatten_window, window_counts as count_windows
from quotestream.schema import DAILY_WINDOW, DEFAULT_WINDOW, SHORT_WINDOW, TUMBLING_WINDOW, Windowing
from quotestream.sinks.files import read_text_by_window, write_report as write_report_files, write_results as write_result_files
from quotestream.session import run_dir
from quotestream.sources.tables import read_quote_ticks, read_symbols

TICK_COLUMNS = ["tick_id", "symbol", "ts", "open", "high", "low", "close", "volume"]


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_quote_ticks(spark, tables_dir).select(*TICK_COLUMNS)


def moving_average(spark: SparkSession, tables_dir: str, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Mean close per symbol and 10-minute window sliding every 5 minutes."""
    return flatten_window(aggregates.moving_average(_ticks(spark, tables_dir), w))


def moving_average_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean open per symbol and window."""
    return flatten_window(aggregates.moving_average(_ticks(spark, tables_dir), price="open", name="avg_open"))


def moving_average_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close per symbol over one-day windows sliding every 12 hours."""
    return moving_average(spark, tables_dir, DAILY_WINDOW)


def trading_volume(spark: SparkSession, tables_dir: str, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Total volume per symbol and window."""
    return flatten_window(aggregates.trading_volume(_ticks(spark, tables_dir), w))


def tumbling_trading_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume per symbol over non-overlapping 5-minute windows."""
    return trading_volume(spark, tables_dir, TUMBLING_WINDOW)


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars per symbol and window."""
    return flatten_window(count_windows(_ticks(spark, tables_dir)))


def open_close_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean open and mean close side by side per symbol and window."""
    return flatten_window(aggregates.open_close_averages(_ticks(spark, tables_dir)))


def net_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close minus mean open per symbol and window, floored at zero."""
    return flatten_window(aggregates.net_profit(_ticks(spark, tables_dir)))


def gain_loss_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain and loss sums and counts for symbols that both rose and fell in a window."""
    return flatten_window(aggregates.gain_loss_totals(_ticks(spark, tables_dir), two_sided=True))


def symbol_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All per-symbol measures of the four analytics per window."""
    return flatten_window(aggregates.symbol_window_summary(_ticks(spark, tables_dir)))


def symbol_listing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window measures beside each symbol's issuer, venue and currency, null for spellings that the listing lacks."""
    listing = read_symbols(spark, tables_dir).select("symbol", "issuer", "venue", "currency")
    summary = symbol_window_summary(spark, tables_dir)
    measures = [c for c in summary.columns if c not in ("window_start", "window_end", "symbol")]
    joined = summary.join(listing, "symbol", "left")
    return joined.select("window_start", "window_end", "symbol", "issuer", "venue", "currency", *measures)


def _changes(spark: SparkSession, tables_dir: str, op) -> DataFrame:
    ticks = read_quote_ticks(spark, tables_dir).select("tick_id", "symbol", "ts", "open", "close")
    return op(ticks).select("tick_id", "symbol", "ts", "change")


def bar_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's close minus open."""
    return _changes(spark, tables_dir, indicators.bar_change)


def gain_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that closed above their open."""
    return _changes(spark, tables_dir, indicators.gain_bars)


def loss_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that closed below their open."""
    return _changes(spark, tables_dir, indicators.loss_bars)


def rsi(spark: SparkSession, tables_dir: str, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """RSI per symbol and window as the original job computes it."""
    return flatten_window(indicators.rsi(_ticks(spark, tables_dir), w, mode="reference"))


def rsi_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference RSI over one-day windows sliding every 12 hours."""
    return rsi(spark, tables_dir, DAILY_WINDOW)


def rsi_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSI per symbol and window kept within 0..100."""
    return flatten_window(indicators.rsi(_ticks(spark, tables_dir), mode="bounded"))


def rsi_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose reference RSI leaves 0..100, with the bounded value beside it."""
    return flatten_window(indicators.rsi_out_of_range(_ticks(spark, tables_dir)))


def max_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most profitable symbol per window, or none."""
    return flatten_window(ranking.max_profit(_ticks(spark, tables_dir)))


def top_volume(spark: SparkSession, tables_dir: str, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Most traded symbol per window."""
    return flatten_window(ranking.top_volume(_ticks(spark, tables_dir), w))


def top_volume_short_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most traded symbol per 4-minute window sliding every 2 minutes."""
    return top_volume(spark, tables_dir, SHORT_WINDOW)


def rank_by_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All symbols of each window ranked by floored profit."""
    profits = aggregates.exact_profit(_ticks(spark, tables_dir))
    return flatten_window(ranking.rank_symbols(profits, "profit", by="margin").drop("margin"))


def rank_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All symbols of each window ranked by total volume."""
    volumes = aggregates.trading_volume(_ticks(spark, tables_dir))
    return flatten_window(ranking.rank_symbols(volumes, "total_volume"))


def window_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's most profitable and most traded symbol."""
    return flatten_window(ranking.window_leaders(_ticks(spark, tables_dir)))


def leader_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows led on volume and on profit, per listed or leading symbol."""
    return ranking.leader_counts(_ticks(spark, tables_dir), read_symbols(spark, tables_dir))


def profit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-window profit message."""
    return flatten_window(reports.profit_report(_ticks(spark, tables_dir)))


def volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-window volume message."""
    return flatten_window(reports.volume_report(_ticks(spark, tables_dir)))


def format_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored bar as the original comma-separated tick text."""
    return reports.format_ticks(_ticks(spark, tables_dir))


def write_results(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the moving average as per-window ``(symbol,value)`` folders and read them back.

    ``path`` defaults to a fresh folder under the session's shared checkpoint folder.
    """
    path = path or run_dir(spark, "write_results")
    write_result_files(aggregates.moving_average(_ticks(spark, tables_dir)), path, "sma")
    return read_text_by_window(spark, path, "line")


def write_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the profit report as one single-line file per window and read it back."""
    path = path or run_dir(spark, "write_report")
    write_report_files(reports.profit_report(_ticks(spark, tables_dir)), path)
    return read_text_by_window(spark, path, "message")
