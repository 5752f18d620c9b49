"""Per-window, per-symbol measures: means, totals, profit and gain/loss sums.

All of them are one hash aggregation keyed by ``(window, symbol)``: a partial
aggregate runs before the shuffle, so a hot symbol costs one buffer per task
rather than one shuffled row per tick.  Sums over DECIMAL prices are exact and
are converted to DOUBLE only at the end, so results do not depend on row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.operators.windows import with_window
from quotestream.schema import DEFAULT_WINDOW, Windowing


def mean(value: Column) -> Column:
    """Mean as the (exact) sum converted to DOUBLE over the count in DOUBLE; null if no value."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value).cast("double"))


def total(value: Column) -> Column:
    """Sum converted to DOUBLE; null if no value."""
    return F.sum(value).cast("double")


def floored_at_zero(value: Column) -> Column:
    """``value`` if positive, else exactly 0.0 (null stays null)."""
    return F.when(value > 0, value).when(value.isNotNull(), F.lit(0.0))


def bar_change_column() -> Column:
    """A bar's own price change, close minus open, in the price type."""
    return F.col("close") - F.col("open")


def _usable(ticks: DataFrame, *columns: str) -> DataFrame:
    cond = F.col("symbol").isNotNull()
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return ticks.where(cond)


def moving_average(
    ticks: DataFrame, w: Windowing = DEFAULT_WINDOW, price: str = "close", name: str = "sma"
) -> DataFrame:
    """Simple moving average: the mean of ``price`` per window and symbol."""
    rows = _usable(ticks, price).select("symbol", "ts", price)
    return with_window(rows, w).groupBy("window", "symbol").agg(mean(F.col(price)).alias(name))


def trading_volume(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Total traded volume per window and symbol, as DOUBLE."""
    rows = _usable(ticks, "volume").select("symbol", "ts", "volume")
    return with_window(rows, w).groupBy("window", "symbol").agg(total(F.col("volume")).alias("total_volume"))


def open_close_averages(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Mean open and mean close over the same rows, per window and symbol.

    One aggregation gives both means, so no join is needed and no symbol can
    be missing from either side.
    """
    rows = _usable(ticks, "open", "close").select("symbol", "ts", "open", "close")
    return (
        with_window(rows, w)
        .groupBy("window", "symbol")
        .agg(mean(F.col("open")).alias("avg_open"), mean(F.col("close")).alias("avg_close"))
    )


def exact_margin(when: Column | None = None) -> Column:
    """Aggregate: mean of ``close - open`` as a decimal, which orders symbols without rounding noise."""
    change = F.col("close").cast("decimal(28,10)") - F.col("open").cast("decimal(28,10)")
    change = change if when is None else F.when(when, change)
    return F.sum(change).cast("decimal(30,10)") / F.count(change).cast("decimal(18,0)")


def exact_profit(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """``net_profit`` with ``margin``, the same measure as an exact decimal, to rank by."""
    rows = _usable(ticks, "open", "close").select("symbol", "ts", "open", "close")
    means = mean(F.col("close")) - mean(F.col("open"))
    measured = with_window(rows, w).groupBy("window", "symbol").agg(means.alias("profit"), exact_margin().alias("margin"))
    # The exact sign decides: rounding must not turn a flat symbol into a profitable one.
    gained = F.col("margin") > 0
    return measured.select(
        "window",
        "symbol",
        F.when(gained, F.col("profit")).otherwise(F.lit(0.0)).alias("profit"),
        F.when(gained, F.col("margin")).otherwise(F.lit(0).cast("decimal(38,18)")).alias("margin"),
    )


def net_profit(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Mean close minus mean open per window and symbol, floored at zero.

    The floor applies to the difference of means, before any ranking.
    """
    averages = open_close_averages(ticks, w)
    return averages.select(
        "window", "symbol", floored_at_zero(F.col("avg_close") - F.col("avg_open")).alias("profit")
    )


def gain_loss_totals(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW, two_sided: bool = True) -> DataFrame:
    """Sums and counts of rising and falling bars per window and symbol.

    ``gain`` sums the positive changes and ``loss`` the magnitudes of the
    negative ones; flat bars count in neither.  With ``two_sided`` only
    symbols that both rose and fell keep a row, which is what joining the
    gain and loss sides on the symbol gives; otherwise a missing side is 0.
    """
    rows = _usable(ticks, "open", "close").select("symbol", "ts", bar_change_column().alias("change"))
    change = F.col("change")
    totals = (
        with_window(rows, w)
        .groupBy("window", "symbol")
        .agg(
            F.coalesce(total(F.when(change > 0, change)), F.lit(0.0)).alias("gain"),
            F.coalesce(total(F.when(change < 0, -change)), F.lit(0.0)).alias("loss"),
            F.count_if(change > 0).alias("n_gain"),
            F.count_if(change < 0).alias("n_loss"),
        )
    )
    if two_sided:
        totals = totals.where((F.col("n_gain") > 0) & (F.col("n_loss") > 0))
    return totals


def symbol_window_summary(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Every per-symbol measure of the four analytics, in one aggregation.

    Each measure uses only the rows that carry its inputs: ``sma`` the non-null
    closes, ``avg_open`` the non-null opens, ``total_volume`` the non-null
    volumes, and ``gain``/``loss`` the rows with both open and close (0 when
    such rows exist but none moved that way, null when there are none).
    """
    rows = ticks.where(F.col("symbol").isNotNull()).select(
        "symbol", "ts", "open", "close", "volume", bar_change_column().alias("change")
    )
    change = F.col("change")
    has_change = F.count(change) > 0
    return (
        with_window(rows, w)
        .groupBy("window", "symbol")
        .agg(
            F.count(F.lit(1)).alias("n_ticks"),
            mean(F.col("close")).alias("sma"),
            mean(F.col("open")).alias("avg_open"),
            total(F.col("volume")).alias("total_volume"),
            F.when(has_change, F.coalesce(total(F.when(change > 0, change)), F.lit(0.0))).alias("gain"),
            F.when(has_change, F.coalesce(total(F.when(change < 0, -change)), F.lit(0.0))).alias("loss"),
        )
    )


def trading_sessions(ticks: DataFrame, pause: str = DEFAULT_WINDOW.length) -> DataFrame:
    """Stretches in which a symbol was quoted without a break of ``pause`` or more, with their ticks, prices and volume."""
    # Spark joins sessions that only touch, so a tick's session ends just before the pause is full.
    sessions = ticks.groupBy(F.session_window("ts", f"{pause} -1 microseconds").alias("session"), "symbol").agg(
        F.max("ts").alias("session_end"),
        F.count("*").alias("n_ticks"),
        F.min("low").cast("double").alias("low"),
        F.max("high").cast("double").alias("high"),
        total(F.col("volume")).alias("total_volume"),
    )
    return sessions.select("symbol", F.col("session.start").alias("session_start"), "session_end", "n_ticks", "low", "high", "total_volume")
