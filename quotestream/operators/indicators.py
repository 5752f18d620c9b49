"""Bar changes and the relative strength index (RSI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.aggregates import bar_change_column, gain_loss_totals
from quotestream.schema import DEFAULT_WINDOW, Windowing

RSI_MODES = ("reference", "bounded")


def bar_change(ticks: DataFrame) -> DataFrame:
    """Each bar with both prices, plus ``change = close - open`` as DOUBLE.

    The difference is taken in the price type (exact for DECIMAL prices) and
    converted once.  Other columns pass through unchanged.
    """
    both = ticks.where(F.col("open").isNotNull() & F.col("close").isNotNull())
    return both.withColumn("change", bar_change_column().cast("double"))


def gain_bars(ticks: DataFrame) -> DataFrame:
    """Bars that closed above their open (``change > 0``)."""
    return bar_change(ticks).where(F.col("close") > F.col("open"))


def loss_bars(ticks: DataFrame) -> DataFrame:
    """Bars that closed below their open (``change < 0``); flat bars are in neither set."""
    return bar_change(ticks).where(F.col("close") < F.col("open"))


def reference_rsi_value(gain: Column, loss: Column, n_loss: Column) -> Column:
    """RSI as the original stream job computes it, quirks included.

    A window whose only loss is a single bar keeps that loss negative, since
    the magnitude is taken only when two losses are combined.  RS is
    ``gain / loss`` (0 if ``loss`` were 0) and RSI ``100 - 100 / (1 + RS)``,
    which is -Infinity when ``1 + RS`` is 0.
    """
    signed_loss = F.when(n_loss == 1, -loss).otherwise(loss)
    rs = F.when(signed_loss != 0, gain / signed_loss).otherwise(F.lit(0.0))
    return F.when(rs == -1.0, F.lit(float("-inf"))).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs))


def bounded_rsi_value(gain: Column, loss: Column) -> Column:
    """RSI kept in 0..100: ``100 * gain / (gain + loss)``, null when both are 0.

    The ratio is taken first, so rounding cannot push the result above 100.
    """
    return F.lit(100.0) * F.try_divide(gain, F.when(gain + loss > 0, gain + loss))


def rsi(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW, mode: str = "reference") -> DataFrame:
    """Relative strength index per window and symbol from each bar's own change.

    ``mode="reference"`` keeps only symbols that both gained and lost and
    reproduces the original formula, which leaves 0..100 when there is
    exactly one losing bar.  ``mode="bounded"`` gives every symbol a row,
    100 with only gains, 0 with only losses and null with only flat bars.
    """
    if mode not in RSI_MODES:
        raise ValueError(f"mode must be one of {RSI_MODES}, not {mode!r}")
    if mode == "reference":
        totals = gain_loss_totals(ticks, w, two_sided=True)
        value = reference_rsi_value(F.col("gain"), F.col("loss"), F.col("n_loss"))
    else:
        totals = gain_loss_totals(ticks, w, two_sided=False)
        value = bounded_rsi_value(F.col("gain"), F.col("loss"))
    return totals.select("window", "symbol", value.alias("rsi"))


def rsi_out_of_range(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Windows and symbols whose reference RSI leaves 0..100, with the bounded value beside it.

    Both values come from the same gain/loss aggregation, so no join is needed.
    """
    totals = gain_loss_totals(ticks, w, two_sided=True)
    both = totals.select(
        "window",
        "symbol",
        reference_rsi_value(F.col("gain"), F.col("loss"), F.col("n_loss")).alias("rsi_reference"),
        bounded_rsi_value(F.col("gain"), F.col("loss")).alias("rsi_bounded"),
        "n_loss",
    )
    return both.where((F.col("rsi_reference") < 0) | (F.col("rsi_reference") > 100))


def _at_least(a: Column, b: Column) -> Column:
    """Whether ``a >= b`` for totals of decimal prices, as exact decimals wherever they fit."""
    exact = [c.try_cast("decimal(28,8)") for c in (a, b)]
    return F.coalesce(exact[0] >= exact[1], a >= b)


def rsi_alerts(totals: DataFrame, alerts: DataFrame) -> DataFrame:
    """Windows in which a symbol becomes overbought (RSI 70 or more), oversold (30 or less) or normal again.

    Takes ``window_start, window_end, symbol, gain, loss`` of windows that follow
    those of the ``alerts`` given so far; the last one of a symbol tells its state.
    Symbols start as normal, and a window without a change of price leaves a state as it was.
    """
    gain, loss = F.col("gain"), F.col("loss")
    # An RSI of 70 means that gains are to losses as 7 to 3.
    state = F.when(_at_least(gain * 3, loss * 7), "overbought").when(_at_least(loss * 3, gain * 7), "oversold").otherwise("normal")
    states = totals.where(gain + loss > 0).withColumns({"state": state, "rsi": bounded_rsi_value(gain, loss)})
    known = alerts.groupBy("symbol").agg(F.max_by("state", "window_start").alias("known"))
    before = F.lag("state").over(Window.partitionBy("symbol").orderBy("window_start"))
    states = states.join(known, "symbol", "left").withColumn("previous_state", F.coalesce(before, "known", F.lit("normal")))
    return states.where("state <> previous_state").select("window_start", "window_end", "symbol", "previous_state", "state", "rsi")
