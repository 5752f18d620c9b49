"""Ordering symbols within a window, and picking each window's leader.

Ties always go to the smallest symbol: Spark compares strings by their UTF-8
bytes, which is code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.aggregates import exact_margin, exact_profit, mean, total, trading_volume
from quotestream.operators.windows import with_window
from quotestream.schema import DEFAULT_WINDOW, Windowing


def rank_symbols(df: DataFrame, measure: str, k: int | None = None, by: str | None = None) -> DataFrame:
    """Add ``rank``: 1 for the largest ``measure`` in each window, ties by symbol.

    The aggregated rows are shuffled by window once.  With ``k`` only the
    top ``k`` are kept, which Spark plans as a partial per-task limit before
    the shuffle.  ``by`` names an exact column to order by in place of the
    measure.  Batch only: streams take ``window_leader``.
    """
    order = Window.partitionBy("window").orderBy(F.col(by or measure).desc(), F.col("symbol").asc())
    ranked = df.withColumn("rank", F.row_number().over(order))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def _best(measure: Column, symbol: Column, value: Column, when: Column | None = None) -> Column:
    # The smallest (-measure, symbol) is the largest measure, ties to the smallest symbol.
    candidate = F.struct((-measure).alias("neg"), symbol.alias("symbol"), value.alias("value"))
    if when is not None:
        candidate = F.when(when, candidate)
    return F.min(candidate)


def window_leader(df: DataFrame, measure: str, by: str | None = None) -> DataFrame:
    """One row per window: the symbol with the largest ``measure`` (or ``by``, an exact form of it) and its value.

    An aggregation rather than a window function, so it is partial before its
    shuffle and also runs on append-mode streams, chained after the
    per-symbol aggregation.
    """
    best = df.groupBy("window").agg(_best(F.col(by or measure), F.col("symbol"), F.col(measure)).alias("best"))
    return best.select("window", F.col("best.symbol").alias("symbol"), F.col("best.value").alias(measure))


def max_profit(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """The most profitable symbol per window, or a null symbol with profit 0 when none gained."""
    leaders = window_leader(exact_profit(ticks, w), "profit", by="margin")
    return leaders.select(
        "window", F.when(F.col("profit") > 0, F.col("symbol")).alias("symbol"), "profit"
    )


def top_volume(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """The most traded symbol per window and its total volume."""
    return window_leader(trading_volume(ticks, w), "total_volume")


def _leader_measures(ticks: DataFrame, w: Windowing) -> DataFrame:
    """Per window and symbol, the profit (over open-and-close rows) and the volume total."""
    rows = ticks.where(F.col("symbol").isNotNull()).select("symbol", "ts", "open", "close", "volume")
    priced = F.col("open").isNotNull() & F.col("close").isNotNull()
    per_symbol = (
        with_window(rows, w)
        .groupBy("window", "symbol")
        .agg(
            mean(F.when(priced, F.col("open"))).alias("avg_open"),
            mean(F.when(priced, F.col("close"))).alias("avg_close"),
            exact_margin(priced).alias("margin"),
            total(F.col("volume")).alias("total_volume"),
        )
    )
    none, gained = F.col("margin").isNull(), F.col("margin") > 0
    return per_symbol.select(
        "window",
        "symbol",
        F.when(gained, F.col("avg_close") - F.col("avg_open")).when(~none, F.lit(0.0)).alias("profit"),
        F.when(none | gained, F.col("margin")).otherwise(F.lit(0).cast("decimal(38,18)")).alias("margin"),
        "total_volume",
    )


def window_leaders(ticks: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Each window's most profitable and most traded symbol, from one pass over the ticks.

    Both leaders are chosen in the same aggregation over the per-symbol
    measures, so no join between the two results is needed.  A side with no
    usable row is null; a best profit of 0 names no symbol.
    """
    measures = _leader_measures(ticks, w)
    profit, volume = F.col("profit"), F.col("total_volume")
    best = (
        measures.groupBy("window")
        .agg(
            _best(F.col("margin"), F.col("symbol"), profit, profit.isNotNull()).alias("p"),
            _best(volume, F.col("symbol"), volume, volume.isNotNull()).alias("v"),
        )
        .where(F.col("p").isNotNull() | F.col("v").isNotNull())
    )
    best_profit = F.col("p.value")
    return best.select(
        "window",
        F.when(best_profit > 0, F.col("p.symbol")).alias("profit_symbol"),
        best_profit.alias("profit"),
        F.col("v.symbol").alias("volume_symbol"),
        F.col("v.value").alias("total_volume"),
    )


def leader_counts(ticks: DataFrame, symbols: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """How many windows each symbol led on volume and on profit.

    Every listed symbol gets a row, zeros included, and so does any other
    spelling that leads a window.  The listing is unioned in and summed rather
    than joined, so its size never matters.
    """
    leaders = window_leaders(ticks, w)
    led = leaders.select(
        F.explode(
            F.array(
                F.struct(F.col("volume_symbol").alias("symbol"), F.lit(1).alias("v"), F.lit(0).alias("p")),
                F.struct(F.col("profit_symbol").alias("symbol"), F.lit(0).alias("v"), F.lit(1).alias("p")),
            )
        ).alias("led")
    ).select("led.*")
    listed = symbols.select("symbol", F.lit(0).alias("v"), F.lit(0).alias("p"))
    return (
        led.where(F.col("symbol").isNotNull())
        .unionByName(listed)
        .groupBy("symbol")
        .agg(F.sum("v").cast("bigint").alias("volume_windows"), F.sum("p").cast("bigint").alias("profit_windows"))
    )
