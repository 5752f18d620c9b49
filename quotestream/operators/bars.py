"""Sound one-minute bars from the tick history as delivered, and studies that need them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.time import utc_date
from quotestream.schema import MEASURES

_WHITE_SPACE = " \t\n\x0b\f\r"


def bar_fault() -> Column:
    """Why a bar is unsound, or null: a missing value, or an open or close outside ``low`` to ``high``."""
    missing = F.lit(False)
    for name in ("symbol", *MEASURES):
        missing = missing | F.col(name).isNull()
    inside = F.col("open").between(F.col("low"), F.col("high")) & F.col("close").between(F.col("low"), F.col("high"))
    return F.when(missing, F.lit("missing value")).when(~inside, F.lit("open or close outside low to high"))


def clean_bars(ticks: DataFrame) -> DataFrame:
    """One sound bar per symbol and ``ts``: the one delivered last, by ``arrival_ts`` and then ``tick_id``.

    Symbols are trimmed and in upper case.  Rows that still tie are told apart
    by their values, so the order of the input never matters.
    """
    sound = ticks.where(bar_fault().isNull()).withColumn("symbol", F.upper(F.btrim("symbol", F.lit(_WHITE_SPACE))))
    rest = [c for c in ticks.columns if c not in ("symbol", "ts", "arrival_ts", "tick_id")]
    last = F.max(F.struct("arrival_ts", "tick_id", *rest)).alias("last")
    return sound.groupBy("symbol", "ts").agg(last).select("symbol", "ts", "last.*").select(*ticks.columns)


def daily_candles(bars: DataFrame) -> DataFrame:
    """Open, high, low, close and volume of each symbol and UTC day, from one bar per symbol and ``ts``."""
    return bars.groupBy(utc_date(F.col("ts")).alias("day"), "symbol").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    )


def best_intraday_trade(bars: DataFrame) -> DataFrame:
    """The most profitable purchase and later sale of each symbol and UTC day, at closing prices.

    The best purchase for a sale is the cheapest bar before it.  Ties go to the
    earliest purchase, then to the earliest sale; days without a gain have no row.
    """
    before = Window.partitionBy("day", "symbol").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    closes = bars.select(utc_date(F.col("ts")).alias("day"), "symbol", "ts", "close")
    trades = closes.withColumn("buy", F.min(F.struct("close", "ts")).over(before))
    trades = trades.withColumn("profit", F.col("close") - F.col("buy.close")).where("profit > 0")
    best = F.min(
        F.struct(
            (-F.col("profit")).alias("loss"),
            F.col("buy.ts").alias("buy_ts"),
            F.col("ts").alias("sell_ts"),
            F.col("buy.close").alias("buy_price"),
            F.col("close").alias("sell_price"),
        )
    )
    best = trades.groupBy("day", "symbol").agg(best.alias("t"))
    columns = [F.col(f"t.{c}") for c in ("buy_ts", "buy_price", "sell_ts", "sell_price")]
    return best.select("day", "symbol", *columns, (-F.col("t.loss")).alias("profit"))


def filled_candles(bars: DataFrame, slot: str = "60 seconds") -> DataFrame:
    """A candle per symbol and ``slot`` in which any symbol has a bar, from the symbol's first bar on.

    Slots in which a symbol was quiet repeat its last close, with no volume and
    ``filled`` set.  Each candle is repeated up to the symbol's next one, by the
    slots' numbers; there are only as many slots as the history has minutes.
    """
    start = F.window("ts", slot)["start"].alias("slot_start")
    candles = bars.groupBy("symbol", start).agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
    )
    slots = candles.select("slot_start").distinct().withColumn("n", F.row_number().over(Window.orderBy("slot_start")))
    following = F.lead("n").over(Window.partitionBy("symbol").orderBy("n"))
    numbered = candles.join(slots, "slot_start").withColumn("next", F.coalesce(following, slots.select(F.max("n") + 1).scalar()))
    repeated = numbered.drop("slot_start").withColumn("at", F.explode(F.sequence("n", F.col("next") - 1)))
    quiet = F.col("at") > F.col("n")
    prices = [F.when(quiet, F.col("close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")]
    placed = repeated.select("symbol", F.col("at").alias("n"), *prices, F.when(quiet, 0).otherwise(F.col("volume")).alias("volume"), quiet.alias("filled"))
    return placed.join(slots, "n").select("slot_start", "symbol", "open", "high", "low", "close", "volume", "filled")


#: Accuracy of the volume summaries: ranks are off by less than 0.005.
SUMMARY_SIZE = 1024


def volume_summaries(bars: DataFrame) -> DataFrame:
    """One small summary of the bars' volumes per symbol and UTC day, from which quantiles of any period can be made."""
    day = utc_date(F.col("ts")).alias("day")
    return bars.groupBy(day, "symbol").agg(F.count("*").alias("n_bars"), F.kll_sketch_agg_bigint("volume", SUMMARY_SIZE).alias("volumes"))


def volume_quantiles(summaries: DataFrame) -> DataFrame:
    """Volumes at the quantiles 0.5, 0.9 and 0.99 of each symbol's bars, per day and per month."""
    months = summaries.groupBy(F.trunc("day", "month").alias("period_start"), "symbol").agg(
        F.sum("n_bars").alias("n_bars"), F.kll_merge_agg_bigint("volumes", SUMMARY_SIZE).alias("volumes")
    )
    days = summaries.select(F.col("day").alias("period_start"), "symbol", "n_bars", "volumes")
    periods = days.withColumn("period", F.lit("day")).unionByName(months.withColumn("period", F.lit("month")))
    quantiles = [F.kll_sketch_get_quantile_bigint("volumes", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return periods.select("period", "period_start", "symbol", "n_bars", *quantiles)
