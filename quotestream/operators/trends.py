"""Moving averages over histories in which one symbol may hold most of the bars, and a trading rule that follows them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.session import shared_dir

#: Bars in a stretch, for each bar of the longest average and one more: what lies further back weighs less than rounding.
STRETCH = 32


def _numbered(bars: DataFrame) -> DataFrame:
    """Bars in order of symbol and time with ``n``, which counts on from bar to bar across all of them.

    The sort spreads a busy symbol over many tasks; each then adds the number of
    bars in the tasks before, of which there is one row each.
    """
    shared_dir(bars.sparkSession)
    placed = bars.select("symbol", "ts", "close").orderBy("symbol", "ts").withColumn("place", F.monotonically_increasing_id())
    placed = placed.checkpoint(eager=True).withColumn("task", F.shiftright("place", 33))
    sizes = placed.groupBy("task").count()
    before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("task", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.col("place") - F.shiftleft("task", 33)
    return placed.join(F.broadcast(sizes), "task").select("symbol", "ts", "close", (within + F.col("before")).alias("n"))


def exponential_averages(bars: DataFrame, lengths: Sequence[int] = (12, 26)) -> DataFrame:
    """``symbol, ts, close`` and, for each length ``n``, ``ema_n`` after that bar.

    The first bar's average is its close; each later one moves by ``2 / (n + 1)``
    of the way to the new close.  Bars are cut into stretches.  Within one, the
    average is a running sum of closes over powers of ``1 - 2 / (n + 1)``, plus what
    is left of the average before the stretch, which the stretch before yields.
    ``bars`` has one row per symbol and ``ts``.
    """
    size = STRETCH * (max(lengths) + 1)
    if min(lengths) < 2 or size * math.log1p(2 / (min(lengths) - 1)) > 600:
        raise ValueError("lengths must be 2 or more and not too far apart")
    rows = _numbered(bars).withColumn("stretch", F.floor(F.col("n") / size))
    order = Window.partitionBy("symbol", "stretch").orderBy("n")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    k = F.row_number().over(order) - 1
    price = F.col("close").cast("double")
    rows = rows.withColumns({"k": k, "price": price, "opening": F.first(price).over(so_far)})
    keep = {n: 1 - 2 / (n + 1) for n in lengths}
    rows = rows.withColumns(
        {f"own_{n}": F.pow(F.lit(d), F.col("k")) * F.sum((1 - d) * F.col("price") * F.pow(F.lit(d), -F.col("k"))).over(so_far) for n, d in keep.items()}
    )
    averages = {n: lambda before, n=n, d=d: F.col(f"own_{n}") + F.pow(F.lit(d), F.col("k") + 1) * before for n, d in keep.items()}
    # A symbol's first stretch starts from its first close; in later ones that start has no weight left at the end.
    ends = rows.groupBy("symbol", (F.col("stretch") + 1).alias("stretch")).agg(
        *[F.max_by(averages[n](F.col("opening")), "k").alias(f"before_{n}") for n in lengths]
    )
    joined = rows.join(ends, ["symbol", "stretch"], "left")
    return joined.select("symbol", "ts", "close", *[averages[n](F.coalesce(f"before_{n}", "opening")).alias(f"ema_{n}") for n in lengths])


def average_trades(bars: DataFrame, length: int = 20, stretch: int = 20_000) -> DataFrame:
    """Every trade of a rule that holds a symbol while its close is above the mean of its last ``length`` closes.

    Gives ``symbol, buy_ts, buy_price, sell_ts, sell_price, profit``; what is still
    held at the end has no sale.  Bars are cut into stretches, each with the few
    bars before it that its first averages need.  A purchase without a sale in its
    stretch is sold at the first turn of a later one.  ``bars`` has one row per
    symbol and ``ts``.
    """
    if not 0 < length < stretch:
        raise ValueError("length must be positive and shorter than a stretch")
    rows = _numbered(bars).withColumn("own", F.floor(F.col("n") / stretch))
    needed_next = F.col("n") % stretch >= stretch - length
    stretches = F.when(needed_next, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))
    rows = rows.withColumn("stretch", F.explode(stretches))
    order = Window.partitionBy("symbol", "stretch").orderBy("n")
    last = order.rowsBetween(1 - length, 0)
    rows = rows.withColumn("above", (F.count("*").over(last) == length) & (F.col("close") * length > F.sum("close").over(last)))
    rows = rows.withColumn("held", F.coalesce(F.lag("above").over(order), F.lit(False)))
    turns = rows.where("stretch = own AND above <> held").select("symbol", "stretch", "n", "above", F.struct("ts", "close").alias("bar"))
    # Purchases and sales take turns, so the next turn after a purchase is its sale.
    firsts = turns.groupBy("symbol", "stretch").agg(F.min_by("bar", "n").alias("first"))
    later = F.lead("first").over(Window.partitionBy("symbol").orderBy("stretch")).alias("later")
    paired = turns.withColumn("next", F.lead("bar").over(order)).join(firsts.select("symbol", "stretch", later), ["symbol", "stretch"])
    trades = paired.where("above").select("symbol", F.col("bar").alias("buy"), F.coalesce("next", "later").alias("sell"))
    prices = [F.col(f"{side}.{c}").alias(f"{side}_{name}") for side in ("buy", "sell") for c, name in (("ts", "ts"), ("close", "price"))]
    return trades.select("symbol", *prices, (F.col("sell.close") - F.col("buy.close")).alias("profit"))
