"""How closely the daily returns of every two symbols move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols in a tile; a task correlates two tiles.
TILE = 256


def daily_returns(candles: DataFrame) -> DataFrame:
    """``symbol, day, change``: the close over that of the symbol's day before, less 1.

    A symbol's first day has no row, nor has a day after a close of 0.
    """
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day")).cast("double")
    changes = candles.select("symbol", "day", F.col("close").cast("double").alias("close"), before.alias("before"))
    return changes.where("before <> 0").select("symbol", "day", (F.col("close") / F.col("before") - 1).alias("change"))


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson correlation of two series, or NaN if either never changes."""
    if (x == x[0]).all() or (y == y[0]).all():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    # Scaled first, as squares of very small returns would vanish.
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def _correlate(least_days: int):
    def run(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("symbol", ignore_index=True)
        days, place = np.unique(np.concatenate(series["days"].to_list()), return_inverse=True)
        change = np.zeros((len(series), len(days)))
        there = np.zeros_like(change)
        row = np.repeat(np.arange(len(series)), series["days"].map(len))
        change[row, place], there[row, place] = np.concatenate(series["changes"].to_list()), 1
        # Less its own mean each, which keeps the sums below small.
        shifted = (change - (change.sum(1) / there.sum(1))[:, None]) * there
        a, b = (np.flatnonzero(series["tile"] == k) for k in key)
        n = there[a] @ there[b].T
        sum_a, sum_b = shifted[a] @ there[b].T, there[a] @ shifted[b].T
        square_a, square_b = shifted[a] ** 2 @ there[b].T, there[a] @ (shifted[b] ** 2).T
        with np.errstate(divide="ignore", invalid="ignore"):
            spread_a, spread_b = square_a - sum_a**2 / n, square_b - sum_b**2 / n
            found = (shifted[a] @ shifted[b].T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
        wanted = n >= least_days
        if key[0] == key[1]:
            wanted &= np.triu(np.ones_like(wanted), 1)
        # Where hardly any spread is left, rounding could hide that a series never changes.
        unsure = wanted & ~((spread_a > 1e-4 * square_a) & (spread_b > 1e-4 * square_b) & (spread_a * spread_b > 1e-200))
        for i, j in np.argwhere(unsure):
            both = (there[a[i]] * there[b[j]]).astype(bool)
            found[i, j] = _correlation(change[a[i], both], change[b[j], both])
        i, j = np.nonzero(wanted)
        names = series["symbol"].to_numpy()
        one, other = names[a[i]], names[b[j]]
        pairs = {"symbol_a": np.minimum(one, other), "symbol_b": np.maximum(one, other), "n_days": n[i, j].astype("int64")}
        return pd.DataFrame(pairs | {"correlation": found[i, j]})

    return run


def price_correlations(candles: DataFrame, least_days: int = 3) -> DataFrame:
    """``symbol_a, symbol_b, n_days, correlation`` of every two symbols with returns on ``least_days`` common days or more.

    The correlation is null if either symbol's returns are all equal on those
    days.  Each symbol's returns travel as one row, to the tasks that its tile
    has with each other tile, and tiles are compared by matrix products: no row
    is made for each pair and day.
    """
    returns = daily_returns(candles)
    series = returns.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "change"))).alias("r"))
    # One row per symbol, of which exchanges list some thousands.
    tile = F.floor((F.row_number().over(Window.orderBy("symbol")) - 1) / TILE).cast("int")
    tiles = returns.select("symbol").distinct().withColumn("tile", tile)
    placed = series.join(tiles, "symbol").withColumn("with", F.explode(F.sequence(F.lit(0), tiles.select(F.max("tile")).scalar())))
    placed = placed.select(
        F.least("tile", "with").alias("first"),
        F.greatest("tile", "with").alias("second"),
        "symbol", "tile", F.col("r.day").alias("days"), F.col("r.change").alias("changes"),
    )
    found = placed.groupBy("first", "second").applyInPandas(
        _correlate(least_days), "symbol_a string, symbol_b string, n_days long, correlation double"
    )
    return found.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
