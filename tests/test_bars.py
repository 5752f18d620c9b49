"""Sound bars and their studies against reference SQL, and the quarantine of the rest."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotestream.operators import correlations, trends
from quotestream.operators.bars import clean_bars
from quotestream.plans import bars, bars_sql
from quotestream.sources.tables import read_quote_ticks
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("clean_tick_history", bars_sql.CLEAN_TICK_HISTORY_SQL),
    ("daily_candles", bars_sql.DAILY_CANDLES_SQL),
    ("best_intraday_trade", bars_sql.BEST_INTRADAY_TRADE_SQL),
    ("filled_candles", bars_sql.FILLED_CANDLES_SQL),
    ("moving_average_backtest", bars_sql.MOVING_AVERAGE_BACKTEST_SQL),
    ("price_correlations", bars_sql.PRICE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, sql):
    tables = f"{data_dir}/{scale}"
    actual = getattr(bars, name)(spark, tables).toPandas()
    expected = duck_rows(tables, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, list(expected.columns))


def test_cleaning_keeps_rejects_or_replaces_every_row_and_is_stable(spark, data_dir, scratch_dir):
    ticks = read_quote_ticks(spark, f"{data_dir}/odd").select(*bars.BAR_COLUMNS)
    for _ in range(2):  # a rerun replaces the days it writes
        bars.write_clean_history(ticks, f"{scratch_dir}/bars", f"{scratch_dir}/rejected")
    kept = spark.read.parquet(f"{scratch_dir}/bars").select(*bars.BAR_COLUMNS)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected")
    assert clean_bars(kept).exceptAll(kept).count() == 0 and clean_bars(kept).count() == kept.count()
    assert rejected.where("reason IS NULL").count() == 0
    keys = ticks.exceptAll(rejected.select(*ticks.columns)).select(F.upper(F.trim("symbol")).alias("symbol"), "ts")
    assert keys.distinct().exceptAll(kept.select("symbol", "ts")).count() == 0


@pytest.mark.parametrize("lengths", [(12, 26), (2, 3)])
def test_exponential_averages_equal_a_sequential_loop(spark, data_dir, lengths):
    sound = clean_bars(read_quote_ticks(spark, f"{data_dir}/odd"))
    averages = trends.exponential_averages(sound, lengths)
    now, rows = {}, averages.orderBy("symbol", "ts").collect()
    for r in rows:
        price = float(r.close)
        for n in lengths:
            before = now.get((r.symbol, n), price)
            now[r.symbol, n] = before + 2 / (n + 1) * (price - before)
            assert r[f"ema_{n}"] == pytest.approx(now[r.symbol, n], rel=1e-12)
    assert len(rows) == sound.count()
    busiest = max(Counter(r.symbol for r in rows).values())
    assert busiest > 2 * trends.STRETCH * (max(lengths) + 1), "one symbol spans several stretches"
    assert trends.exponential_averages(sound.limit(0)).count() == 0


def test_trades_do_not_depend_on_stretches(spark, data_dir):
    sound = clean_bars(read_quote_ticks(spark, f"{data_dir}/odd"))
    whole = trends.average_trades(sound, 5).collect()
    assert len(whole) > 100
    for stretch in (6, 50):
        assert Counter(trends.average_trades(sound, 5, stretch).collect()) == Counter(whole)
    assert trends.average_trades(sound.limit(0)).count() == 0


def test_correlations_across_tiles_and_of_constant_returns(spark, monkeypatch):
    start = date(2025, 6, 1)
    closes = {
        "A": [1, 2, 4, 8, 16],  # always doubles
        "B": [10, 11, 10, 12, 9],
        "C": [20, 22, 20, 24, 18],  # moves as B does
        "D": [5, 0, 7, 7, 8],
        "é": [3, 2, 3, 2.5, 3],
    }
    rows = [(s, start + timedelta(i), Decimal(str(c))) for s, own in closes.items() for i, c in enumerate(own)]
    candles = spark.createDataFrame(rows, "symbol string, day date, close decimal(18,4)")
    whole = {(r.symbol_a, r.symbol_b): (r.n_days, r.correlation) for r in correlations.price_correlations(candles).collect()}
    assert len(whole) == 10 and whole["B", "C"] == (4, pytest.approx(1)) and whole["A", "B"] == (4, None) and whole["B", "D"][0] == 3
    monkeypatch.setattr(correlations, "TILE", 2)
    tiled = {(r.symbol_a, r.symbol_b): (r.n_days, r.correlation) for r in correlations.price_correlations(candles).collect()}
    assert tiled == {pair: (n, c if c is None else pytest.approx(c)) for pair, (n, c) in whole.items()}
    assert correlations.price_correlations(candles.limit(0)).count() == 0


def test_volume_quantiles_stay_within_their_error(spark, data_dir, scratch_dir):
    tables, volumes = f"{data_dir}/odd", defaultdict(list)
    for r in clean_bars(read_quote_ticks(spark, tables)).select("symbol", F.to_date("ts").alias("day"), "volume").collect():
        volumes["day", r.day, r.symbol].append(r.volume)
        volumes["month", r.day.replace(day=1), r.symbol].append(r.volume)
    for _ in range(2):  # a rerun replaces the days it writes
        found = bars.volume_quantiles(spark, tables, f"{scratch_dir}/summaries").collect()
    assert len(found) == len(volumes)
    for r in found:
        held = sorted(volumes[r.period, r.period_start, r.symbol])
        assert r.n_bars == len(held)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert value in held
            assert bisect_left(held, value) / len(held) <= q + 0.01 and bisect_right(held, value) / len(held) >= q - 0.01
