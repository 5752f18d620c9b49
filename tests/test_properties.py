"""Properties of the analytics on the stored history, and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotestream.operators import aggregates, indicators, ranking
from quotestream.operators.windows import window_counts
from quotestream.sources.tables import read_quote_ticks
from quotestream.schema import DEFAULT_WINDOW, SHORT_WINDOW


@pytest.fixture(scope="module")
def ticks(spark, data_dir):
    return read_quote_ticks(spark, f"{data_dir}/sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_ignore_row_order_and_partitioning(ticks):
    shuffled = ticks.orderBy(F.rand(11)).repartition(7)
    for analytic in (aggregates.moving_average, ranking.max_profit, ranking.top_volume):
        assert _rows(analytic(shuffled)) == _rows(analytic(ticks))
    ref = indicators.rsi(ticks, mode="reference")
    assert _rows(indicators.rsi(shuffled, mode="reference")) == _rows(ref)


def test_bounded_rsi_stays_within_0_and_100(ticks):
    out = indicators.rsi(ticks, mode="bounded").where(F.col("rsi").isNotNull())
    assert out.count() > 0
    assert out.where((F.col("rsi") < 0) | (F.col("rsi") > 100)).count() == 0


def test_rsi_modes_agree_with_a_gain_and_two_losses(ticks):
    totals = aggregates.gain_loss_totals(ticks).where((F.col("n_gain") >= 1) & (F.col("n_loss") >= 2))
    keys = totals.select("window", "symbol")
    ref = indicators.rsi(ticks, mode="reference").join(keys, ["window", "symbol"]).withColumnRenamed("rsi", "a")
    bounded = indicators.rsi(ticks, mode="bounded").withColumnRenamed("rsi", "b")
    both = ref.join(bounded, ["window", "symbol"])
    assert both.count() == keys.count() > 0
    assert both.where(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


@pytest.mark.parametrize("w", [DEFAULT_WINDOW, SHORT_WINDOW], ids=["10m/5m", "4m/2m"])
def test_each_tick_lands_in_length_over_slide_windows(ticks, w):
    per_window = window_counts(ticks, w).agg(F.sum("n_ticks")).first()[0]
    with_symbol = ticks.where(F.col("symbol").isNotNull()).count()
    assert per_window == 2 * with_symbol


@pytest.mark.parametrize(
    "analytic",
    [aggregates.moving_average, ranking.max_profit, ranking.top_volume, lambda t: indicators.rsi(t, mode="reference")],
    ids=["moving_average", "max_profit", "top_volume", "rsi"],
)
def test_plans_have_no_python_join_or_single_partition(ticks, analytic):
    plan = analytic(ticks)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "Join", "SinglePartition"):
        assert banned not in plan, f"{banned} in plan:\n{plan}"
