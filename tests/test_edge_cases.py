"""RSI branches, leader ties, the no-profit case, clamping and window bounds, on built ticks."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest

from quotestream.operators import indicators, ranking, reports
from quotestream.operators.windows import flatten_window, window_counts

TICKS = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"
DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _at(hh, mm, ss=0):
    return DAY.replace(hour=hh, minute=mm, second=ss)


def _ticks(spark, rows):
    return spark.createDataFrame(
        [(s, t, o, max(o, c), min(o, c), c, v) for s, t, o, c, v in rows], TICKS
    )


CHANGES = {
    "MIX": [3, -1, -2, 6],
    "ONE_HI": [3, -1],
    "ONE_LO": [1, -3],
    "ONE_EQ": [2, -2],
    "UP": [1, 2],
    "DOWN": [-1, -2],
    "FLAT": [0, 0],
}
REFERENCE = {"MIX": 75.0, "ONE_HI": 150.0, "ONE_LO": -50.0, "ONE_EQ": -math.inf}
BOUNDED = {"MIX": 75.0, "ONE_HI": 75.0, "ONE_LO": 25.0, "ONE_EQ": 50.0, "UP": 100.0, "DOWN": 0.0, "FLAT": None}


@pytest.mark.parametrize("mode,want", [("reference", REFERENCE), ("bounded", BOUNDED)])
def test_rsi_branches(spark, mode, want):
    rows = [(s, _at(0, 1), 10.0, 10.0 + c, 1.0) for s, changes in CHANGES.items() for c in changes]
    got = {}
    for r in indicators.rsi(_ticks(spark, rows), mode=mode).collect():
        got.setdefault(r.symbol, []).append(r.rsi)
    assert got.keys() == want.keys()
    for symbol, values in got.items():
        assert len(values) == 2  # the same value in both windows of the instant
        for value in values:
            if want[symbol] is None or math.isinf(want[symbol]):
                assert value == want[symbol]
            else:
                assert value == pytest.approx(want[symbol], abs=1e-9)


CASES = [
    # Equal volumes and the larger profit: the smaller symbol wins ties.
    ([("B", _at(0, 1), 10.0, 12.0, 50.0), ("A", _at(0, 2), 20.0, 22.0, 50.0), ("C", _at(0, 3), 10.0, 9.0, 10.0)],
     ("A", 2.0), ("A", 50.0), "Stock: -> A , Profit: -> 2.0", "Stock: -> A , Highest Trading Volume: -> 50.0"),
    # No symbol gains on average; volume large enough for scientific text.
    ([("A", _at(1, 1), 10.0, 9.0, 6e6), ("A", _at(1, 2), 10.0, 10.0, 6e6), ("B", _at(1, 3), 10.0, 10.0, 1.0)],
     (None, 0.0), ("A", 1.2e7), "No profitable stock found during last 10 minutes",
     "Stock: -> A , Highest Trading Volume: -> 1.2E7"),
    # The mean is clamped, not each bar: A's bars average to a loss.
    ([("A", _at(2, 1), 10.0, 15.0, 1.0), ("A", _at(2, 2), 10.0, 6.0, 1.0), ("B", _at(2, 3), 10.0, 11.0, 3.0)],
     ("B", 1.0), ("B", 3.0), "Stock: -> B , Profit: -> 1.0", "Stock: -> B , Highest Trading Volume: -> 3.0"),
]


@pytest.mark.parametrize("rows,profit,volume,profit_text,volume_text", CASES, ids=["tie", "no_profit", "clamp"])
def test_leaders_in_both_windows(spark, rows, profit, volume, profit_text, volume_text):
    ticks = _ticks(spark, rows)
    best = flatten_window(ranking.max_profit(ticks)).collect()
    top = flatten_window(ranking.top_volume(ticks)).collect()
    assert len(best) == len(top) == 2
    assert {(r.symbol, r.profit) for r in best} == {profit}
    assert {(r.symbol, r.total_volume) for r in top} == {volume}
    assert {r.message for r in reports.profit_report(ticks).collect()} == {profit_text}
    assert {r.message for r in reports.volume_report(ticks).collect()} == {volume_text}


def test_gaps_between_ticks_give_no_windows(spark):
    rows = [r for case in CASES for r in case[0]]
    starts = {r.window_start for r in flatten_window(ranking.top_volume(_ticks(spark, rows))).collect()}
    assert len(starts) == 6


def test_window_bounds_are_start_inclusive(spark):
    ticks = _ticks(spark, [("A", _at(0, 5), 1.0, 1.0, 1.0)])
    starts = {r.window_start.replace(tzinfo=timezone.utc) for r in flatten_window(window_counts(ticks)).collect()}
    assert starts == {_at(0, 0), _at(0, 5)}


def test_equal_margins_tie_despite_rounding(spark):
    # 210.05 - 210.00 and 0.10 - 0.05 differ as doubles only.
    rows = [("B", 210.0, 210.05), ("A", 0.05, 0.1)]
    ticks = spark.createDataFrame(rows, "symbol string, open double, close double").selectExpr(
        "symbol", "timestamp'2025-06-02 14:01:00' AS ts", "cast(open AS decimal(18,4)) open", "cast(close AS decimal(18,4)) close", "10L AS volume"
    )
    assert {r.symbol for r in ranking.max_profit(ticks).collect()} == {"A"}
    assert {r.profit_symbol for r in ranking.window_leaders(ticks).collect()} == {"A"}
