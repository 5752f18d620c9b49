"""The original feed's ten sample files, decoded on the file-name clock, against hand-checked values."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quotestream.operators import aggregates, indicators, ranking
from quotestream.operators.windows import flatten_window
from quotestream.schema import FEED_LINE_SCHEMA
from quotestream.sources.decode import decode_quotes

# The seven distinct sample quotes: symbol, open, high, low, close, volume.
QUOTES = {
    "msft1": ("MSFT", "112.3900", "112.4300", "112.2400", "112.3400", "902680"),
    "msft2": ("MSFT", "112.3900", "112.4300", "112.2200", "112.3300", "905599"),
    "adbe1": ("ADBE", "263.3400", "263.6600", "263.3100", "263.6000", "855681"),
    "adbe2": ("ADBE", "263.6000", "263.6000", "263.6000", "263.6000", "855205"),
    "googl1": ("GOOGL", "1231.4399", "1231.4399", "1231.4399", "1231.4399", "351766"),
    "googl2": ("GOOGL", "1231.4399", "1231.4399", "1231.4399", "1231.4399", "351966"),
    "fb1": ("FB", "175.6700", "175.7500", "175.6200", "175.7200", "339401"),
}

# The ten sample files by producer epoch, with the quotes each holds.
FILES = [
    ("1535871644.1232352", "msft1 adbe1 googl1 fb1"),
    ("1535871695.9136078", "msft2 adbe2 googl1 fb1"),
    ("1535871747.825555", "msft2 adbe2 googl2 fb1"),
    ("1535871799.6344895", "msft1 adbe1 googl1 fb1"),
    ("1535871851.417711", "msft2 adbe1 googl1 fb1"),
    ("1535871903.7532763", "msft2 adbe1 googl2 fb1"),
    ("1535871955.2519357", "msft1 adbe2 googl2"),
    ("1535872006.9714334", "msft1 adbe2 googl1 fb1"),
    ("1535872058.6869328", "msft1 adbe2 googl1 fb1"),
    ("1535872110.51325", "msft1 adbe2 googl2 fb1"),
]

# Expected per window start (UTC, 2018-09-02) and symbol:
# ticks, sma, avg open, profit, gain (None if no gaining bar), loss (None if no losing bar), total volume.
EXPECTED = {
    ("06:55", "ADBE"): (5, 263.6, 263.444, 0.156, 0.78, None, 4277453),
    ("06:55", "FB"): (5, 175.72, 175.67, 0.05, 0.25, None, 1697005),
    ("06:55", "GOOGL"): (5, 1231.4399, 1231.4399, 0, None, None, 1759030),
    ("06:55", "MSFT"): (5, 112.334, 112.39, 0, None, 0.28, 4522157),
    ("07:00", "ADBE"): (10, 263.6, 263.496, 0.104, 1.04, None, 8553954),
    ("07:00", "FB"): (9, 175.72, 175.67, 0.05, 0.45, None, 3054609),
    ("07:00", "GOOGL"): (10, 1231.4399, 1231.4399, 0, None, None, 3518460),
    ("07:00", "MSFT"): (10, 112.336, 112.39, 0, None, 0.54, 9038476),
    ("07:05", "ADBE"): (5, 263.6, 263.548, 0.052, 0.26, None, 4276501),
    ("07:05", "FB"): (4, 175.72, 175.67, 0.05, 0.2, None, 1357604),
    ("07:05", "GOOGL"): (5, 1231.4399, 1231.4399, 0, None, None, 1759430),
    ("07:05", "MSFT"): (5, 112.338, 112.39, 0, None, 0.26, 4516319),
}


def _line(names):
    quotes = []
    for name in names.split():
        symbol, open_, high, low, close, volume = QUOTES[name]
        price = {"open": open_, "high": high, "low": low, "close": close, "volume": volume}
        quotes.append({"symbol": symbol, "timestamp": "2018-08-31 15:59:00", "priceData": price})
    return json.dumps(quotes)


@pytest.fixture(scope="module")
def ticks(spark):
    arrival = datetime(2018, 9, 2, 8, 0, tzinfo=timezone.utc)
    rows = [(f"src/stocks_price_{epoch}.json", 1, arrival, _line(names)) for epoch, names in FILES]
    lines = spark.createDataFrame(rows, FEED_LINE_SCHEMA)
    return decode_quotes(lines, clock="file_name", price_type="decimal(18,4)")


def _by_key(df):
    return {(f"{r.window_start:%H:%M}", r.symbol): r for r in flatten_window(df).collect()}


def test_decoded_samples(ticks):
    assert ticks.count() == 39
    assert ticks.select("ts").distinct().count() == 10


def test_window_measures(ticks):
    got = _by_key(aggregates.symbol_window_summary(ticks))
    profit = _by_key(aggregates.net_profit(ticks))
    assert got.keys() == EXPECTED.keys()
    for key, (n, sma, avg_open, prof, gain, loss, volume) in EXPECTED.items():
        r = got[key]
        assert r.n_ticks == n
        assert r.sma == pytest.approx(sma, abs=1e-9)
        assert r.avg_open == pytest.approx(avg_open, abs=1e-9)
        assert profit[key].profit == pytest.approx(prof, abs=1e-9)
        assert r.gain == pytest.approx(gain or 0.0, abs=1e-9)
        assert r.loss == pytest.approx(loss or 0.0, abs=1e-9)
        assert r.total_volume == volume


def test_leaders(ticks):
    profit = {f"{r.window_start:%H:%M}": r.symbol for r in flatten_window(ranking.max_profit(ticks)).collect()}
    volume = {f"{r.window_start:%H:%M}": r.symbol for r in flatten_window(ranking.top_volume(ticks)).collect()}
    assert profit == {"06:55": "ADBE", "07:00": "ADBE", "07:05": "ADBE"}
    assert volume == {"06:55": "MSFT", "07:00": "MSFT", "07:05": "MSFT"}


def test_rsi_modes(ticks):
    assert indicators.rsi(ticks, mode="reference").count() == 0
    bounded = {(k[1], r.rsi) for k, r in _by_key(indicators.rsi(ticks, mode="bounded")).items()}
    assert bounded == {("ADBE", 100.0), ("FB", 100.0), ("MSFT", 0.0), ("GOOGL", None)}
    assert indicators.rsi(ticks, mode="bounded").where(F.col("rsi").isNull()).count() == 3
