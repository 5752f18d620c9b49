"""The feed decoder against hand-made dirty lines and against a plain-Python model."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotestream.schema import FEED_LINE_SCHEMA
from quotestream.sources import decode
from quotestream.sources.tables import read_feed_table, table_path
from tests import feed_model

T0 = datetime(2025, 6, 12, 14, 40, 7, tzinfo=timezone.utc)


def _q(symbol='"QRVX"', ts='"2025-06-12 14:39:00"', open_='"187.7600"', high='"187.8000"', low='"187.7100"',
       close='"187.8000"', volume='"21210"'):
    return (f'{{"symbol": {symbol}, "timestamp": {ts}, "priceData": {{"open": {open_}, "high": {high}, '
            f'"low": {low}, "close": {close}, "volume": {volume}}}}}')


# Made-up feed lines covering the kinds of dirt a feed delivers.
DIRTY_LINES = [
    "[" + _q() + "]",
    "   [" + _q(symbol='"qrvx "') + "] trailing text",
    "",
    "   ",
    "[" + _q() + ", {\"symbol\": ",
    _q(),
    "[]",
    "[1]",
    "[null]",
    "plain text",
    "[" + _q(open_="1.5", close="2e1", volume="7") + "]",
    "[" + _q(open_='" 1.5 "', close='"1E-2"') + "]",
    "[" + ", ".join(_q(close=c) for c in ['"abc"', '""', '"1,000"', "null", '"NaN"', '"Infinity"', '"1.5d"']) + "]",
    "[" + _q(symbol="null") + ", " + _q(symbol="123") + ", " + _q(symbol="true") + "]",
    '[{"symbol": "NOPD", "timestamp": "2025-06-12 14:39:00"}, {"symbol": "STR", "priceData": "abc"}]',
    '[{"symbol": "MISS", "priceData": {"open": "1", "high": "1", "low": "1", "close": "1"}}]',
    '[{"priceData": {"volume": "5", "open": "x"}, "symbol": "VOLONLY", "note": "über"}]',
    "[" + _q(ts='"2025-06-12T14:39:00Z"') + ", " + _q(ts="null") + ", " + _q(ts='"2025-02-30 10:00:00"') + "]",
]


def _lines(spark, values, file_name="incoming/gw00/stocks_price_1749739200.1234567.json"):
    rows = [(file_name, i + 1, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def _model_ticks(rows, **kw):
    out = []
    for file_name, _line_no, arrival, value in rows:
        ticks, _ = feed_model.decode_line(file_name, arrival, value, **kw)
        out.extend(ticks)
    return out


def _key(t, fields):
    ts = t["ts"]
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return (t["symbol"], ts.astimezone(timezone.utc).replace(tzinfo=None), *[t[f] for f in fields])


def _spark_ticks(df, fields):
    return sorted((_key(r.asDict(), fields) for r in df.collect()), key=repr)


@pytest.mark.parametrize("clock", ["arrival", "event", "file_name"])
def test_dirty_lines_match_model(spark, clock):
    lines = _lines(spark, DIRTY_LINES)
    got = _spark_ticks(decode.decode_quotes(lines, clock=clock), feed_model.MEASURES)
    rows = [(r.file_name, r.line_no, r.arrival_ts, r.value) for r in lines.collect()]
    want = sorted((_key(t, feed_model.MEASURES) for t in _model_ticks(rows, clock=clock)), key=repr)
    assert got == want
    assert len(got) > 0


def test_volume_only_ignores_prices(spark):
    lines = _lines(spark, DIRTY_LINES)
    got = _spark_ticks(decode.decode_volume(lines), ["volume"])
    rows = [(r.file_name, r.line_no, r.arrival_ts, r.value) for r in lines.collect()]
    want = sorted((_key(t, ["volume"]) for t in _model_ticks(rows, fields=("volume",))), key=repr)
    assert got == want
    assert ("VOLONLY", T0.replace(tzinfo=None), 5.0) in got


def test_specific_rules(spark):
    lines = _lines(spark, DIRTY_LINES)
    ticks = decode.decode_quotes(lines).collect()
    symbols = sorted(t.symbol for t in ticks)
    assert "qrvx " in symbols  # kept exactly as delivered
    assert "123" in symbols  # a numeric symbol is taken as its text
    assert "true" not in symbols
    padded = [t for t in ticks if t.open == 1.5 and t.close == 0.01]
    assert len(padded) == 1
    closes = {t.close for t in ticks}
    assert 20.0 in closes  # unquoted exponent number


def test_decimal_prices_are_exact(spark):
    lines = _lines(spark, ["[" + _q(open_='"0.1000"', close='"1.2345e2"') + "]"])
    row = decode.decode_quotes(lines, price_type="decimal(18,4)").collect()[0]
    assert str(row.open) == "0.1000" and str(row.close) == "123.4500"
    assert isinstance(row.volume, float)


def test_file_clock_truncates_to_microseconds(spark):
    lines = _lines(spark, ["[" + _q() + "]"], file_name="in/stocks_price_1535871644.1232352999.json")
    ts = decode.decode_quotes(lines, clock="file_name").collect()[0].ts
    assert ts.replace(tzinfo=None) == datetime(2018, 9, 2, 7, 0, 44, 123235)


def test_quarantine_accounts_for_every_line(spark):
    lines = _lines(spark, DIRTY_LINES)
    bad = decode.quarantine(lines).collect()
    by_line = {}
    for r in bad:
        by_line.setdefault(r.line_no, []).append(r)
    for i, value in enumerate(DIRTY_LINES, start=1):
        ticks, n_bad = feed_model.decode_line("f", T0, value)
        if n_bad == -1:
            assert [r.element_no for r in by_line[i]] == [None]
            assert by_line[i][0].value == value
        else:
            assert len(by_line.get(i, [])) == n_bad
            assert n_bad > 0 or ticks or value == "[]"
    assert all(r.reason for r in bad)
    # [1] and [null]: non-object elements are reported at their position.
    assert [r.element_no for r in by_line[8]] == [1]


def test_strict_fails_on_dirt_and_passes_clean(spark):
    dirty = _lines(spark, DIRTY_LINES)
    with pytest.raises(PySparkException):
        decode.decode_quotes(dirty, on_error="fail").collect()
    clean = _lines(spark, ["[" + _q() + "]", "[]"])
    assert decode.decode_quotes(clean, on_error="fail").count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("clock", ["arrival", "event", "file_name"])
def test_stored_feed_matches_model(spark, data_dir, scale, clock):
    path = table_path(f"{data_dir}/{scale}", "feed_lines")
    lines = read_feed_table(spark, path)
    rows = [(r.file_name, r.line_no, r.arrival_ts, r.value) for r in lines.collect()]
    want = sorted((_key(t, feed_model.MEASURES) for t in _model_ticks(rows, clock=clock)), key=repr)
    got = _spark_ticks(decode.decode_quotes(lines, clock=clock), feed_model.MEASURES)
    assert len(got) == len(want)
    assert got == want


def test_stored_feed_volume_and_quarantine(spark, data_dir):
    path = table_path(f"{data_dir}/odd", "feed_lines")
    lines = read_feed_table(spark, path)
    rows = [(r.file_name, r.line_no, r.arrival_ts, r.value) for r in lines.collect()]
    want = sorted((_key(t, ["volume"]) for t in _model_ticks(rows, fields=("volume",))), key=repr)
    assert _spark_ticks(decode.decode_volume(lines), ["volume"]) == want
    expected_bad = 0
    for f, _n, a, v in rows:
        _, n_bad = feed_model.decode_line(f, a, v)
        expected_bad += 1 if n_bad == -1 else n_bad
    assert decode.quarantine(lines).count() == expected_bad
    assert decode.quarantine(lines).where(F.col("reason").isNull()).count() == 0


def test_an_element_is_read_in_one_go(spark):
    decoded = decode.decode_quotes(_lines(spark, DIRTY_LINES), clock="event")
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    # Once for the whole element, and once for its symbol, whose JSON type matters.
    read = {re.sub(r"#\d+", "", column) for column in re.findall(r"try_variant_get\(([^,]+),", plan)}
    assert read == {"e", "obj.symbol"}


def test_odd_prices_are_read_by_value(spark):
    # Made-up prices: white space of all kinds around a number, and JSON values that are no numbers.
    prices = ['"\\t1.5\\u000b"', '"\\f1.5\\r"', '"1.5\\u00a0"', '"1.5\\u0001"', "true", "[1.5]", '{"open": 1.5}', '"1e400"']
    lines = _lines(spark, ["[" + ", ".join(_q(open_=p) for p in prices) + "]"])
    assert [r.open for r in decode.decode_elements(lines).orderBy("element_no").collect()] == [1.5, 1.5, *[None] * 6]
