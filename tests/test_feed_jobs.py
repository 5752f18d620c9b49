"""Jobs over stored feed lines against plain Python: windows of arrivals, backfilled leaders, the file audit and corrections."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from quotestream.operators.feed_audit import audit_files, leader_corrections
from quotestream.schema import FEED_LINE_SCHEMA
from quotestream.streaming import event_time
from tests import feed_model
from tests.test_event_time import _feed, _lines, _walk


def _utc(value):
    return value.replace(tzinfo=timezone.utc)


def _starts(ts):
    start = int(ts.timestamp()) // 300 * 300
    return [datetime.fromtimestamp(s, timezone.utc) for s in (start, start - 300)]


def _ticks(lines, clock, fields=feed_model.MEASURES):
    for line in lines:
        yield from feed_model.decode_line(line.file_name, _utc(line.arrival_ts), line.value, clock, fields)[0]


def test_audit_accounts_for_every_file(spark):
    """Made-up files: one repeated with its rows in another order, one with a repeated row, and some without a quote."""
    good, other = [feed_model_line(v) for v in (1, 2)]
    at = [datetime(2025, 6, 12, 14, m, tzinfo=timezone.utc) for m in range(10)]
    name = "in/stocks_price_1749737000.5.json"
    rows = [
        ("b", 1, at[2], good), ("b", 2, at[2], other), (name, 2, at[1], other), (name, 1, at[1], good),
        ("c", 1, at[0], other), ("c", 2, at[0], good), ("d", 1, at[3], good), ("d", 1, at[3], good), ("e", 1, at[4], good),
        ("f", 1, at[5], "[]"), ("g", 1, at[6], "[]"), ("h", 1, at[7], "x"), ("h", 2, at[7], "[1, 2]"),
    ]
    found = {r.file_name: tuple(r)[3:] for r in audit_files(spark.createDataFrame(rows, FEED_LINE_SCHEMA)).collect()}
    assert found == {
        name: (2, 0, 2, 0, 0, None), "b": (2, 0, 2, 0, 0, name), "c": (2, 0, 2, 0, 0, None), "d": (2, 1, 2, 0, 0, None),
        "e": (1, 0, 1, 0, 0, "d"), "f": (1, 0, 0, 0, 0, None), "g": (1, 0, 0, 0, 0, None), "h": (2, 0, 0, 1, 2, None),
    }


def feed_model_line(volume):
    prices = ", ".join(f'"{m}": "1"' for m in ("open", "high", "low", "close"))
    return f'[{{"symbol": "AAA", "priceData": {{{prices}, "volume": "{volume}"}}}}]'


def test_corrections_turn_published_leaders_into_final_ones(spark):
    lines = _lines(spark)
    ticks = event_time.event_ticks(lines)
    published = event_time.top_volume_event_time_replay(lines)
    marks = event_time.file_watermarks(ticks).withColumnRenamed("watermark", "closed_until")
    late = event_time.late_ticks_replay(lines).join(marks, ["arrival_ts", "file_name"])
    changed = leader_corrections(ticks, published, late, event_time.LATENESS_SECONDS).collect()
    final = defaultdict(lambda: defaultdict(float))
    for name, arrival, texts in _feed():
        for text in texts:
            for t in feed_model.decode_line(name, arrival, text, "event", ("volume",))[0]:
                for start in _starts(t["ts"]):
                    final[start][t["symbol"]] += t["volume"]
    last = max(final)  # the latest quote starts a window
    leaders = {s: min(v.items(), key=lambda kv: (-kv[1], kv[0])) for s, v in final.items() if s + timedelta(seconds=660) <= last}
    before = {start: (symbol, total) for start, _, symbol, total in _walk()[1]}
    assert changed and before != leaders
    assert before | {_utc(r.window_start): (r.final_symbol, r.final_volume) for r in changed} == leaders
    assert all(before.get(_utc(r.window_start), (None, None)) == (r.published_symbol, r.published_volume) for r in changed)
