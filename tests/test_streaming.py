"""The continuous jobs on a small feed folder: same windows as the batch job, and safe restarts."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quotestream.operators import aggregates
from quotestream.schema import MEASURES
from quotestream.sinks.files import read_text_by_window
from quotestream.sources.decode import decode_quotes, decode_volume
from quotestream.streaming import  jobs

BASE = datetime(2025, 6, 12, 14, 0, tzinfo=timezone.utc)


def _q(symbol, volume, open_="1.0", close="2.0", ts="2025-06-12 14:00:00"):
    return (f'{{"symbol": "{symbol}", "timestamp": "{ts}", "priceData": {{"open": "{open_}", "high": "3", '
            f'"low": "0.5", "close": "{close}", "volume": "{volume}"}}}}')


def _land(folder, name, minutes, lines):
    """Write one made-up feed file whose modification time is its arrival."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    stamp = (BASE + timedelta(minutes=minutes)).timestamp()
    os.utime(path, (stamp, stamp))


FIRST = [
    ("a1.json", 1, ["[" + _q("AAA", 10) + ", " + _q("BBB", 20, close="0.5") + "]"]),
    ("a2.json", 4, ["[" + _q("AAA", 30, close="1.5") + "]", "garbage", "[]"]),
    ("a3.json", 7, ["[" + _q("BBB", 5, open_="x") + ", " + _q("bbb ", 1) + "]"]),
    ("a4.json", 12, ["[" + _q("AAA", 1, open_="2", close="1") + "]"]),
]
SECOND = [
    ("b1.json", 16, ["[" + _q("CCC", 7) + "]"]),
    ("b2.json", 31, ["[]"]),
]


def _stream_sma(spark, out):
    rows = read_text_by_window(spark, out).collect()
    parsed = {}
    for r in rows:
        symbol, value = r.line[1:-1].rsplit(",", 1)
        key = (datetime.fromtimestamp(r.window_end_ms / 1000, timezone.utc).replace(tzinfo=None), symbol)
        assert key not in parsed, f"window {key} written twice"
        parsed[key] = float(value)
    return parsed


def _naive(d):
    return {(k[0].replace(tzinfo=None), k[1]): v for k, v in d.items()}


def test_volume_ranks_of_closed_windows_survive_restart(spark, scratch_dir):
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    for files in (FIRST, SECOND):
        for name, minutes, lines in files:
            _land(feed, name, minutes, lines)
        jobs.start_job(spark, "rank_by_volume", feed, out, f"{scratch_dir}/ck", available_now=True).awaitTermination()
    rows = spark.read.parquet(out).select(F.unix_timestamp("window_start").alias("start"), "rank", "symbol", "total_volume")
    got = sorted(((r.start - int(BASE.timestamp())) // 60, r.rank, r.symbol, r.total_volume) for r in rows.collect())
    assert got == [
        (-5, 1, "AAA", 40.0), (-5, 2, "BBB", 20.0),
        (0, 1, "AAA", 40.0), (0, 2, "BBB", 25.0), (0, 3, "bbb ", 1.0),
        (5, 1, "BBB", 5.0), (5, 2, "AAA", 1.0), (5, 3, "bbb ", 1.0),
        (10, 1, "CCC", 7.0), (10, 2, "AAA", 1.0),
        (15, 1, "CCC", 7.0),
    ]


def _quotes(*quotes):
    """One feed line of made-up quotes: symbol, volume and minutes after the base time."""
    return "[" + ", ".join(_q(s, v, ts=f"{BASE + timedelta(minutes=m):%Y-%m-%d %H:%M:%S}") for s, v, m in quotes) + "]"


# Files by arrival, and what was said in them; later files hold quotes for windows that have closed.
EVENT_FIRST = [
    ("e1.json", 1, [_quotes(("AAA", 10, 0.5), ("BBB", 1, 0.5))]),
    ("e2.json", 6, [_quotes(("BBB", 50, 5.5)), "garbage"]),
    ("e3.json", 12, [_quotes(("CCC", 70, 11))]),
    ("e4.json", 13, [_quotes(("AAA", 900, 1), ("BBB", 2, 9.5), ("BBB", 2, 9.5))]),
]
EVENT_SECOND = [
    ("e5.json", 14, [_quotes(("AAA", 7, 2))]),
    ("e6.json", 20, [_quotes(("DDD", 5, 8), ("DDD", 6, 13))]),
    ("e7.json", 30, [_quotes(("AAA", 1, 29))]),
]


def test_sessions_end_with_a_pause(spark):
    minutes = {"AAA": [0, 9, 18.9, 30, 40], "BBB": [5], "aaa": [6]}
    rows = [(s, BASE + timedelta(minutes=m), 1.0 + m, 2.0 + m, 3.0) for s, ms in minutes.items() for m in ms]
    found = aggregates.trading_sessions(spark.createDataFrame(rows, "symbol string, ts timestamp, low double, high double, volume double"))
    got = sorted((r.symbol, (r.session_end - r.session_start).total_seconds() / 60, r.n_ticks, r.low, r.high, r.total_volume) for r in found.collect())
    assert got == [
        # Ticks exactly ten minutes apart are in different sessions.
        ("AAA", 0.0, 1, 31.0, 32.0, 3.0), ("AAA", 0.0, 1, 41.0, 42.0, 3.0), ("AAA", 18.9, 3, 1.0, 20.9, 9.0),
        ("BBB", 0.0, 1, 6.0, 7.0, 3.0), ("aaa", 0.0, 1, 7.0, 8.0, 3.0),
    ]
