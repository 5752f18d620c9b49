"""Quote-time windows with a watermark, against a plain-Python walk over the files in arrival order."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from quotestream.schema import FEED_LINE_SCHEMA
from quotestream.streaming import event_time

BASE = datetime(2025, 6, 12, 14, 0, tzinfo=timezone.utc)
LATENESS = timedelta(seconds=60)


def _q(symbol, ts, volume):
    return (f'{{"symbol": "{symbol}", "timestamp": "{ts:%Y-%m-%d %H:%M:%S}", '
            f'"priceData": {{"open": "1", "high": "1", "low": "1", "close": "1", "volume": "{volume}"}}}}')


def _feed():
    """Made-up feed files: (file_name, arrival, lines), with late and out-of-order quotes."""

    def m(minutes):
        return BASE + timedelta(minutes=minutes)

    return [
        ("f01.json", m(1), ["[" + _q("AAA", m(0.5), 10) + ", " + _q("BBB", m(0.7), 30) + "]"]),
        ("f02.json", m(6), ["[" + _q("AAA", m(5.5), 50) + "]", "[" + _q("CCC", m(5.9), 5) + "]"]),
        # Same arrival as f02: taken after it by file name.
        ("f03.json", m(6), ["[" + _q("BBB", m(2), 7) + "]"]),
        ("f04.json", m(12), ["[" + _q("CCC", m(11), 100) + ", " + _q("AAA", m(11.5), 1) + "]"]),
        # Quotes from long ago: both of their windows have closed.
        ("f05.json", m(13), ["[" + _q("BBB", m(1), 1000) + ", " + _q("DDD", m(9.5), 3) + "]"]),
        ("f06.json", m(17), ["not json", "[" + _q("AAA", m(16), 4) + ", " + _q("BBB", m(16), 4) + "]"]),
        ("f07.json", m(26), ["[" + _q("EEE", m(25), 9) + "]"]),
        ("f08.json", m(40), ["[" + _q("AAA", m(35), 2) + ", " + _q("AAA", m(35), 2) + "]"]),
    ]


def _lines(spark):
    rows = [(name, i + 1, arrival, line) for name, arrival, lines in _feed() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def _window_ends(ts):
    start = int(ts.timestamp()) // 300 * 300
    return [datetime.fromtimestamp(s + 600, timezone.utc) for s in (start, start - 300)]


def _walk():
    """Late ticks and the final per-window leaders, one file at a time."""
    import json

    latest = None
    late, counted = [], defaultdict(lambda: defaultdict(float))
    for name, arrival, lines in sorted(_feed(), key=lambda f: (f[1], f[0])):
        watermark = latest - LATENESS if latest else None
        file_max = None
        for line_no, text in enumerate(lines, start=1):
            try:
                elements = json.loads(text)
            except ValueError:
                continue
            for e in elements:
                ts = datetime.strptime(e["timestamp"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
                volume = float(e["priceData"]["volume"])
                file_max = ts if file_max is None else max(file_max, ts)
                missed = 0
                for end in _window_ends(ts):
                    if watermark is not None and end <= watermark:
                        missed += 1
                    else:
                        counted[end][e["symbol"]] += volume
                if missed:
                    late.append((name, line_no, arrival, e["symbol"], ts, volume, missed))
        if file_max is not None:
            latest = file_max if latest is None else max(latest, file_max)
    final = latest - LATENESS
    leaders = []
    for end, sums in counted.items():
        if end <= final:
            best = min(sums.items(), key=lambda kv: (-kv[1], kv[0]))
            leaders.append((end - timedelta(seconds=600), end, best[0], best[1]))
    return sorted(late), sorted(leaders)


def _as_utc(value):
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)


def test_late_ticks_match_file_by_file_walk(spark):
    want, _ = _walk()
    got = sorted(
        (r.file_name, r.line_no, _as_utc(r.arrival_ts), r.symbol, _as_utc(r.ts), r.volume, r.windows_missed)
        for r in event_time.late_ticks_replay(_lines(spark)).collect()
    )
    assert got == want
    assert {r[-1] for r in want} == {1, 2}


def test_top_volume_on_quote_time_matches_file_by_file_walk(spark):
    _, want = _walk()
    got = sorted(
        (_as_utc(r.window_start), _as_utc(r.window_end), r.symbol, r.total_volume)
        for r in event_time.top_volume_event_time_replay(_lines(spark)).collect()
    )
    assert got == want


def test_watermark_before_each_file(spark):
    marks = {
        r.file_name: r.watermark for r in event_time.file_watermarks(event_time.event_ticks(_lines(spark))).collect()
    }
    assert marks["f01.json"] is None
    # f03 arrives with f02 and comes after it by name, so it sees f02's latest quote.
    assert _as_utc(marks["f03.json"]) == BASE + timedelta(minutes=5.9) - LATENESS


def test_watermarks_across_many_ranges(spark):
    import random

    rng = random.Random(7)
    rows, per_file = [], {}
    for i in range(400):
        # Made-up files: most arrive within one hour, a few spread over days; some share an arrival.
        hot = i % 5 != 0
        arrival = BASE + timedelta(seconds=rng.randrange(3600) if hot else rng.randrange(4 * 86400))
        if i % 17 == 0:
            arrival = BASE
        name = f"g{rng.randrange(10)}/f{i:04d}.json"
        quotes = [BASE + timedelta(seconds=rng.randrange(-7200, 4 * 86400)) for _ in range(rng.randrange(1, 4))]
        rows.append((name, 1, arrival, "[" + ", ".join(_q("AAA", t, 1) for t in quotes) + "]"))
        per_file[(arrival, name)] = max(quotes)
    lines = spark.createDataFrame(rows, FEED_LINE_SCHEMA)
    # Keep the range shuffle from being merged into one task, so running maxima cross ranges.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = {
            (_as_utc(r.arrival_ts), r.file_name): (None if r.watermark is None else _as_utc(r.watermark))
            for r in event_time.file_watermarks(event_time.event_ticks(lines)).collect()
        }
    finally:
        spark.conf.set(key, before)
    latest, want = None, {}
    for key in sorted(per_file):
        want[key] = None if latest is None else latest - LATENESS
        latest = per_file[key] if latest is None else max(latest, per_file[key])
    assert got == want
