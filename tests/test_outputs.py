"""Reports, tick export, per-window writers, the wall-clock replay and the backfill, on built rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from quotestream.operators import aggregates, reports
from quotestream.plans import backfill, timer
from quotestream.schema import FEED_LINE_SCHEMA, Windowing
from quotestream.sinks.files import read_text_by_window, write_by_day, write_report, write_results

BASE = datetime(2025, 6, 12, 14, 0, tzinfo=timezone.utc)
TICKS = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"


def _ticks(spark, rows):
    return spark.createDataFrame(rows, TICKS)


def _at(minutes):
    return BASE + timedelta(minutes=minutes)


def test_profit_and_volume_messages(spark):
    rows = [
        ("AAA", _at(1), 10.0, 12.0, 9.0, 12.5, 1.2e7),
        ("BBB", _at(2), 10.0, 10.0, 10.0, 10.0, 9038476.0),
        ("CCC", _at(7), 5.0, 5.0, 4.0, 4.0, 5.0),  # a loss only: no profitable symbol in its last window
    ]
    ticks = _ticks(spark, rows)
    profit = {r.window.start.replace(tzinfo=timezone.utc): r.message for r in reports.profit_report(ticks).collect()}
    assert profit[_at(-5)] == "Stock: -> AAA , Profit: -> 2.5"
    assert profit[_at(5)] == "No profitable stock found during last 10 minutes"
    short = {r.message for r in reports.profit_report(ticks, Windowing("4 minutes", "2 minutes")).collect()}
    assert short == {"Stock: -> AAA , Profit: -> 2.5", "No profitable stock found during last 4 minutes"}
    volume = {r.window.start.replace(tzinfo=timezone.utc): r.message for r in reports.volume_report(ticks).collect()}
    assert volume[_at(-5)] == "Stock: -> AAA , Highest Trading Volume: -> 1.2E7"
    assert volume[_at(5)] == "Stock: -> CCC , Highest Trading Volume: -> 5.0"


def test_tick_export_keeps_nulls(spark):
    rows = [("AAA", _at(0), 1.5, 2.0, 1.0, 1.75, 100.0), (None, _at(0), None, 2.0, 1.0, 5e-4, 9038476.0)]
    lines = sorted(r.line for r in reports.format_ticks(_ticks(spark, rows)).collect())
    assert lines == ["AAA,100.0,2.0,1.0,1.75,1.5", "null,9038476.0,2.0,1.0,5.0E-4,null"]


def test_result_folders_round_trip_and_rewrite_only_their_windows(spark, scratch_dir):
    rows = [("AAA", _at(1), 1.0, 1.0, 1.0, 2.0, 1.0), ("B,B", _at(6), 1.0, 1.0, 1.0, 3.0, 1.0)]
    path = f"{scratch_dir}/sma"
    write_results(aggregates.moving_average(_ticks(spark, rows)), path, "sma")
    first = {(r.window_end_ms, r.line) for r in read_text_by_window(spark, path).collect()}
    end_ms = int(_at(10).timestamp() * 1000)
    assert (end_ms, "(AAA,2.0)") in first and (end_ms, "(B,B,3.0)") in first
    assert len(first) == 4

    # A rerun for one window replaces that window's folder and leaves the others alone.
    again = aggregates.moving_average(_ticks(spark, [("AAA", _at(11), 1.0, 1.0, 1.0, 7.0, 1.0)]))
    write_results(again.where(F.col("window.end") == F.lit(_at(15))), path, "sma")
    second = {(r.window_end_ms, r.line) for r in read_text_by_window(spark, path).collect()}
    replaced = int(_at(15).timestamp() * 1000)
    assert {x for x in second if x[0] != replaced} == {x for x in first if x[0] != replaced}
    assert {x for x in second if x[0] == replaced} == {(replaced, "(AAA,7.0)")}


def test_report_files_hold_one_line(spark, scratch_dir):
    ticks = _ticks(spark, [("AAA", _at(1), 1.0, 1.0, 1.0, 2.0, 1.0), ("BBB", _at(1), 1.0, 1.0, 1.0, 1.5, 1.0)])
    path = f"{scratch_dir}/report"
    write_report(reports.profit_report(ticks), path)
    back = read_text_by_window(spark, path, "message").collect()
    assert sorted(r.message for r in back) == ["Stock: -> AAA , Profit: -> 1.0"] * 2


def _line(symbol, close, ts="2025-06-12 14:00:00", open_="1"):
    return (f'[{{"symbol": "{symbol}", "timestamp": "{ts}", "priceData": {{"open": "{open_}", "high": "9", '
            f'"low": "0", "close": "{close}", "volume": "10"}}}}]')


def test_wall_clock_windows(spark):
    start = _at(0) + timedelta(seconds=17)
    # Made-up arrivals: before the start (never read), early, and a file arriving exactly on a poll.
    files = [
        ("old.json", start - timedelta(seconds=5), _line("OLD", "3")),
        ("a.json", start + timedelta(seconds=10), _line("AAA", "3")),
        ("b.json", start + timedelta(seconds=300), _line("AAA", "5")),
        ("c.json", start + timedelta(seconds=301), _line("BBB", "2")),
    ]
    lines = spark.createDataFrame([(n, 1, t, v) for n, t, v in files], FEED_LINE_SCHEMA)
    got = {
        (r.window_end.replace(tzinfo=timezone.utc), r.symbol, r.n_ticks, r.sma)
        for r in timer.timer_windows(lines, start).collect()
    }
    # A file is picked up by the first 60 s poll at or after it lands; a window
    # ending at start + k*300 s holds polls in (end - 600 s, end].
    end = [start + timedelta(seconds=300 * k) for k in range(4)]
    want = {
        (end[1], "AAA", 2, 4.0),
        (end[2], "AAA", 2, 4.0),
        (end[2], "BBB", 1, 2.0),
        (end[3], "BBB", 1, 2.0),
    }
    assert got == want


def test_backfill_counts_by_quote_time_and_rewrites_its_days(spark, scratch_dir):
    rows = [
        ("f1.json", 1, _at(1), _line("AAA", "2", ts="2025-06-12 14:01:00")),
        ("f2.json", 1, _at(60 * 24), _line("AAA", "4", ts="2025-06-12 14:02:00")),  # a day late
        ("f3.json", 1, _at(60 * 24), _line("BBB", "1.25", ts="2025-06-13 09:00:00")),
        ("f4.json", 1, _at(60 * 24), "not json"),
    ]
    lines = spark.createDataFrame(rows, FEED_LINE_SCHEMA)
    out, quarantine = f"{scratch_dir}/summary", f"{scratch_dir}/quarantine"
    backfill.window_summary_backfill(lines, out, quarantine)
    summary = spark.read.parquet(out)
    aaa = {(r.window_start.replace(tzinfo=timezone.utc), r.n_ticks, r.sma) for r in summary.where("symbol = 'AAA'").collect()}
    assert aaa == {(_at(-5), 2, 3.0), (_at(0), 2, 3.0)}
    assert spark.read.parquet(quarantine).count() == 1
    assert {str(r.window_date) for r in summary.select("window_date").distinct().collect()} == {"2025-06-12", "2025-06-13"}

    # Rewriting one day keeps the other.
    day = summary.where("window_date = '2025-06-13'").drop("window_date")
    write_by_day(day.withColumn("n_ticks", F.lit(7).cast("bigint")), out)
    after = spark.read.parquet(out)
    assert after.where("window_date = '2025-06-12'").count() == summary.where("window_date = '2025-06-12'").count()
    assert {r.n_ticks for r in after.where("window_date = '2025-06-13'").collect()} == {7}


def test_decimal_prices_give_exact_means(spark):
    from quotestream.sources.decode import decode_quotes

    rows = [("f.json", i + 1, _at(1), _line("AAA", c)) for i, c in enumerate(["0.1000", "0.2000", "0.3001"])]
    ticks = decode_quotes(spark.createDataFrame(rows, FEED_LINE_SCHEMA), price_type="decimal(18,4)")
    assert {r.close for r in ticks.collect()} == {Decimal("0.1000"), Decimal("0.2000"), Decimal("0.3001")}
