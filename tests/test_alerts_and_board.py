"""The alert job and the price board against plain loops over the decoded feed, across a restart."""

from __future__ import annotations

from datetime import datetime, timezone
from fractions import Fraction

from pyspark.sql import functions as F

from quotestream.operators import aggregates
from quotestream.operators.windows import flatten_window
from quotestream.schema import DEFAULT_WINDOW, FEED_LINE_SCHEMA, MEASURES
from quotestream.sources.decode import decode_elements, decode_quotes
from quotestream.sources.tables import read_feed_table, table_path
from quotestream.streaming import jobs, price_board


def _halves(spark, tables):
    """The feed's earlier and later files; the later part ends with an empty file a day after the rest."""
    lines = read_feed_table(spark, table_path(tables, "feed_lines"))
    middle, last = lines.select(F.percentile_approx("arrival_ts", 0.5), F.max("arrival_ts")).first()
    end = spark.createDataFrame([("incoming/end.json", 1, last, "[]")], FEED_LINE_SCHEMA)
    end = end.withColumn("arrival_ts", F.col("arrival_ts") + F.expr("INTERVAL 1 DAY"))
    return lines.where(F.col("arrival_ts") <= middle), lines.where(F.col("arrival_ts") > middle).union(end)


def test_alerts_are_given_once_per_change(spark, data_dir, scratch_dir):
    halves = _halves(spark, f"{data_dir}/sf0.001")
    for half in halves:
        half.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        jobs.start_job(spark, "rsi_alerts", f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
            source_format="parquet", available_now=True).awaitTermination()
    columns = ["window_start", "symbol", "previous_state", "state"]
    found = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").select(*columns).collect()]
    ticks = decode_quotes(halves[0].union(halves[1]), price_type="decimal(28,8)")
    totals = flatten_window(aggregates.gain_loss_totals(ticks, DEFAULT_WINDOW, two_sided=False))
    state, expected = {}, []
    for r in totals.orderBy("window_start").collect():
        gain, loss = (Fraction(str(round(x, 8))) for x in (r.gain, r.loss))
        if gain + loss:
            value = 100 * gain / (gain + loss)
            new, before = "overbought" if value >= 70 else "oversold" if value <= 30 else "normal", state.get(r.symbol, "normal")
            if new != before:
                expected.append((r.window_start, r.symbol, before, new))
            state[r.symbol] = new
    assert sorted(found) == sorted(expected) and len({r[3] for r in found}) == 3


def test_the_board_holds_the_latest_quotes_in_any_order(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(price_board, "KEPT_VERSIONS", 1)
    halves = _halves(spark, f"{data_dir}/odd")
    for half in (halves[1], halves[0], halves[1]):  # newer files first, and some again
        half.repartition(2).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = read_feed_table(spark, f"{scratch_dir}/in", streaming=True, max_files_per_trigger=1)
        price_board.start_price_board(spark, stream, f"{scratch_dir}/board", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    best = {}
    delivery = ["arrival_ts", "file_name", "line_no"]
    for r in decode_elements(halves[0].union(halves[1]), clock="event", keep=delivery).where("reason IS NULL").collect():
        rank = (r.ts, *[r[c] for c in delivery], r.element_no, *[r[m] for m in MEASURES])
        best[r.symbol] = max(best.get(r.symbol, rank), rank)
    board = price_board.read_price_board(spark, f"{scratch_dir}/board").collect()
    assert {r.symbol: (r.ts, r.arrival_ts, r.source_file, r.close) for r in board} == {s: (*b[:3], b[5 + MEASURES.index("close")]) for s, b in best.items()}
    assert len(board) == len(best) > 5


def test_many_tasks_keep_the_board(spark, scratch_dir):
    lines = [("a.json", 1, datetime(2025, 6, 2, tzinfo=timezone.utc), "[]")]
    spark.createDataFrame(lines, FEED_LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in")
    stream = read_feed_table(spark, f"{scratch_dir}/in", streaming=True)
    query = price_board.start_price_board(spark, stream, f"{scratch_dir}/board", f"{scratch_dir}/checkpoint", available_now=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) == int(spark.conf.get("spark.sql.shuffle.partitions"))
