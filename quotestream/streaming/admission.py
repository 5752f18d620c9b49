"""Continuous windows that account for every tick: counted in a window, or on record as too late for it.

Two streams share the work.  The first reads new feed files, decodes them and
decides which windows each tick still reaches: files count one at a time in
order of ``(arrival_ts, file_name)``, however many a micro-batch holds, and a
window is closed for a file if it ends at or before the latest time in all
earlier files minus the lateness allowed.  It writes the ticks to one table and
those that missed a window to another.  The second stream aggregates the first
table in Spark's own window state.  It never sees a tick later than the first
stream has allowed for, so it drops none.

Each micro-batch of the first stream becomes visible to the second as a whole and
only once, also if it is repeated after a failure.

Run both for the most traded symbol of each window of the quotes' own time::

    python -m quotestream.streaming.admission <input_dir> <output_dir> --checkpoint <dir> [--available-now]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotestream.operators.aggregates import total
from quotestream.operators.ranking import window_leader
from quotestream.operators.windows import flatten_window, with_window
from quotestream.schema import DEFAULT_WINDOW, Windowing
from quotestream.session import folder_exists, make_folder, shared_dir
from quotestream.sinks.files import replace_batch
from quotestream.sources.decode import decode_quotes
from quotestream.sources.files import read_feed
from quotestream.streaming.event_time import LATE_COLUMNS, LATENESS_SECONDS, file_watermarks, missed_windows

#: As soon as the last micro-batch is done.
NO_PAUSE = "0 seconds"
ADMITTED = "file_name string, line_no int, arrival_ts timestamp, symbol string, ts timestamp, volume double, closed_until timestamp"
LATE = "file_name string, line_no int, arrival_ts timestamp, symbol string, ts timestamp, volume double, windows_missed int, closed_until timestamp"


def start_stream(stream, checkpoint_dir: str, available_now: bool, interval: str) -> StreamingQuery:
    """Start a stream that takes what is there and stops, or one that goes on."""
    stream = stream.option("checkpointLocation", checkpoint_dir)
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=interval)).start()


def start_admission(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    clock: str = "event",
    fields: tuple[str, ...] = ("volume",),
    w: Windowing = DEFAULT_WINDOW,
    lateness_seconds: int = LATENESS_SECONDS,
    available_now: bool = False,
    interval: str = NO_PAUSE,
) -> StreamingQuery:
    """Decide for each arriving tick which windows it still reaches.

    ``lines`` is a stream of feed lines.  ``output_dir``/ticks gets the ticks that
    reach a window, with ``closed_until``, the end of the last window closed for
    their file; ``output_dir``/late gets those that missed one or more, with
    ``windows_missed``.  ``clock`` is ``event`` (the quote's time) or ``arrival``;
    an element counts if all ``fields``, ``volume`` among them, are valid.
    """
    shared_dir(spark)
    for table in ("ticks", "late"):
        make_folder(spark, f"{output_dir}/{table}")
    keep = ["file_name", "line_no"] + (["arrival_ts"] if clock == "event" else [])

    def latest_before(batch_id: int) -> int | None:
        # Two folders take turns, so that a repeated micro-batch finds what it found the first time.
        if batch_id == 0:
            return None
        return spark.read.parquet(f"{output_dir}/latest/turn={(batch_id - 1) % 2}").first().latest

    def admit(batch: DataFrame, batch_id: int) -> None:
        before = latest_before(batch_id)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        ticks = decode_quotes(batch, clock=clock, fields=fields, keep=keep)
        ticks = (ticks if clock == "event" else ticks.withColumn("arrival_ts", F.col("ts"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # On the arrival clock a file without valid quotes moves time forward, too.
            times = ticks if clock == "event" else batch.withColumn("ts", F.col("arrival_ts"))
            marks = file_watermarks(times, lateness_seconds, before)
            latest = marks.agg(F.greatest(F.unix_micros(F.max("file_max")), F.lit(before).cast("long")).alias("latest"))
            latest = latest.checkpoint(eager=True)
            marked = ticks.join(marks.drop("file_max").withColumnRenamed("watermark", "closed_until"), ["arrival_ts", "file_name"], "left")
            marked = marked.withColumn("windows_missed", missed_windows(F.col("ts"), F.col("closed_until"), w))
            replace_batch(marked.where("windows_missed > 0").select(*LATE_COLUMNS, "closed_until"), f"{output_dir}/late", batch_id)
            # The second stream may have read this micro-batch already, if it is repeated after a failure.
            if not folder_exists(spark, f"{output_dir}/ticks/batch_id={batch_id}"):
                columns = [c.split()[0] for c in ADMITTED.split(", ")]
                clock_row = latest.where("latest IS NOT NULL").select(F.timestamp_micros("latest").alias("ts"))
                rows = marked.select(*columns).unionByName(clock_row, allowMissingColumns=True)
                replace_batch(rows, f"{output_dir}/ticks", batch_id)
            latest.write.mode("overwrite").parquet(f"{output_dir}/latest/turn={batch_id % 2}")
        finally:
            ticks.unpersist()
            batch.unpersist()

    return start_stream(lines.writeStream.foreachBatch(admit), checkpoint_dir, available_now, interval)


def read_late_ticks(spark: SparkSession, admitted_dir: str) -> DataFrame:
    """The ticks that missed a window, as ``start_admission`` has recorded them so far."""
    return spark.read.schema(LATE).parquet(f"{admitted_dir}/late")


def top_volume(closed: DataFrame) -> DataFrame:
    """Most traded symbol of each closed window, from the totals of all its symbols."""
    return window_leader(closed, "total_volume")


def tick_counts(closed: DataFrame) -> DataFrame:
    """Ticks counted in each closed window."""
    return closed.groupBy("window").agg(F.sum("n_ticks").alias("counted_ticks"))


def start_windows(
    spark: SparkSession,
    admitted_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    result: Callable[[DataFrame], DataFrame] = top_volume,
    w: Windowing = DEFAULT_WINDOW,
    lateness_seconds: int = LATENESS_SECONDS,
    available_now: bool = False,
    interval: str = NO_PAUSE,
) -> StreamingQuery:
    """Total the ticks that ``start_admission`` writes to ``admitted_dir``, and write each window once, when it closes.

    ``result`` turns the closed windows of a micro-batch, one row per window and
    symbol with ``total_volume`` and ``n_ticks``, into rows of the output table.
    All symbols of a window close together.  Use the windows and the lateness of
    the first stream.
    """
    # Whole micro-batches only: no limit on the number of files.
    ticks = spark.readStream.schema(f"{ADMITTED}, batch_id int").parquet(f"{admitted_dir}/ticks")
    windowed = with_window(ticks.withWatermark("ts", f"{lateness_seconds} seconds"), w)
    reached = windowed.where(F.col("closed_until").isNull() | (F.col("window.end") > F.col("closed_until")))
    totals = reached.groupBy("window", "symbol").agg(total(F.col("volume")).alias("total_volume"), F.count("*").alias("n_ticks"))

    def write(closed: DataFrame, batch_id: int) -> None:
        # Rows without a symbol only carry the time.
        replace_batch(flatten_window(result(closed.where("symbol IS NOT NULL"))), output_dir, batch_id)

    return start_stream(totals.writeStream.outputMode("append").foreachBatch(write), checkpoint_dir, available_now, interval)


def reconcile_late_ticks(live: DataFrame, replay: DataFrame) -> DataFrame:
    """How often the live job and a replay hold each late tick, as ``live_copies`` and ``replay_copies``."""
    held = [df.select(*LATE_COLUMNS, F.lit(i).alias("live")) for df, i in ((live, 1), (replay, 0))]
    live_copies, all_copies = F.sum("live").cast("long"), F.count("*")
    copies = held[0].union(held[1]).groupBy(*LATE_COLUMNS).agg(live_copies.alias("live_copies"), (all_copies - live_copies).alias("replay_copies"))
    return copies


def reconcile_windows(lines: DataFrame, counted: DataFrame, late: DataFrame, w: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Per window, the ticks that the delivered ``lines`` hold, those counted in it and those recorded as too late.

    ``counted`` has ``window_start`` and ``counted_ticks``; ``late`` is the first stream's table, on the arrival clock.
    """
    ticks = with_window(decode_quotes(lines), w).groupBy("window").agg(F.count("*").alias("n_ticks"))
    missed = with_window(late.select("ts", "closed_until"), w).where(F.col("window.end") <= F.col("closed_until"))
    missed = missed.groupBy("window").agg(F.count("*").alias("late_ticks"))
    joined = flatten_window(ticks.join(missed, "window", "full")).join(counted.select("window_start", "counted_ticks"), "window_start", "full")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_ticks", "counted_ticks", "late_ticks")]
    return joined.select("window_start", "window_end", *counts)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Most traded symbol per window of quote time, with late ticks on record.")
    parser.add_argument("input_dir")
    parser.add_argument("output_dir", help="gets the folders windows, late, ticks and latest")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--lateness", type=int, default=LATENESS_SECONDS, help="seconds")
    parser.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("quotestream-admission").getOrCreate()
    options = {"lateness_seconds": args.lateness, "available_now": args.available_now}
    first = start_admission(spark, read_feed(spark, args.input_dir, streaming=True), args.output_dir, f"{args.checkpoint}/admission", **options)
    if args.available_now:
        first.awaitTermination()
    second = start_windows(spark, args.output_dir, f"{args.output_dir}/windows", f"{args.checkpoint}/windows", **options)
    if args.available_now:
        second.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
