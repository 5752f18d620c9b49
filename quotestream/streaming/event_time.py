"""Quote-time windows with a watermark: which ticks count, which are late, and the side output.

The event-time job takes feed files one at a time in arrival order.  Before
a file, the watermark is the latest payload time in all earlier files minus
the allowed lateness; a tick counts in one of its windows only if that
window ends after the watermark, and a window is final once the watermark
passes its end.  This module states that rule as batch Spark jobs over a
backlog; ``admission`` applies the same rule to files as they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.aggregates import total
from quotestream.operators.ranking import window_leader
from quotestream.operators.windows import flatten_window
from quotestream.schema import DEFAULT_WINDOW, Windowing
from quotestream.session import shared_dir
from quotestream.sources.decode import decode_volume

LATENESS_SECONDS = 60

LATE_COLUMNS = ["file_name", "line_no", "arrival_ts", "symbol", "ts", "volume", "windows_missed"]


def _seconds(interval: str) -> int:
    number, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(number) * scale


def event_ticks(lines: DataFrame) -> DataFrame:
    """Volume ticks on the payload clock, keeping the file, line and arrival they came from."""
    return decode_volume(lines, clock="event", keep=["file_name", "line_no", "arrival_ts"])


def _decoded_once(lines: DataFrame) -> DataFrame:
    """Event ticks decoded once and checkpointed to the shared folder.

    The replays read the ticks three times (the ticks themselves, per-file
    maxima and per-hour maxima); decoding JSON is the costly step, so it is
    done once and its result kept on shared storage, where it also survives
    the loss of an executor.
    """
    shared_dir(lines.sparkSession)
    return event_ticks(lines).checkpoint(eager=True)


def file_watermarks(
    ticks: DataFrame, lateness_seconds: int = LATENESS_SECONDS, before: int | None = None
) -> DataFrame:
    """Per file, the watermark in force before it: max tick time of all earlier files minus lateness.

    Files are ordered by ``(arrival_ts, file_name)``.  They are range
    partitioned in that order, which samples the keys and so balances the
    tasks even when one hour holds most files; each range takes its running
    maximum, and the maxima of earlier ranges (one row per range, so bounded
    by the partition count) are broadcast back.  The ranged files are
    checkpointed so both uses see the same ranges.  ``before`` is the latest
    tick time of files seen earlier, if any, in microseconds since 1970.  ``watermark`` is null before the
    first tick; ``file_max`` is the file's own latest tick.
    """
    shared_dir(ticks.sparkSession)
    files = ticks.groupBy("arrival_ts", "file_name").agg(F.max("ts").alias("file_max"))
    ranged = (
        files.repartitionByRange("arrival_ts", "file_name")
        .withColumn("range_id", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_range = (
        Window.partitionBy("range_id").orderBy("arrival_ts", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    )
    ranged = ranged.withColumn("earlier_in_range", F.max("file_max").over(in_range))
    lower = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy("range_id")
        .agg(F.max("file_max").alias("range_max"))
        .select("range_id", F.max("range_max").over(lower).alias("earlier_ranges"))
    )
    latest_before = F.greatest("earlier_in_range", "earlier_ranges", F.timestamp_micros(F.lit(before).cast("long")))
    return ranged.join(F.broadcast(ranges), "range_id").select(
        "arrival_ts",
        "file_name",
        "file_max",
        (latest_before - F.make_interval(secs=F.lit(lateness_seconds))).alias("watermark"),
    )


def missed_windows(ts: Column, watermark: Column, w: Windowing = DEFAULT_WINDOW) -> Column:
    """How many of the windows that hold ``ts`` had closed at ``watermark``; 0 if that is null."""
    closed = F.filter(_window_ends(ts, w), lambda end: F.coalesce(end <= watermark, F.lit(False)))
    return F.size(closed).cast("int")


def _window_ends(ts: Column, w: Windowing) -> Column:
    """The ends of every window holding ``ts``, as an array of TIMESTAMPs."""
    length, slide, offset = (_seconds(w.length), _seconds(w.slide), _seconds(w.offset))
    slide_us, length_us, offset_us = slide * 1_000_000, length * 1_000_000, offset * 1_000_000
    last_start = F.floor((F.unix_micros(ts) - F.lit(offset_us)) / F.lit(slide_us)) * F.lit(slide_us) + F.lit(offset_us)
    ks = F.sequence(F.lit(0), F.lit(length // slide - 1))
    return F.transform(ks, lambda k: F.timestamp_micros(last_start - k * F.lit(slide_us) + F.lit(length_us)))


def late_ticks_replay(
    lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Ticks that miss one or both of their windows because their file came after the windows closed."""
    ticks = _decoded_once(lines)
    marks = file_watermarks(ticks, lateness_seconds)
    with_mark = ticks.join(marks.drop("file_max"), ["arrival_ts", "file_name"], "left")
    missed = missed_windows(F.col("ts"), F.col("watermark"), w)
    late = with_mark.withColumn("windows_missed", missed).where(F.col("windows_missed") > 0)
    return late.select(*LATE_COLUMNS)


def top_volume_event_time_replay(
    lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Top symbol by volume per quote-time window, by the per-file watermark rule, as one batch job.

    A tick counts in each of its windows that ends after the watermark of
    its file; a window is reported once the final watermark (latest tick
    time minus lateness) has passed its end.
    """
    ticks = _decoded_once(lines)
    marks = file_watermarks(ticks, lateness_seconds)
    counted = (
        ticks.join(marks.drop("file_max"), ["arrival_ts", "file_name"], "left")
        .withColumn("window", F.window("ts", w.length, w.slide, w.offset))
        .where(F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark")))
    )
    per_symbol = counted.groupBy("window", "symbol").agg(total(F.col("volume")).alias("total_volume"))
    # The final watermark is one value, evaluated as a scalar subquery over the per-file maxima.
    final_mark = marks.select(F.max("file_max")).scalar() - F.make_interval(secs=F.lit(lateness_seconds))
    closed = per_symbol.where(F.col("window.end") <= final_mark)
    return flatten_window(window_leader(closed, "total_volume"))
