"""Accounts of what the feed delivered, and corrections of what was published before all of it was there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.time import epoch_from_file_name
from quotestream.operators.aggregates import trading_volume
from quotestream.operators.ranking import window_leader
from quotestream.operators.windows import flatten_window, with_window
from quotestream.schema import DEFAULT_WINDOW, Windowing
from quotestream.sources.decode import decode_elements


def audit_files(lines: DataFrame) -> DataFrame:
    """One row per feed file: when it was written and arrived, what it held, and the first earlier file it repeats.

    Files repeat each other if they have the same line numbers with the same
    text, whatever the order of the stored rows; a file without a valid quote
    repeats none.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "value"), 256)
    distinct = lines.groupBy("file_name", "line_no", digest.alias("digest")).agg(F.min("arrival_ts").alias("arrival_ts"), F.count("*").alias("copies"))
    # The exclusive or of all lines' digests does not depend on their order; 60 bits fit a BIGINT.
    content = [F.bit_xor(F.conv(F.substring("digest", at, 15), 16, 10).cast("long")) for at in (1, 16, 31, 46)]
    files = distinct.groupBy("file_name").agg(
        F.min("arrival_ts").alias("arrival_ts"),
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count_distinct("line_no")).alias("repeated_rows"),
        F.struct(F.count("*"), *content).alias("content"),
    )
    element = decode_elements(lines, keep=["file_name"])
    decoded = element.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("n_ticks"),
        F.count_if(F.col("element_no").isNull()).alias("bad_lines"),
        F.count_if(F.col("reason").isNotNull() & F.col("element_no").isNotNull()).alias("bad_elements"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_ticks", "bad_lines", "bad_elements")]
    audited = files.join(decoded, "file_name", "left").select("file_name", "arrival_ts", "n_rows", "repeated_rows", *counts, "content")
    telling = F.when(F.col("n_ticks") > 0, F.col("content"))
    first = audited.where("n_ticks > 0").groupBy(F.col("content").alias("same")).agg(F.min(F.struct("arrival_ts", "file_name")).alias("first"))
    earlier = F.when(F.col("first.file_name") != F.col("file_name"), F.col("first.file_name"))
    return audited.join(first, telling == F.col("same"), "left").select(
        "file_name", epoch_from_file_name(F.col("file_name")).alias("written_ts"), "arrival_ts", "n_rows", "repeated_rows",
        "n_ticks", "bad_lines", "bad_elements", earlier.alias("repeats_file"),
    )


def leader_corrections(
    ticks: DataFrame, published: DataFrame, late: DataFrame, lateness_seconds: int, w: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Closed windows whose most traded symbol or total changes once late ticks count, with both results.

    ``ticks`` are all ticks on the quotes' own time; ``published`` has
    ``window_start, symbol, total_volume``; ``late`` has ``ts`` and
    ``closed_until`` of the ticks that missed a window.  Only windows that a
    tick missed are totalled anew.
    """
    closed = ticks.select(F.max("ts")).scalar() - F.make_interval(secs=F.lit(lateness_seconds))
    missed = with_window(late.select("ts", "closed_until"), w).where(F.col("window.end") <= F.col("closed_until"))
    missed = missed.select(F.col("window").alias("missed")).distinct()
    totals = trading_volume(ticks, w).join(missed, F.col("window") == F.col("missed"), "left_semi")
    final = flatten_window(window_leader(totals.where(F.col("window.end") <= closed), "total_volume"))
    before = published.select("window_start", F.col("symbol").alias("published_symbol"), F.col("total_volume").alias("published_volume"))
    same = F.col("published_symbol").eqNullSafe(F.col("symbol")) & F.col("published_volume").eqNullSafe(F.col("total_volume"))
    return final.join(before, "window_start", "left").where(~same).select(
        "window_start", "window_end", "published_symbol", "published_volume",
        F.col("symbol").alias("final_symbol"), F.col("total_volume").alias("final_volume"),
    )
