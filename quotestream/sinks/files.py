"""Writing window results so that a rewrite replaces exactly the windows it holds.

Every writer uses dynamic partition overwrite: the folders of the windows (or
days) present in the data are replaced and all others are left alone.  A
retried task, a replayed micro-batch or a rerun of a backfill therefore
never duplicates output.  Rows are shuffled by window first, so each window's
folder gets exactly one file, and many windows are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.numbers import java_double_text
from quotestream.functions.time import utc_date


def _window_end_ms(df: DataFrame) -> F.Column:
    if "window" in df.columns:
        return F.unix_millis(F.col("window.end"))
    return F.unix_millis(F.col("window_end"))


def _write_text_by_window(lines: DataFrame, path: str) -> None:
    # An explicit task count: each window's folder costs a file commit whatever
    # its size, so adaptive execution must not coalesce the many small windows
    # into a few tasks by bytes.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartition(tasks, "window_end_ms")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_end_ms")
        .text(path)
    )


def result_lines(df: DataFrame, measure: str) -> DataFrame:
    """``window_end_ms`` and ``(symbol,value)`` text lines for a per-symbol result."""
    text = F.concat(F.lit("("), F.col("symbol"), F.lit(","), F.coalesce(java_double_text(F.col(measure)), F.lit("null")), F.lit(")"))
    return df.select(_window_end_ms(df).alias("window_end_ms"), text.alias("value"))


def write_results(df: DataFrame, path: str, measure: str) -> None:
    """One folder ``window_end_ms=<ms>`` per window, holding one ``(symbol,value)`` line per symbol."""
    _write_text_by_window(result_lines(df, measure), path)


def write_report(df: DataFrame, path: str) -> None:
    """One folder ``window_end_ms=<ms>`` per window, holding a one-line file with its ``message``."""
    _write_text_by_window(df.select(_window_end_ms(df).alias("window_end_ms"), F.col("message").alias("value")), path)


def read_text_by_window(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read back a per-window text folder: ``window_end_ms BIGINT`` and one text column."""
    lines = spark.read.schema("value string, window_end_ms bigint").option("basePath", path).text(path)
    return lines.select("window_end_ms", F.col("value").alias(column))


def write_by_day(df: DataFrame, path: str, time_col: str = "window_start") -> None:
    """A Parquet table partitioned by the UTC date of ``time_col``; a rerun replaces its days only."""
    (
        df.withColumn("window_date", utc_date(F.col(time_col)))
        .hint("rebalance", "window_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_date")
        .parquet(path)
    )


def replace_batch(rows: DataFrame, path: str, batch_id: int | str, *parts: str) -> None:
    """Make ``rows`` a micro-batch's part of a Parquet table, with folders by ``parts`` and ``batch_id``.

    A folder appears, or is replaced, as a whole, so that a repeated
    micro-batch adds nothing.
    """
    table = rows.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(*parts, "batch_id")
    table.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
