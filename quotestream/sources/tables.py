"""Readers for the stored tables: the tick history, the symbol listing and landed feed lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.schema import FEED_LINE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Where a table named ``name`` lives in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_quote_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded one-minute bar history, as stored (DECIMAL prices, BIGINT volume).

    Only the columns a query selects are read: Parquet prunes the rest.
    """
    return spark.read.parquet(table_path(tables_dir, "quote_ticks"))


def read_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing of tradable symbols."""
    return spark.read.parquet(table_path(tables_dir, "symbols"))


def _since(lines: DataFrame, since: datetime | str | None) -> DataFrame:
    if since is None:
        return lines
    instant = F.lit(since).cast("timestamp") if isinstance(since, str) else F.lit(since)
    return lines.where(F.col("arrival_ts") >= instant)


def read_feed_table(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    since: datetime | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed feed lines (``file_name, line_no, arrival_ts, value``) from Parquet.

    ``since`` keeps only files that arrived at or after that instant; the
    filter reaches the Parquet scan, so older row groups are skipped.  With
    ``streaming`` the folder is watched for new files.
    """
    if streaming:
        reader = spark.readStream.schema(FEED_LINE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.parquet(path)
    else:
        lines = spark.read.parquet(path)
    return _since(lines.select(*FEED_LINE_SCHEMA.fieldNames()), since)


def read_feed_since(spark: SparkSession, tables_dir: str, since: datetime | str) -> DataFrame:
    """Stored feed lines of files that arrived at or after ``since``, unparsed."""
    return read_feed_table(spark, table_path(tables_dir, "feed_lines"), since=since)
