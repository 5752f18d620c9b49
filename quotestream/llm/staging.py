"""Tables that a job writes to the shared folder and reads back.

A staged table cuts the lineage: a lost executor costs a reread, not a rerun,
and Spark knows the table's true size when it picks a join.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotestream.session import run_dir


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python workers fewer rows at a time: texts are much longer than the values the default is made for."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and return the written table."""
    path = run_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like ``staged``, with the rows in files by ``key``, so that a join on it moves only the other side.

    The catalog entry, which bucketed files need, goes again as soon as the table is known; the files stay.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(buckets, key).option("compression", "zstd").option("path", run_dir(spark, name))
    with small_batches(spark):
        writer.saveAsTable(table)
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return written
