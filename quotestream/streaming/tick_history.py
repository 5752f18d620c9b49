"""A tick history that holds every quote once, however often and however late it is delivered.

Each micro-batch is compared with the stored days that its quotes belong to, and
adds only what they lack.  There is no time limit: a file delivered again after
months adds nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotestream.functions.time import utc_date
from quotestream.schema import MEASURES
from quotestream.session import make_folder
from quotestream.sinks.files import replace_batch
from quotestream.sources.decode import decode_elements
from quotestream.streaming.admission import NO_PAUSE, start_stream

#: Quotes are the same if all of these are equal.
QUOTE = ["symbol", "ts", *MEASURES]
STORED = (
    "symbol string, ts timestamp, " + ", ".join(f"{m} double" for m in MEASURES) + ", source_file string, arrival_ts timestamp, day date, batch_id string"
)


def _first(history: DataFrame) -> DataFrame:
    """Each different quote with its first delivery."""
    return history.groupBy("day", *QUOTE).agg(F.min(F.struct("arrival_ts", "source_file")).alias("first"))


def _stored(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{output_dir}/ticks")


def read_tick_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every different quote so far, with the file that delivered it first and that file's arrival.

    A quote is stored again only if a file read later had delivered it earlier.
    """
    return _first(_stored(spark, output_dir)).select(*QUOTE, "first.source_file", "first.arrival_ts")


def start_tick_history(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = NO_PAUSE,
) -> StreamingQuery:
    """Store the quotes of a stream of feed lines in ``output_dir``/ticks, by the UTC day of the quote's own time.

    Rejected lines and elements, those with a bad timestamp among them, go to
    ``output_dir``/quarantine with the reason.
    """
    make_folder(spark, f"{output_dir}/ticks")

    def store(batch: DataFrame, number: int) -> None:
        # Other jobs, with checkpoints of their own, number their micro-batches from 0, too.
        batch_id = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{number}"
        elements = decode_elements(batch, clock="event", keep=["file_name", "line_no", "arrival_ts", "value"])
        elements = elements.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = elements.where("reason IS NOT NULL").select("file_name", "line_no", "element_no", "value", "reason")
            replace_batch(rejected, f"{output_dir}/quarantine", batch_id)
            ticks = elements.where("reason IS NULL").withColumn("day", utc_date(F.col("ts"))).withColumnRenamed("file_name", "source_file")
            days = [row.day for row in ticks.select("day").distinct().collect()]
            # Without this micro-batch's own rows, which are there if it is repeated after a failure.
            known = _stored(batch.sparkSession, output_dir).where(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
            both = _first(ticks).join(_first(known).withColumnRenamed("first", "known"), ["day", *QUOTE], "left")
            new = both.where(F.col("known").isNull() | (F.col("first") < F.col("known")))
            replace_batch(new.select(*QUOTE, "first.source_file", "first.arrival_ts", "day"), f"{output_dir}/ticks", batch_id, "day")
        finally:
            elements.unpersist()

    return start_stream(lines.writeStream.foreachBatch(store), checkpoint_dir, available_now, interval)
