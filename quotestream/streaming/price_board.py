"""A board with the latest quote of every symbol, kept up to date as feed files arrive.

Spark keeps one row of state per symbol.  Every micro-batch publishes the whole
board as a new version, and readers take the last version that is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotestream.schema import MEASURES
from quotestream.session import folder_exists, make_folder
from quotestream.sources.decode import decode_elements
from quotestream.streaming.admission import NO_PAUSE, start_stream

BOARD = "symbol string, ts timestamp, " + ", ".join(f"{m} double" for m in MEASURES) + ", source_file string, arrival_ts timestamp"
#: Versions of its own that a running job leaves for readers that are still busy with them.
KEPT_VERSIONS = 10


def latest_quotes(lines: DataFrame) -> DataFrame:
    """Each symbol's valid quote with the latest time of its own; of several, the one delivered last.

    Works on stored lines and on a stream.  The order of the lines doesn't matter.
    """
    delivery = ["arrival_ts", "file_name", "line_no"]
    quotes = decode_elements(lines, clock="event", keep=delivery).where("reason IS NULL")
    last = quotes.groupBy("symbol").agg(F.max(F.struct("ts", *delivery, "element_no", *MEASURES)).alias("q"))
    return last.select("symbol", "q.ts", *[f"q.{m}" for m in MEASURES], F.col("q.file_name").alias("source_file"), "q.arrival_ts")


def _versions(spark: SparkSession, output_dir: str) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    listed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in listed]
    return sorted(int(name.removeprefix("version-")) for name in names if name.startswith("version-"))


def read_price_board(spark: SparkSession, output_dir: str) -> DataFrame:
    """The board as last published; empty before the first micro-batch."""
    for version in reversed(_versions(spark, output_dir)):
        if folder_exists(spark, f"{output_dir}/version-{version}/_SUCCESS"):
            return spark.read.schema(BOARD).parquet(f"{output_dir}/version-{version}")
    return spark.createDataFrame([], BOARD)


def start_price_board(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = NO_PAUSE,
) -> StreamingQuery:
    """Keep the board of a stream of feed lines in ``output_dir``.

    A restart with the same checkpoint goes on from the same board.  Versions
    from earlier runs stay where they are.
    """
    make_folder(spark, output_dir)
    own: list[str] = []

    def publish(board: DataFrame, number: int) -> None:
        path = f"{output_dir}/version-{max(_versions(spark, output_dir), default=0) + 1}"
        # Symbols are brought up to date in many tasks; only finished rows move into few files.
        board.hint("rebalance").write.parquet(path)
        own.append(path)
        if len(own) > KEPT_VERSIONS:
            old = spark._jvm.org.apache.hadoop.fs.Path(own.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    writer = latest_quotes(lines).writeStream.outputMode("complete").foreachBatch(publish)
    return start_stream(writer, checkpoint_dir, available_now, interval)
