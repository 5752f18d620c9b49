"""The continuous analytics: Structured Streaming jobs over the feed folder.

Each job reads new feed files as a stream (those present at start too),
decodes them with the batch decoder, windows the ticks and writes every
window once, when the watermark passes its end.  Output goes through
``foreachBatch`` into writers that replace exactly the windows (or the
micro-batch) they hold, so a micro-batch replayed after a failure or a
restart from the checkpoint never duplicates or loses a window.

A tick's time is its file's arrival; the
watermark sits on the lines, before decoding, so every arriving file moves
time forward, even one that holds no valid quote.  A quiet feed therefore
needs a heartbeat file (a line ``[]`` is enough) to close its last windows.
A file that arrives over ``lateness`` behind a newer one misses the windows
closed by then; ``admission`` keeps such ticks on record, and also has windows
on the quotes' own time.

Run one from the command line::

    python -m quotestream.streaming.jobs moving_average <input_dir> <output_dir> \
        --checkpoint <dir> [--format text|parquet] [--available-now]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotestream.functions.text import profit_message, volume_message
from quotestream.operators import aggregates, indicators, ranking
from quotestream.operators.windows import flatten_window
from quotestream.schema import DEFAULT_WINDOW, MEASURES, Windowing
from quotestream.session import make_folder
from quotestream.sinks.files import write_report, write_results
from quotestream.sources.decode import decode_quotes, decode_volume
from quotestream.sources.files import read_feed
from quotestream.sources.tables import read_feed_table

BATCH_INTERVAL = "60 seconds"
# Two trigger intervals: a file seen one micro-batch after a newer one still reaches its windows.
ARRIVAL_LATENESS = "120 seconds"

SUMMARY_COLUMNS = ["window_start", "window_end", "symbol", "n_ticks", "sma", "avg_open", "total_volume", "gain", "loss"]
ALERT_SCHEMA = "window_start timestamp, window_end timestamp, symbol string, previous_state string, state string, rsi double, batch_id long"
SESSION_COLUMNS = ["symbol", "session_start", "session_end", "n_ticks", "low", "high", "total_volume"]


def feed_stream(
    spark: SparkSession, input_dir: str, source_format: str = "text", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed lines as a stream: raw JSON files (``"text"``) or landed line tables (``"parquet"``)."""
    if source_format == "text":
        return read_feed(spark, input_dir, streaming=True, max_files_per_trigger=max_files_per_trigger)
    if source_format == "parquet":
        return read_feed_table(spark, input_dir, streaming=True, max_files_per_trigger=max_files_per_trigger)
    raise ValueError(f"source_format must be 'text' or 'parquet', not {source_format!r}")


def _arrival_ticks(lines: DataFrame, lateness: str, fields=MEASURES, price_type: str = "decimal(28,8)") -> DataFrame:
    return decode_quotes(lines.withWatermark("arrival_ts", lateness), fields=fields, price_type=price_type)


# Each analytic: lines -> windowed result with a ``window`` struct.
def moving_average_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    return aggregates.moving_average(_arrival_ticks(lines, lateness), w)


def max_profit_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    best = ranking.max_profit(_arrival_ticks(lines, lateness), w)
    return best.withColumn("message", profit_message(F.col("symbol"), F.col("profit"), w.length))


def rsi_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    return indicators.rsi(_arrival_ticks(lines, lateness), w, mode="reference")


def rsi_bounded_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    return indicators.rsi(_arrival_ticks(lines, lateness), w, mode="bounded")


def rsi_alerts_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    """Gains and losses per window and symbol; the writer compares each symbol with its last alert."""
    return aggregates.gain_loss_totals(_arrival_ticks(lines, lateness), w, two_sided=False)


def top_volume_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    ticks = decode_volume(lines.withWatermark("arrival_ts", lateness))
    best = ranking.top_volume(ticks, w)
    return best.withColumn("message", volume_message(F.col("symbol"), F.col("total_volume")))


def window_summary_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    return aggregates.symbol_window_summary(_arrival_ticks(lines, lateness), w)


def trading_sessions_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    """A symbol's session closes once no tick has come for the length of a window."""
    return aggregates.trading_sessions(_arrival_ticks(lines, lateness, price_type="double"), w.length)


def rank_by_volume_stream(lines: DataFrame, w: Windowing = DEFAULT_WINDOW, lateness: str = ARRIVAL_LATENESS) -> DataFrame:
    """Total volume per window and symbol; the writer ranks each closed window, which a stream itself cannot."""
    return aggregates.trading_volume(decode_volume(lines.withWatermark("arrival_ts", lateness)), w)


def _text_output(kind: str, batch: DataFrame, path: str) -> None:
    """The feed's own output form: ``(symbol,value)`` lines or a one-line report per window."""
    if kind == "report":
        write_report(batch, path)
    else:
        write_results(batch, path, kind)


def _table_output(batch: DataFrame, path: str, columns: list[str], batch_id: int) -> None:
    # Append mode emits each closed window once, so a micro-batch owns its rows:
    # the partition batch_id=<id> is replaced whole when the batch is replayed.
    flat = flatten_window(batch) if "window" in batch.columns else batch
    (
        flat.select(*columns)
        .withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def window_writer(
    kind: str, output_dir: str, columns: list[str], table_dir: str | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a job: closed windows to text (or a table), and optionally a table too.

    ``kind`` is a measure column (``sma``, ``rsi``) for ``(symbol,value)``
    lines, ``report`` for the one-line ``message`` of each window, or
    ``table`` for Parquet only, and ``ranked`` for Parquet with each symbol's
    ``rank`` by total volume, and ``alerts`` for Parquet with changes of state.  A window closes whole in one micro-batch.  Every write replaces exactly the windows the
    micro-batch holds, so replays after a failure or a restart are idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if kind == "ranked":
            batch = ranking.rank_symbols(batch, "total_volume")
        if kind == "alerts":
            spark = batch.sparkSession
            make_folder(spark, output_dir)
            # A repeated micro-batch must not see its own alerts.
            given = spark.read.schema(ALERT_SCHEMA).parquet(output_dir).where(F.col("batch_id") < batch_id)
            batch = indicators.rsi_alerts(flatten_window(batch), given)
        if kind in TABLE_KINDS:
            _table_output(batch, output_dir, columns, batch_id)
            return
        if table_dir is None:
            _text_output(kind, batch, output_dir)
            return
        # Flat columns before caching: a cached plan holding the watermarked window struct fails to re-resolve.
        flat = flatten_window(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _text_output(kind, flat, output_dir)
            _table_output(flat, table_dir, columns, batch_id)
        finally:
            flat.unpersist()

    return write


_WINDOW = ["window_start", "window_end"]
#: Kinds of output that are Parquet tables only.
TABLE_KINDS = ("table", "ranked", "alerts")
JOBS: dict[str, tuple[Callable[..., DataFrame], str, list[str]]] = {
    "moving_average": (moving_average_stream, "sma", [*_WINDOW, "symbol", "sma"]),
    "max_profit": (max_profit_stream, "report", [*_WINDOW, "symbol", "profit"]),
    "rsi": (rsi_stream, "rsi", [*_WINDOW, "symbol", "rsi"]),
    "rsi_bounded": (rsi_bounded_stream, "rsi", [*_WINDOW, "symbol", "rsi"]),
    "rsi_alerts": (rsi_alerts_stream, "alerts", [*_WINDOW, "symbol", "previous_state", "state", "rsi"]),
    "top_volume": (top_volume_stream, "report", [*_WINDOW, "symbol", "total_volume"]),
    "rank_by_volume": (rank_by_volume_stream, "ranked", [*_WINDOW, "symbol", "total_volume", "rank"]),
    "trading_sessions": (trading_sessions_stream, "table", SESSION_COLUMNS),
    "window_summary": (window_summary_stream, "table", SUMMARY_COLUMNS),
}


def start_job(
    spark: SparkSession,
    analytic: str,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    source_format: str = "text",
    w: Windowing = DEFAULT_WINDOW,
    lateness: str | None = None,
    trigger_interval: str = BATCH_INTERVAL,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    table_dir: str | None = None,
) -> StreamingQuery:
    """Start one continuous analytic and return its running query.

    ``available_now`` processes everything present and stops, which suits
    catch-up runs and tests; otherwise a micro-batch runs every
    ``trigger_interval``.  Restarting with the same ``checkpoint_dir``
    resumes exactly where the job stopped.  ``table_dir`` also keeps the
    closed windows of a text-output job as a Parquet table.
    """
    if analytic not in JOBS:
        raise ValueError(f"analytic must be one of {sorted(JOBS)}, not {analytic!r}")
    build, kind, columns = JOBS[analytic]
    lines = feed_stream(spark, input_dir, source_format, max_files_per_trigger)
    kwargs = {"w": w} if lateness is None else {"w": w, "lateness": lateness}
    result = build(lines, **kwargs)
    stream = (
        result.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(window_writer(kind, output_dir, columns, table_dir))
        .queryName(f"quotestream_{analytic}")
    )
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=trigger_interval)
    return stream.start()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one continuous quote-feed analytic.")
    parser.add_argument("analytic", choices=sorted(JOBS))
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--format", default="text", choices=["text", "parquet"])
    parser.add_argument("--lateness", default=None)
    parser.add_argument("--interval", default=BATCH_INTERVAL)
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--table", default=None, help="also keep closed windows as Parquet here")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"quotestream-{args.analytic}").getOrCreate()
    provider = "spark.sql.streaming.stateStore.providerClass"
    if not spark.sparkContext.getConf().contains(provider):
        # Window state on local disk through RocksDB, not the executor heap; a
        # restart keeps the provider recorded in its checkpoint.
        spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    query = start_job(
        spark,
        args.analytic,
        args.input_dir,
        args.output_dir,
        args.checkpoint,
        source_format=args.format,
        lateness=args.lateness,
        trigger_interval=args.interval,
        available_now=args.available_now,
        table_dir=args.table,
        max_files_per_trigger=args.max_files_per_trigger,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
