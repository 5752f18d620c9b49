"""Decoding feed lines into ticks, and listing what decoding rejects.

A feed line is one JSON array of quote snapshots.  Each line is parsed once
with ``from_json`` into ``ARRAY<VARIANT>``, which keeps every element's own
JSON type, so an element that is a number, a string or null is told apart
from an object, and a price given as a quoted string from one given as a
number.  Everything stays inside Spark's JVM expressions; no Python runs
per row.

Rules:

* A line is valid if, after leading white space, it is one JSON array; text
  after its closing bracket is ignored.  Blank, truncated or non-array lines
  are invalid as a whole; ``[]`` is valid and holds nothing.
* An element is valid if it is an object with a non-null ``symbol`` (a
  string, or a number taken as its text), an object ``priceData``, and each
  requested measure present as a JSON number or a string that, trimmed,
  reads as a finite decimal or exponent number.  Keys are case-sensitive and
  unknown keys are ignored.
* The clock decides each tick's time: the line's ``arrival_ts``
  (``"arrival"``), the element's payload ``timestamp`` (``"event"``, which
  must then be ``yyyy-MM-dd HH:mm:ss``, read as UTC) or the producer epoch in
  the file name (``"file_name"``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions.numbers import finite_number
from quotestream.functions.time import epoch_from_file_name, payload_time
from quotestream.schema import MEASURES, PRICES

CLOCKS = ("arrival", "event", "file_name")
ON_ERROR = ("drop", "fail")

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _line_reason(value: Column) -> Column:
    return (
        F.when(F.trim(value) == "", F.lit("blank line"))
        .when(~F.ltrim(value).startswith("["), F.lit("not a JSON array"))
        .otherwise(F.lit("malformed JSON array"))
    )


def _element_type(fields: Sequence[str]) -> str:
    """What is read of an element, all in one go, as one reading per value is slower."""
    prices = ", ".join(f"{f}: string" for f in fields)
    return f"struct<symbol: variant, timestamp: string, priceData: struct<{prices}>>"


def elements(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each line, and one row per invalid line.

    Columns: ``keep`` (line columns carried along), ``element_no`` (1-based,
    null for an invalid line), ``e`` (the element as VARIANT) and
    ``line_reason`` (null unless the whole line is invalid).  ``[]`` gives
    no row.
    """
    parsed = lines.select(
        *keep,
        F.from_json(F.col("value"), "array<variant>").alias("arr"),
        _line_reason(F.col("value")).alias("bad_line"),
    )
    entries = F.when(
        F.col("arr").isNull(),
        F.array(F.struct(F.lit(None).cast("int").alias("element_no"), F.lit(None).cast("variant").alias("e"))),
    ).otherwise(
        F.transform(F.col("arr"), lambda e, i: F.struct((i + 1).alias("element_no"), e.alias("e")))
    )
    return parsed.select(
        *keep,
        F.when(F.col("arr").isNull(), F.col("bad_line")).alias("line_reason"),
        F.inline(entries),
    )


def _clock_time(clock: str, timestamp_text: Column) -> Column:
    if clock == "arrival":
        return F.col("arrival_ts")
    if clock == "event":
        return payload_time(timestamp_text)
    return epoch_from_file_name(F.col("file_name"))


def decode_elements(
    lines: DataFrame,
    clock: str = "arrival",
    fields: Sequence[str] = MEASURES,
    price_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every element with its decoded values and, if it is invalid, why.

    Columns: ``keep``, ``element_no``, ``symbol``, ``ts``, one column per
    field (null when that field is invalid), ``reason`` (null for a valid
    element under all of ``fields``) and ``volume_reason`` (the same rule
    applied to ``volume`` alone, when ``volume`` is among the fields).
    """
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}, not {clock!r}")
    unknown = [f for f in fields if f not in MEASURES]
    if unknown:
        raise ValueError(f"unknown fields {unknown}; choose from {MEASURES}")

    needed = list(keep)
    if clock == "arrival" and "arrival_ts" not in needed:
        needed.append("arrival_ts")
    if clock == "file_name" and "file_name" not in needed:
        needed.append("file_name")
    rows = elements(lines, keep=needed)

    rows = rows.withColumn("obj", F.expr(f"try_variant_get(e, '$', '{_element_type(fields)}')"))
    symbol_type = F.expr("schema_of_variant(obj.symbol)")
    symbol_ok = (symbol_type == "STRING") | symbol_type.rlike(_NUMERIC_TYPES)
    rows = rows.withColumns(
        {
            "symbol": F.when(symbol_ok, F.expr("try_variant_get(obj.symbol, '$', 'string')")),
            "pd": F.col("obj.priceData"),
        }
    )
    values = {f: finite_number(F.col(f"pd.{f}"), price_type if f in PRICES else "double") for f in fields}
    rows = rows.withColumns(values).withColumn("ts", _clock_time(clock, F.col("obj.timestamp")))

    # Checks in the order they are reported; the first failing one is the reason.
    element_checks = [
        (F.col("line_reason").isNotNull(), F.col("line_reason")),
        (F.col("obj").isNull(), F.lit("element is not an object")),
        (F.col("symbol").isNull(), F.lit("symbol missing, null or not text")),
        (F.col("pd").isNull(), F.lit("priceData missing or not an object")),
    ]
    clock_checks = []
    if clock == "event":
        clock_checks = [(F.col("ts").isNull(), F.lit("timestamp missing or not yyyy-MM-dd HH:mm:ss"))]
    elif clock == "file_name":
        clock_checks = [(F.col("ts").isNull(), F.lit("file name carries no epoch"))]

    def field_check(field: str) -> tuple[Column, Column]:
        return (F.col(field).isNull(), F.lit(f"{field} missing, null or not a finite number"))

    def reason_of(checks: list[tuple[Column, Column]]) -> Column:
        return F.coalesce(*[F.when(bad, msg) for bad, msg in checks])

    all_checks = element_checks + [field_check(f) for f in fields] + clock_checks
    out = rows.withColumn("reason", reason_of(all_checks))
    columns = [*keep, "element_no", "symbol", "ts", *fields, "reason"]
    if "volume" in fields:
        volume_checks = element_checks + [field_check("volume")] + clock_checks
        out = out.withColumn("volume_reason", reason_of(volume_checks))
        columns.append("volume_reason")
    # Each decoded row passes through a one-element generator.  Without it the
    # optimizer inlines every VARIANT lookup into the validity filter as well as
    # the projection after it, and decoding runs several times per element.
    return out.select(F.inline(F.array(F.struct(*columns))))


def decode_quotes(
    lines: DataFrame,
    clock: str = "arrival",
    fields: Sequence[str] = MEASURES,
    price_type: str = "double",
    on_error: str = "drop",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Feed lines to ticks: ``symbol, ts`` and the requested ``fields``, one row per valid element.

    Repeated lines and elements all give rows; nothing is deduplicated.
    ``on_error="drop"`` skips invalid lines and elements; ``"fail"`` makes
    any action on the result fail on the first one, so nothing partial is
    returned or written.  ``price_type="decimal(18,4)"`` keeps exact prices.
    Pass only the fields a job needs: a volume job that asks for
    ``["volume"]`` is not affected by bad prices.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    where = [c for c in ("file_name", "line_no") if c in lines.columns and c not in keep]
    carried = [*keep, *where] if on_error == "fail" else list(keep)
    decoded = decode_elements(lines, clock=clock, fields=fields, price_type=price_type, keep=carried)
    reason = F.col("reason")
    if on_error == "fail":
        place = [F.lit(" at "), F.coalesce(F.col("file_name"), F.lit("?"))] if "file_name" in carried else []
        if "line_no" in carried:
            place += [F.lit(" line "), F.col("line_no").cast("string")]
        place += [F.lit(" element "), F.coalesce(F.col("element_no").cast("string"), F.lit("-"))]
        problem = F.concat(F.lit("invalid feed input: "), reason, *place)
        decoded = decoded.where(F.coalesce(F.when(reason.isNotNull(), F.raise_error(problem)), F.lit(True)))
    else:
        decoded = decoded.where(reason.isNull())
    return decoded.select(*keep, "symbol", "ts", *fields)


def decode_volume(lines: DataFrame, clock: str = "arrival", keep: Sequence[str] = ()) -> DataFrame:
    """Feed lines to ``symbol, ts, volume``; prices are not read, so bad prices drop nothing."""
    return decode_quotes(lines, clock=clock, fields=["volume"], keep=keep)


def quarantine(lines: DataFrame, clock: str = "arrival", fields: Sequence[str] = MEASURES) -> DataFrame:
    """Every invalid line and element, with where it came from and why.

    One row per invalid line (``element_no`` null) and one per invalid
    element of a valid line; ``value`` is the whole line.  Every line gives
    decoded ticks, quarantine rows or both, except ``[]``.
    """
    keep = ["file_name", "line_no", "value"]
    decoded = decode_elements(lines, clock=clock, fields=fields, keep=keep)
    bad = decoded.where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "element_no", "value", "reason")
