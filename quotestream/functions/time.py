"""Clocks: payload timestamps, producer epochs in file names, and UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payload's bar time: "2025-06-12 14:39:00", no zone, read as UTC.
PAYLOAD_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# The producer's epoch in a feed file's name: ".../stocks_price_1750425844.8531184.json".
FILE_EPOCH_PATTERN = r"stocks_price_([0-9]+)(?:\.([0-9]*))?\.json$"


def payload_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC TIMESTAMP; null for any other form.

    The zone is given explicitly, so the result does not depend on the
    session time zone.
    """
    well_formed = F.coalesce(text.rlike(PAYLOAD_TIME_PATTERN), F.lit(False))
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(well_formed, parsed)


def epoch_from_file_name(file_name: Column) -> Column:
    """The epoch in a feed file's name as a TIMESTAMP, truncated to whole microseconds.

    The integer and fraction digits are combined as text, so no rounding
    happens; a name without such a number gives null.
    """
    seconds = F.regexp_extract(file_name, FILE_EPOCH_PATTERN, 1)
    fraction = F.regexp_extract(file_name, FILE_EPOCH_PATTERN, 2)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0")
    total = F.try_add(
        F.try_multiply(seconds.try_cast("bigint"), F.lit(1_000_000)),
        micros.try_cast("bigint"),
    )
    return F.when(seconds != "", F.timestamp_micros(total))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
