"""A plain-Python statement of the feed decoding rules, used to check the Spark decoder.

It walks each line with Python's own JSON parser, one element at a time, so
it shares no code or technique with the Spark implementation.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone
from decimal import Decimal

MEASURES = ("open", "high", "low", "close", "volume")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
_FILE_EPOCH = re.compile(r"stocks_price_([0-9]+)(?:\.([0-9]*))?\.json$")


def _reject_constant(name):
    raise ValueError(name)


def parse_line(value: str):
    """The list of elements of a valid line, or None."""
    text = value.lstrip(" \t\r\n")
    if not text.startswith("["):
        return None
    try:
        parsed, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


def number(raw, as_decimal=False):
    if isinstance(raw, bool) or raw is None:
        return None
    if isinstance(raw, (int, float)):
        text = repr(raw)
    elif isinstance(raw, str):
        text = raw.strip()
        if not _NUMBER.fullmatch(text):
            return None
    else:
        return None
    value = float(text)
    if not math.isfinite(value):
        return None
    return Decimal(text).quantize(Decimal("0.0001")) if as_decimal else value


def payload_time(raw):
    if not isinstance(raw, str) or not _TIME.fullmatch(raw):
        return None
    try:
        return datetime.strptime(raw, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def file_time(name: str):
    m = _FILE_EPOCH.search(name)
    if not m:
        return None
    micros = int(m.group(1)) * 1_000_000 + int((m.group(2) or "")[:6].ljust(6, "0"))
    return datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc).replace(microsecond=micros % 1_000_000)


def decode_line(file_name, arrival_ts, value, clock="arrival", fields=MEASURES, as_decimal=False):
    """(valid ticks, number of invalid elements or -1 for an invalid line)."""
    elements = parse_line(value)
    if elements is None:
        return [], -1
    ticks, bad = [], 0
    for e in elements:
        tick = _decode_element(e, file_name, arrival_ts, clock, fields, as_decimal)
        if tick is None:
            bad += 1
        else:
            ticks.append(tick)
    return ticks, bad


def _decode_element(e, file_name, arrival_ts, clock, fields, as_decimal):
    if not isinstance(e, dict):
        return None
    symbol = e.get("symbol")
    if isinstance(symbol, bool) or not isinstance(symbol, (str, int, float)):
        return None
    price_data = e.get("priceData")
    if not isinstance(price_data, dict):
        return None
    values = {}
    for f in fields:
        v = number(price_data.get(f), as_decimal=as_decimal and f != "volume")
        if v is None:
            return None
        values[f] = v
    if clock == "arrival":
        ts = arrival_ts
    elif clock == "event":
        ts = payload_time(e.get("timestamp"))
    else:
        ts = file_time(file_name)
    if ts is None:
        return None
    return {"symbol": symbol if isinstance(symbol, str) else str(symbol), "ts": ts, **values}
