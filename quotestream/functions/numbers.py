"""Reading numbers from feed text and printing doubles as the feed's reports do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number, optionally signed, with white space around it:
# "187.7600", " 1.5 ", "1e3", "-.5E-2".  Not "1,000", "NaN", "Infinity" or "".
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_text_is_valid(text: Column) -> Column:
    """True when ``text`` reads as a decimal or exponent number (null stays false)."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def finite_number(text: Column, data_type: str = "double") -> Column:
    """The number in ``text`` as ``data_type``, or null unless it is valid and finite.

    ``data_type`` is ``"double"`` or a decimal type such as ``"decimal(18,4)"``;
    a decimal keeps the exact value of the text, exponent form included.
    """
    # This cast ignores white space around a number; the one to a decimal type gets text without it.
    as_double = text.try_cast("double")
    finite = number_text_is_valid(text) & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    value = as_double if data_type == "double" else _stripped(text).try_cast(data_type)
    return F.when(finite, value)


def java_double_text(value: Column) -> Column:
    """A DOUBLE printed in Java's ``Double.toString`` form: 192.3, 9038476.0, 1.2E7, 5.0E-4.

    This is Spark's own double-to-string cast, which runs in the JVM.
    """
    return value.cast("double").cast("string")
