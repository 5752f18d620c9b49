"""Column expressions: number and time parsing, and the feed's text formats."""

from quotestream.functions.numbers import finite_number, java_double_text, number_text_is_valid
from quotestream.functions.time import epoch_from_file_name, payload_time, utc_date

__all__ = [
    "epoch_from_file_name",
    "finite_number",
    "java_double_text",
    "number_text_is_valid",
    "payload_time",
    "utc_date",
]
