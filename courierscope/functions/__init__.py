"""Column expressions: missing tokens, lenient numbers and dates, rounding, JSON."""

from courierscope.functions.json import decode_json, encode_json, is_json_object, json_keys
from courierscope.functions.lookup import fill_default, map_category
from courierscope.functions.measures import percent_of, round_half_up
from courierscope.functions.text import (
    MISSING_TOKENS,
    clock_hour,
    is_missing,
    normalize_missing,
    parse_day_month_year,
    to_number,
)

__all__ = [
    "MISSING_TOKENS",
    "clock_hour",
    "decode_json",
    "encode_json",
    "fill_default",
    "is_json_object",
    "is_missing",
    "json_keys",
    "map_category",
    "normalize_missing",
    "parse_day_month_year",
    "percent_of",
    "round_half_up",
    "to_number",
]
