"""Column expressions: everything here is a native Spark expression, evaluated in codegen."""

from shelfcast.functions.codes import KNOWN_CODES, known_code, product_code
from shelfcast.functions.dates import iso_week, month_of, parse_sale_ts, whole_days_between
from shelfcast.functions.missing import MISSING_TOKENS, null_missing_tokens, null_nan

__all__ = [
    "KNOWN_CODES", "MISSING_TOKENS", "iso_week", "known_code", "month_of", "null_missing_tokens",
    "null_nan", "parse_sale_ts", "product_code", "whole_days_between",
]
