"""Missing-value tokens of spreadsheet-style exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a CSV export uses for "no value" (the usual spreadsheet and pandas
# defaults). A value equal to one of them, exactly, is read as null.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def null_missing_tokens(c: Column | str) -> Column:
    """Null when the text equals a missing token exactly (case and white space count)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(MISSING_TOKENS), c)


def null_nan(c: Column | str) -> Column:
    """Null for NaN, the value unchanged otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
