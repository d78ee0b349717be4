"""Product codes derived from the free-text item of a ledger line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes that are valid although they do not follow the letters-then-digits pattern.
# They are tried in this order, anywhere in the item, case-sensitively.
KNOWN_CODES = ["TIGIN", "TICAR", "TICHA"]

# The general pattern: 3 to 5 ASCII letters, one or more decimal digits of any script,
# then every ASCII letter that follows. The leftmost match wins.
CODE_PATTERN = r"[A-Za-z]{3,5}\p{Nd}+[A-Za-z]*"

# What a line gets when no code can be derived.
NO_CODE = "N/A"


def known_code(item: Column | str, codes: list[str] | None = None) -> Column:
    """The first listed code found anywhere in the item, else null."""
    item = F.col(item) if isinstance(item, str) else item
    codes = KNOWN_CODES if codes is None else codes
    out = None
    for code in codes:
        hit = item.contains(code)
        out = F.when(hit, F.lit(code)) if out is None else out.when(hit, F.lit(code))
    return out


def product_code(item: Column | str, codes: list[str] | None = None) -> Column:
    """Known code, else the leftmost pattern match, else ``N/A`` (also for a null item)."""
    item = F.col(item) if isinstance(item, str) else item
    return F.coalesce(known_code(item, codes), F.regexp_substr(item, F.lit(CODE_PATTERN)),
                      F.lit(NO_CODE))
