"""Sale-date parsing and calendar features.

A typed sale date is accepted in exactly three forms, taken as typed (no trimming):

* ``yyyy-MM-dd``               - midnight of that day;
* ``yyyy-MM-dd HH:mm:ss``      - on a 24-hour clock;
* ``M/d/yyyy``                 - one- or two-digit month and day, month first.

Anything else, including impossible calendar dates such as 2024-02-30, gives null. Each
form is checked with an anchored regular expression and its parts are assembled with
``try_make_timestamp_ntz`` (``\\z``, as ``$`` would let a final line break pass), so no time zone and no lenient formatter is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _int(c: Column) -> Column:
    return c.cast("int")


def parse_sale_ts(c: Column | str) -> Column:
    """Typed sale date to ``timestamp_ntz``; null when it is not a valid date in the accepted forms.

    The anchored patterns only validate; the parts are then cut at fixed positions (ISO) or at
    the slashes, which is far cheaper per row than capturing groups.
    """
    c = F.col(c) if isinstance(c, str) else c
    zero = F.lit(0)
    year, month, day = _int(F.substring(c, 1, 4)), _int(F.substring(c, 6, 2)), _int(F.substring(c, 9, 2))
    iso_date = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    iso_dt = F.try_make_timestamp_ntz(year, month, day, _int(F.substring(c, 12, 2)),
                                      _int(F.substring(c, 15, 2)), _int(F.substring(c, 18, 2)))
    parts = F.split(c, "/")
    us_date = F.try_make_timestamp_ntz(_int(parts.getItem(2)), _int(parts.getItem(0)),
                                       _int(parts.getItem(1)), zero, zero, zero)
    return (F.when(c.rlike(ISO_DATE), iso_date)
            .when(c.rlike(ISO_DATETIME), iso_dt)
            .when(c.rlike(US_DATE), us_date))


def parse_date(c: Column | str) -> Column:
    """A typed date, read as :func:`parse_sale_ts` reads it, as a ``date``."""
    return F.to_date(parse_sale_ts(c))


def iso_week(c: Column | str) -> Column:
    """ISO 8601 week number (1..53); the year is not kept."""
    return F.weekofyear(c).cast("int")


def month_of(c: Column | str) -> Column:
    """Calendar month, 1..12."""
    return F.month(c).cast("int")


def whole_days_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later``, rounded down."""
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    later = F.col(later) if isinstance(later, str) else later
    seconds = F.timestamp_diff("SECOND", earlier, later)
    return F.floor(seconds / F.lit(86400)).cast("int")
