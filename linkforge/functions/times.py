"""Zone-free time helpers for ``TIMESTAMP_NTZ`` columns.

``date_trunc`` returns a zoned timestamp, so a round trip through the session
time zone could shift values near daylight-saving changes.  These helpers
subtract the unwanted part as an interval and keep the NTZ type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _seconds_with_fraction(ts: Column) -> Column:
    return F.date_part(F.lit("SECOND"), ts)


def floor_to_second(ts) -> Column:
    """Drop the fraction of a second."""
    ts = _col(ts)
    frac = _seconds_with_fraction(ts) - F.second(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), frac)


def floor_to_hour(ts) -> Column:
    """Cut to the start of the hour."""
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), _seconds_with_fraction(ts))


def day_of(ts) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(_col(ts))


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-free timestamp (fraction kept).

    Built from calendar fields, so no time zone enters the arithmetic.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("decimal(20,6)")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + _seconds_with_fraction(ts)
