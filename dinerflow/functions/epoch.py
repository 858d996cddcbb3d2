"""Epoch-second arithmetic that does not depend on the session time zone.

Dates are derived by integer division of epoch seconds, so a job gives the same
UTC dates whatever ``spark.sql.session.timeZone`` the caller uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400
# 2012-01-01T00:00:00Z and 2013-01-01T00:00:00Z in epoch seconds.
YEAR_2012_START = 1325376000
YEAR_2012_END = 1356998400
EPOCH_DATE = "1970-01-01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(c) -> Column:
    """UTC calendar date of epoch seconds."""
    days = F.floor(_col(c) / F.lit(DAY_SECONDS)).cast("int")
    return F.date_add(F.lit(EPOCH_DATE).cast("date"), days)


def epoch_month(c) -> Column:
    """First day of the UTC month of epoch seconds."""
    return F.trunc(epoch_to_date(c), "month")


def date_to_epoch(c) -> Column:
    """Epoch seconds of 00:00 UTC of a date."""
    return F.datediff(_col(c), F.lit(EPOCH_DATE).cast("date")).cast("long") * F.lit(DAY_SECONDS)


def in_year_2012(c) -> Column:
    """Epoch seconds within calendar year 2012 UTC, as a range the scan can push down."""
    c = _col(c)
    return (c >= F.lit(YEAR_2012_START)) & (c < F.lit(YEAR_2012_END))


def window_start(c, origin, width: int = DAY_SECONDS) -> Column:
    """Start of the tumbling window of ``width`` seconds aligned to ``origin``."""
    c = _col(c)
    o = _col(origin) if not isinstance(origin, int) else F.lit(origin)
    return o + F.floor((c - o) / F.lit(width)).cast("long") * F.lit(width)


def utc_timestamp(microseconds) -> Column:
    """The UTC date and time, without time zone, of microseconds since 1970."""
    seconds = _col(microseconds).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit(EPOCH_DATE).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_microseconds(time) -> Column:
    """Microseconds since 1970 of a UTC date and time without time zone."""
    c = _col(time)
    seconds = F.unix_date(c.cast("date")).cast("long") * DAY_SECONDS + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
