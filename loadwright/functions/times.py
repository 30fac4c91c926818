"""Zone-free time literals.

``F.lit(datetime)`` makes a zoned timestamp, which shifts by the session's
offset when compared with or cast to a zone-free time.  All times here are
zone-free, so literals are built from text instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall-clock time of ``value``."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz_text(value: dt.datetime) -> str:
    """Text of a zone-free time, for binding as a SQL parameter and casting there."""
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")
