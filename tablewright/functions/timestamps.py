"""Time-zone-free timestamp expressions.

Event and load times are timestamps without time zone. Literals are built
from their text and differences are taken on the wall-clock values, so
results do not depend on the session time zone or daylight-saving changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_lit(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal for a naive datetime (or its ISO text)."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end minus start in microseconds."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)
