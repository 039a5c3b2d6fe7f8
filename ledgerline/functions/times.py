"""Wall-clock arithmetic on ``timestamp_ntz`` that never consults a time zone.

Converting a ``timestamp_ntz`` to an instant goes through the session time
zone, which is not monotone across daylight-saving gaps. These expressions
count microseconds from 1970-01-01 00:00:00 on the wall clock itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400_000_000
_SECOND = 1_000_000


def wall_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock time ``c``."""
    t = F.col(c) if isinstance(c, str) else c
    return (F.unix_date(F.to_date(t)).cast("bigint") * F.lit(_DAY)
            + (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint") * F.lit(_SECOND)
            + (F.date_part(F.lit("SECOND"), t) * F.lit(_SECOND)).cast("bigint"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((wall_micros(end) - wall_micros(start)) / F.lit(_SECOND)).cast("bigint")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal holding the wall-clock time of a naive ``datetime``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def audit_time(now=None):
    """The audit stamp for one statement: ``now`` (default the current UTC time) cut to whole seconds."""
    from datetime import datetime, timezone

    moment = now or datetime.now(timezone.utc).replace(tzinfo=None)
    return moment.replace(microsecond=0)
