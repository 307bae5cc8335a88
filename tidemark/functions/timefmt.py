"""Time parsing and formatting expressions that do not depend on the session zone.

Event times are instants.  Text times are read and written as UTC wall
clock, whatever ``spark.sql.session.timeZone`` says, so results agree
between sessions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The collector's time layout, yyyy-MM-dd HH:mm:ss, with every field two
# digits (four for the year) and seconds below 60.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant.

    Text of any other layout, and impossible dates or times such as
    February 30 or hour 25, give null instead of failing the query.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    made = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
    )
    return F.when(t.rlike(EVENT_TIME_REGEX), made)


def stamp_seconds(ts) -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC; the fraction is cut off."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(_col(ts)))).cast("string")


def clock_label(ts) -> Column:
    """``HH:mm`` of an instant in UTC; labels repeat across days."""
    return F.substring(stamp_seconds(ts), 12, 5)


def utc_day(ts) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def floor_to(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding an instant."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)


def hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    return floor_to(ts, 3600)


def epoch_millis_to_time(ms) -> Column:
    """Epoch milliseconds as an instant."""
    return F.timestamp_millis(_col(ms))
