"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    replace,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

_DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(ts: Column, duration: timedelta) -> Column:
    """Return the index of the `duration`-long period containing `ts`, from the Unix epoch."""
    epoch_micros = unix_micros(ts)
    period_micros = lit(to_microseconds(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_conditions(ts: Column, boundaries: Sequence[datetime]) -> list[Column]:
    """Return one predicate on `ts` for each period defined by the ascending `boundaries`."""
    bounded_conditions = [
        (ts >= start) & (ts < end) for start, end in pairwise(boundaries)
    ]
    return [ts < boundaries[0], *bounded_conditions, ts >= boundaries[-1]]


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(ts, _DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def utc_week(ts: Column) -> Column:
    """Truncate a timestamp to Monday 00:00 UTC of its week."""
    monday = unix_date(trunc(utc_date(ts), "week"))
    return timestamp_micros(monday.cast("long") * to_microseconds(_DAY))


def parse_feed_time(text: Column) -> Column:
    """The moment that a feed writes like '2019-03-07T15:29Z'; null if it is malformed."""
    is_well_formed = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z\z")
    return when(
        is_well_formed, replace(text, lit("Z"), lit(":00Z")).try_cast("timestamp")
    )
