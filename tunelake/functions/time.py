"""Play-time parsing and calendar parts.

A play time is accepted only in the extended ISO form
``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit fraction and an optional
``Z`` or ``+HH:MM`` / ``-HH:MM`` offset, and only when it names a real date and
time. Calendar parts use the clock time as written (no zone conversion); the
instant subtracts the offset, with no offset meaning UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelake.schemas import WEEKDAY_NAMES

# yyyy-MM-ddTHH:mm:ss, an optional 1-6 digit fraction, an optional Z or
# +HH:MM / -HH:MM offset of less than a day.
ISO_PLAY_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
)
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _written_clock(played_at: Column) -> Column:
    return F.substring(played_at, 1, 19).try_cast("timestamp_ntz")


def is_valid_play_time(played_at: Column) -> Column:
    """True when the text has the accepted form and names a real date and
    time (the clock-time cast rejects impossible dates and times); never NULL.

    Filter on this first and compute the clock time or instant of the kept
    rows afterwards, so the pattern match runs once per row.
    """
    return F.coalesce(
        played_at.rlike(ISO_PLAY_TIME) & _written_clock(played_at).isNotNull(), F.lit(False)
    )


def clock_of_valid(played_at: Column) -> Column:
    """The clock time as written (TIMESTAMP_NTZ) of a text that passed
    ``is_valid_play_time``."""
    return _written_clock(played_at)


def instant_of_valid(played_at: Column) -> Column:
    """The UTC instant of a text that passed ``is_valid_play_time``: the clock
    time minus its offset, no offset meaning UTC.

    The offset is subtracted as a number, since Spark reads none beyond 18:00.
    """
    as_utc = F.concat(F.regexp_replace(played_at, _ZONE, ""), F.lit("Z"))
    sign = F.substring(played_at, -6, 1)
    minutes = F.substring(played_at, -5, 2).try_cast("long") * 60 + F.substring(played_at, -2, 2).try_cast("long")
    offset = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return F.timestamp_micros(
        F.unix_micros(F.try_to_timestamp(as_utc, F.lit(_INSTANT_FORMAT))) - offset * 60_000_000
    )


def play_instant(played_at: Column) -> Column:
    """The UTC instant of a play time, NULL when the text is not valid."""
    return F.when(is_valid_play_time(played_at), instant_of_valid(played_at))


def play_clock(played_at: Column) -> Column:
    """The clock time as written (TIMESTAMP_NTZ), NULL when the text is not valid."""
    return F.when(is_valid_play_time(played_at), clock_of_valid(played_at))


def weekday_name(day_num: Column) -> Column:
    """Map 0..6 to Monday..Sunday."""
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_num)


def calendar_parts(clock: Column) -> list[Column]:
    """date, hour, day_of_week and day_of_week_num (Monday 0) of a clock time."""
    day_num = F.weekday(clock)
    return [
        F.to_date(clock).alias("date"),
        F.hour(clock).alias("hour"),
        weekday_name(day_num).alias("day_of_week"),
        day_num.alias("day_of_week_num"),
    ]
