"""Run schedule and date arithmetic helpers, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    date_from_unix_date,
    date_sub,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    weekday,
    year,
)

RUN_TIME = time(13, 30, tzinfo=UTC)
SCHEDULE_START = date(2024, 1, 1)
LOOKBACK_DAYS = 365
REQUEST_DATE_FORMAT = "dd-MM-yyyy"

_SATURDAY = 5


def scheduled_time(day: date) -> datetime:
    """Return the scheduled run time for ``day``."""
    return datetime.combine(day, RUN_TIME)


def at_run_time(day: Column | str) -> Column:
    """Return the scheduled run time for each ``day`` as a timestamp column."""
    seconds_into_day = RUN_TIME.hour * 3600 + RUN_TIME.minute * 60
    return timestamp_seconds(unix_date(day).cast("long") * 86400 + seconds_into_day)


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def weekdays_between(start: date, end: date) -> list[date]:
    """Return the weekdays from ``start`` to ``end``, inclusive. Holidays are not excluded."""
    return [day for day in days_between(start, end) if day.weekday() < _SATURDAY]


def on_run_dates(run_dates: Sequence[date] | None) -> Column:
    """Return a predicate matching the given run dates, or all rows if ``run_dates`` is None."""
    return lit(True) if run_dates is None else col("run_date").isin(list(run_dates))


def is_weekday(day: Column | str) -> Column:
    """Return whether ``day`` falls on Monday through Friday."""
    return weekday(day) < _SATURDAY


def lookback_start(run_date: Column | str) -> Column:
    """Return the start of a run's request window: always 365 days back, even in leap years."""
    return date_sub(run_date, LOOKBACK_DAYS)


def request_window(run_date: Column | str) -> dict[str, Column]:
    """Return the date range of a run's price requests in the feed's day-first format."""
    return {
        "from_date": date_format(lookback_start(run_date), REQUEST_DATE_FORMAT),
        "to_date": date_format(run_date, REQUEST_DATE_FORMAT),
    }


def year_and_month(day: Column | str) -> dict[str, Column]:
    """Return the year and month partition columns for price tables."""
    return {"price_year": year(day), "price_month": month(day)}


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def time_slot(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains ``instant``."""
    micros = unix_micros(instant)
    width_micros = width // timedelta(microseconds=1)
    return call_function("div", micros - pmod(micros, width_micros), lit(width_micros))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(time_slot(instant, timedelta(days=1)).cast("int"))
