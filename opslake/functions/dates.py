"""UTC date and timestamp arithmetic."""

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_SECONDS_PER_DAY = 86_400
_MICROS_PER_MINUTE = 60_000_000


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's month in UTC."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def utc_hour(timestamp: str) -> str:
    return f"(pmod(unix_seconds({timestamp}), {_SECONDS_PER_DAY}) DIV 3600)"


def date_key(day: str) -> str:
    """Convert a date to a YYYYMMDD integer key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + dayofmonth({day}))"


def utc_timestamp(day: str, second_of_day: str) -> str:
    return (
        f"timestamp_seconds(unix_date({day}) * {_SECONDS_PER_DAY}L + {second_of_day})"
    )


def minutes_between(start: str, end: str) -> str:
    """Return the minutes from ``start`` to ``end``, rounded toward negative infinity."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return (
        f"(({micros} - pmod({micros}, {_MICROS_PER_MINUTE})) DIV {_MICROS_PER_MINUTE})"
    )


def add_minutes(timestamp: str, minutes: str | int) -> str:
    """Add elapsed minutes to ``timestamp``, returning null on overflow."""
    offset_micros = f"try_multiply({minutes}, {_MICROS_PER_MINUTE}L)"
    return f"timestamp_micros(try_add(unix_micros({timestamp}), {offset_micros}))"
