"""Date and time SQL expressions for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from airshed.functions.values import array_literal, flag, label_by_thresholds

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = DAY_NAMES.index("Saturday")
# Maps each part of the day to its last hour (inclusive).
DAY_PARTS = {"Night": 6, "Morning": 12, "Afternoon": 18, "Evening": 23}


def rows_per_day(interval_hours: float) -> int:
    """Return the number of rows per day (at least 1) for a series sampled every ``interval_hours``."""
    return max(1, int(24 / interval_hours))


def epoch_seconds(timestamp: str) -> str:
    """Return whole seconds since the Unix epoch, treating the timestamp as UTC."""
    epoch_days = f"bigint(unix_date(date({timestamp})))"
    return f"({epoch_days} * {SECONDS_PER_DAY} + (hour({timestamp}) * 60 + minute({timestamp})) * 60 + second({timestamp}))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds from ``start`` to ``end`` as an exact decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def format_timestamp(timestamp: str) -> str:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return f"substring_index(string({timestamp}), '.', 1)"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(date({timestamp}), 'MM')"


def day_part_number(hour: str) -> str:
    """Map an hour to 0 (night), 1 (morning), 2 (afternoon) or 3 (evening)."""
    return label_by_thresholds(
        hour,
        "<=",
        [(last_hour, index) for index, last_hour in enumerate(DAY_PARTS.values())],
        None,
    )


def day_part_name(part_number: str) -> str:
    """Return the name for a :func:`day_part_number` value."""
    return f"{array_literal(DAY_PARTS)}[{part_number}]"


def day_name(day_of_week: str) -> str:
    """Return the English weekday name, where Monday is 0."""
    return f"{array_literal(DAY_NAMES)}[{day_of_week}]"


def cyclical_encodings(timestamp: str) -> dict[str, str]:
    """Return sine/cosine encodings of hour, weekday and month, so that 23:00 is adjacent to 00:00."""
    cycles = {
        "hour": (f"hour({timestamp})", 24),
        "day": (f"weekday({timestamp})", 7),
        "month": (f"month({timestamp})", 12),
    }
    return {
        f"{name}_{trig_func}": f"{trig_func}(2 * pi() * {date_part} / {period})"
        for name, (date_part, period) in cycles.items()
        for trig_func in ("sin", "cos")
    }


def period_flags(timestamp: str) -> dict[str, str]:
    """Return weekend, rush-hour and night flags."""
    hour = f"hour({timestamp})"
    return {
        "is_weekend": flag(f"weekday({timestamp}) >= {SATURDAY}"),
        "is_rush_hour": flag(f"{hour} IN (7, 8, 9, 17, 18, 19)"),
        "is_night": flag(f"{hour} >= 22 OR {hour} <= 5"),
    }
