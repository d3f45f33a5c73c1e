"""Date and timestamp helpers that always use UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    return datetime.now(UTC)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp; ``to_date`` would use the session's time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def format_run_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as YYYYMMDD_HHMMSS, the run timestamp format used in file names."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp_ntz = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
    return F.translate(utc_timestamp_ntz.cast("string"), " -:", "_")


def format_run_datetime(run_at: datetime) -> str:
    """Format a driver-side datetime the same way as ``format_run_timestamp``."""
    return f"{run_at.astimezone(UTC):%Y%m%d_%H%M%S}"
