"""UTC date and time helpers, independent of the session time zone. Arguments are SQL expressions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_date(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({instant}) / 86400)))")


def year(instant: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(to_utc_date(instant))


def to_epoch_hour(instant: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.expr(f"floor(unix_seconds({instant}) / 3600)")


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return F.timestamp_seconds(epoch_hour * 3600)


def start_of_day(date: str) -> Column:
    """Return the timestamp at midnight UTC on a date."""
    return F.expr(f"timestamp_seconds(unix_date({date}) * 86400L)")


def clock_text(instant: str) -> str:
    """Return SQL that formats a timestamp as 'YYYY-MM-DD HH:MM:SS' in UTC, truncating fractional seconds."""
    return f"string(timestampadd(second, unix_seconds({instant}), timestamp_ntz'1970-01-01'))"


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. The datetime must be timezone-aware so the result does not depend on the host."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return F.expr(f"timestamp'{timestamp.isoformat()}'")
