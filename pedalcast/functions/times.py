"""Timestamp parsing and UTC calendar fields.

Every field here is computed from epoch seconds, so results never depend on
the Spark session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ride time text: 'yyyy-MM-dd', a space or 'T', 'HH:mm:ss', an
# optional fraction of 1-6 digits and an optional zone 'Z' or +-hh[:mm].
RIDE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:\d{2})?)?\z"
# Characters up to the seconds; in text of that layout, a zone stands behind them.
_TO_SECONDS = 19


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ride_time(c) -> Column:
    """Parse delivered ride time text into a timestamp; null when invalid.

    Text without a zone is read as UTC. Text with an offset has it applied.
    Anything not matching the accepted layout, or naming an impossible date
    or time, gives null.
    """
    s = _col(c)
    has_zone = F.substring(s, _TO_SECONDS + 1, 16).rlike("[Z+-]")
    zoned = F.when((F.length(s) > _TO_SECONDS) & has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(RIDE_TIME_PATTERN), zoned.try_cast("timestamp"))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp (fractions cut off)."""
    return F.unix_seconds(_col(ts))


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(epoch_seconds(ts) / 3600), F.lit(24)).cast("int")
