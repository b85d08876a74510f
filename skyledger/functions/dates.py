"""Date and timestamp expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
_TIME_PATTERN = (
    r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::(?:[0-5][0-9]|60)(?:[.,][0-9]+)?)?"
)
_TIMEZONE_PATTERN = r"(?:Z| ?UTC| ?[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)"


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null if it is invalid."""
    return F.regexp_extract(text, _DATE_PATTERN + r"\z", 1).try_cast("date")


def parse_date_prefix(text: Column) -> Column:
    """Parse a date like :func:`parse_iso_date`, ignoring a time after a space or ``T``.

    The time must be valid: hours and minutes, with optional seconds, fraction and time zone.
    """
    return F.regexp_extract(
        text, rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?\z", 1
    ).try_cast("date")


def parse_dotted_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``dd.MM.yyyy``, returning null if it is invalid."""
    pattern = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
    return F.when(
        text.rlike(pattern), parse_iso_date(F.regexp_replace(text, pattern, "$3-$2-$1"))
    )


def format_date(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date.cast("string")


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(format_date(date), "-", 2)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)
