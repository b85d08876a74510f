"""Wire formats for request URLs and message values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.dates import format_date
from skyledger.schemas import MEASURES, OBSERVATION_COLUMNS

_QUOTED_NON_FINITE_MEASURE = '"(' + "|".join(MEASURES) + ')":"(NaN|-?Infinity)"'


def request_query(city: Column, date: Column) -> Column:
    """Build the history service query string for one city and date."""
    return F.concat(F.lit("q="), F.url_encode(city), F.lit("&dt="), format_date(date))


def request_url(endpoint: str, city: Column, date: Column) -> Column:
    """Build the request URL. The credential is added only when the request is sent."""
    separator = "&" if "?" in endpoint else "?"
    return F.concat(F.lit(endpoint + separator), request_query(city, date))


def encode_observation() -> Column:
    """Serialize the observation as UTF-8 JSON with all 14 fields, including nulls.

    ``to_json`` quotes NaN and infinite values. A quoted measure decodes to null, so those quotes
    are stripped.
    """
    text = F.to_json(F.struct(*OBSERVATION_COLUMNS), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, _QUOTED_NON_FINITE_MEASURE, '"$1":$2').cast("binary")


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))
