"""Shared schema and column definitions."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by ``fields``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Maps each observation value column to its source field in the API response's `day` object.
VALUE_JSON_FIELDS = {
    "max_temp_c": "maxtemp_c",
    "max_temp_f": "maxtemp_f",
    "min_temp_c": "mintemp_c",
    "min_temp_f": "mintemp_f",
    "avg_temp_c": "avgtemp_c",
    "avg_temp_f": "avgtemp_f",
    "condition_text": "condition.text",
    "wind_mph": "maxwind_mph",
    "wind_kph": "maxwind_kph",
    "precipitation_mm": "totalprecip_mm",
    "precipitation_in": "totalprecip_in",
    "humidity": "avghumidity",
}

KEY = ("city", "date")
VALUES = tuple(VALUE_JSON_FIELDS)
MEASURES = tuple(name for name in VALUES if name != "condition_text")
OBSERVATION_COLUMNS = KEY + VALUES

REQUEST_KEY = ("city", "request_date")
MESSAGE_ID = ("msg_partition", "msg_offset")
# Deduplication order: for each city and date, keep the message that sorts last by these columns.
MESSAGE_ORDER = ("msg_time", *MESSAGE_ID)

OBSERVATION_VALUES = record(
    **{name: DoubleType() if name in MEASURES else StringType() for name in VALUES}
)
OBSERVATION = record(record(city=StringType(), date=DateType()), OBSERVATION_VALUES)
OBSERVATION_LOG = record(
    record(ingest_seq=LongType(), ingested_at=TimestampType()), OBSERVATION
)
ARCHIVED_OBSERVATION = record(
    OBSERVATION_LOG, msg_partition=IntegerType(), msg_offset=LongType()
)
LOADED_OBSERVATION = record(
    OBSERVATION,
    msg_time=TimestampType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
)

CITY = record(city=StringType())
CURSOR = record(city=StringType(), cursor_date=DateType())
CURSOR_FILE = record(file_id=LongType(), body=StringType())

RESPONSE = record(
    response_id=LongType(),
    city=StringType(),
    request_date=DateType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
    fetch_error=StringType(),
)
REJECTED_REQUEST = record(RESPONSE, reason=StringType())

MESSAGE = record(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_time=TimestampType(),
    msg_time_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
REJECTED_MESSAGE = record(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    reason=StringType(),
    msg_value=BinaryType(),
)

REPORT_REQUEST = record(
    request_id=LongType(),
    requested_at=TimestampType(),
    city=StringType(),
    range_lo=IntegerType(),
    range_hi=IntegerType(),
)

# JSON payload schemas. Dates are read as strings because Spark's date parsing is too lenient.
MESSAGE_KEY_JSON = record(city=StringType(), date=StringType())
MESSAGE_JSON = record(MESSAGE_KEY_JSON, OBSERVATION_VALUES)

_DAY_JSON = record(
    **{VALUE_JSON_FIELDS[name]: DoubleType() for name in MEASURES},
    condition=record(text=StringType()),
)
RESPONSE_JSON = record(
    forecast=record(forecastday=ArrayType(record(date=StringType(), day=_DAY_JSON)))
)
LOCATION_JSON = record(
    location=record(name=StringType(), lat=DoubleType(), lon=DoubleType())
)
