"""Repair messages rejected for an invalid key when the intended key is unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_dotted_date, parse_date_prefix
from skyledger.functions.readings import has_valid_key
from skyledger.functions.strict_json import with_json_members, with_json_object
from skyledger.functions.wire import decode_utf8
from skyledger.operators.skew import HotKeys
from skyledger.schemas import (
    KEY,
    MESSAGE_ORDER,
    OBSERVATION_COLUMNS,
    OBSERVATION_VALUES,
)

APPLIED = "applied"
SUPERSEDED = "superseded"
UNREPAIRABLE = "unrepairable"

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"


def repair(rejected: DataFrame) -> DataFrame:
    """Add the 14 repaired observation columns to each message, all null if its key stays invalid.

    A single-object array is unwrapped. A missing ``city`` or ``date`` falls back to the last JSON
    member whose name matches ignoring ASCII case. Dates may also use the ``dd.MM.yyyy`` format.
    """
    json_text = F.regexp_replace(
        decode_utf8(F.col("msg_value")), _JSON_ARRAY_PATTERN, "$1"
    )
    parsed = with_json_members(
        with_json_object(rejected, "record", json_text, OBSERVATION_VALUES),
        "members",
        json_text,
    )
    date = F.coalesce(
        parse_date_prefix(_get_member_text("date")),
        parse_dotted_date(_get_member_text("date")),
    )
    repaired = parsed.select(
        "*", _get_member_text("city").alias("city"), date.alias("date"), "record.*"
    )
    observation_cols = [
        F.when(has_valid_key(), F.col(name)).alias(name) for name in OBSERVATION_COLUMNS
    ]
    return repaired.select(*rejected.columns, *observation_cols)


def with_replay_status(repaired: DataFrame, serving: DataFrame) -> DataFrame:
    """Add the replay ``status`` and an ``is_served`` flag to the stored output of ``repair``.

    A repaired message is applied unless its key has a newer repaired message or serving row.
    """
    message_order = F.struct(*MESSAGE_ORDER)
    valid = repaired.filter(has_valid_key())
    latest = valid.groupBy(*KEY).agg(F.max(message_order).alias("newest"))
    lookup = latest.join(
        serving.select(*KEY, message_order.alias("served")), list(KEY), "left"
    )
    joined = HotKeys.find(valid, KEY).join(
        valid, lookup, "inner", spread_by="msg_offset"
    )
    status = F.when(message_order == F.greatest("newest", "served"), APPLIED).otherwise(
        SUPERSEDED
    )
    is_served = message_order.eqNullSafe(F.col("served")).alias("is_served")
    unrepairable = repaired.filter(~has_valid_key()).select(
        "*", F.lit(UNREPAIRABLE), F.lit(False)
    )
    return joined.select(*repaired.columns, status.alias("status"), is_served).union(
        unrepairable
    )


def _get_member_text(name: str) -> Column:
    """Return the text of JSON member ``name``, falling back to the last case-insensitive match."""
    case_insensitive_matches = F.filter(
        "members", lambda member: member["name"].rlike(rf"(?i)\A{name}\z")
    )
    exact_matches = F.filter("members", lambda member: member["name"] == name)
    return F.try_element_at(
        F.concat(case_insensitive_matches, exact_matches), F.lit(-1)
    )["text"]
