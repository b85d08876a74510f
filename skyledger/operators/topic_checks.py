"""Integrity and schema drift checks to run before replaying a topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.strict_json import with_json_members
from skyledger.functions.wire import decode_utf8
from skyledger.schemas import OBSERVATION_COLUMNS

# Adjacent messages are compared within buckets of 2**16 offsets, then the merged ranges within
# buckets of 2**40, then per topic partition. Offsets are unique, so no window exceeds 2**24 rows.
_OFFSET_BUCKET_BITS = (16, 40, None)


def audit(messages: DataFrame) -> DataFrame:
    """Count missing offsets, out-of-order messages and duplicate payloads per partition."""
    return _check_offset_continuity(messages).join(
        _count_duplicate_payloads(messages), "msg_partition"
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Return the count and first and last seen times per top-level JSON member and type."""
    parsed = with_json_members(messages, "members", decode_utf8(F.col("msg_value")))
    members = parsed.select("msg_time", F.inline("members"))
    in_schema = F.col("name").isin(*OBSERVATION_COLUMNS).alias("in_schema")
    return members.groupBy(F.col("name").alias("member"), "json_type", in_schema).agg(
        F.count("*").alias("n_messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )


def _check_offset_continuity(messages: DataFrame) -> DataFrame:
    ranges = messages.selectExpr(
        "msg_partition",
        "1L AS n_messages",
        "msg_offset AS first_offset",
        "msg_offset AS last_offset",
        "msg_time AS first_time",
        "msg_time AS last_time",
        "0L AS n_gaps",
        "0L AS n_out_of_order",
    )
    for bucket_bits in _OFFSET_BUCKET_BITS:
        ranges = _merge_offset_ranges(ranges, bucket_bits)
    return ranges.selectExpr(
        "msg_partition",
        "n_messages",
        "first_offset",
        "last_offset",
        "n_gaps",
        "last_offset - first_offset - (n_messages - 1) AS n_missing_offsets",
        "n_out_of_order",
    )


def _merge_offset_ranges(ranges: DataFrame, bucket_bits: int | None) -> DataFrame:
    """Merge each bucket's offset ranges, counting gaps and out-of-order timestamps between them."""
    group_cols = ["msg_partition"]
    if bucket_bits is not None:
        ranges = ranges.withColumn("stretch", F.shiftright("first_offset", bucket_bits))
        group_cols.append("stretch")
    window = Window.partitionBy(*group_cols).orderBy("first_offset")
    flagged = ranges.withColumns(
        {
            "after_gap": F.col("first_offset") > F.lag("last_offset").over(window) + 1,
            "steps_back": F.col("first_time") < F.lag("last_time").over(window),
        }
    )
    return flagged.groupBy(*group_cols).agg(
        F.expr("sum(n_messages) AS n_messages"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
        F.expr("min_by(first_time, first_offset) AS first_time"),
        F.expr("max_by(last_time, last_offset) AS last_time"),
        F.expr("sum(n_gaps) + count_if(after_gap) AS n_gaps"),
        F.expr("sum(n_out_of_order) + count_if(steps_back) AS n_out_of_order"),
    )


def _count_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Count duplicate payloads per partition by SHA-256, to shuffle only 32 bytes per payload."""
    digests = messages.selectExpr(
        "msg_partition", "unhex(sha2(msg_value, 256)) AS digest"
    )
    n_duplicates = F.count("digest") - F.count_distinct("digest")
    return digests.groupBy("msg_partition").agg(n_duplicates.alias("n_repeated"))
