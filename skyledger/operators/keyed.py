"""Primary-key operations: key validation, last-write-wins deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import has_valid_key
from skyledger.schemas import KEY, MESSAGE_ID, OBSERVATION_COLUMNS, VALUES


def filter_valid_keys(observations: DataFrame) -> DataFrame:
    """Keep the rows with a non-empty city and a non-null date."""
    return observations.filter(has_valid_key())


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by ``order`` (nulls sort first).

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the
    shuffle. ``aggregates`` are computed over all rows of the key and added as columns.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    latest_rows = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order)).alias("_winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    output_cols = [name if name in keys else f"_winner.{name}" for name in rows.columns]
    return latest_rows.select(*output_cols, *aggregates)


def has_message_metadata(log: DataFrame) -> bool:
    """Return whether an archive has source message metadata, as written by the load job."""
    return "msg_offset" in log.columns


def write_order(log: DataFrame) -> Column:
    """Return the sort key for an archive's writes. Within a key, a greater value is a later write.

    Rows from messages are ordered by time, partition and offset, exactly as in the serving table.
    All other rows sort before them, by ``ingest_seq``.
    """
    if not has_message_metadata(log):
        return F.col("ingest_seq")
    sent_at = F.when(F.isnotnull("msg_offset"), F.col("ingested_at")).alias("sent_at")
    return F.struct(sent_at, *MESSAGE_ID, "ingest_seq")


def get_latest_records(log: DataFrame) -> DataFrame:
    """Derive the serving table from an archive: each key's latest record and its write count."""
    latest_rows = latest_per_key(
        filter_valid_keys(log), KEY, [write_order(log)], n_writes=F.count("*")
    )
    return latest_rows.select(*OBSERVATION_COLUMNS, "ingest_seq", "n_writes")


def get_latest_measures(log: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the given ``measures`` from each key's latest record.

    Write order has no ties, so one ``max_by`` per measure picks the same row each time. Their
    fixed-width buffers let Spark use hash aggregation, whereas a struct would need a sort.
    """
    latest_aggs = [
        F.max_by(measure, write_order(log)).alias(measure) for measure in measures
    ]
    return filter_valid_keys(log).groupBy(*KEY).agg(*latest_aggs)


def apply_log(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Upsert ``log`` into an earlier ``snapshot`` and return the resulting serving table."""
    changes = filter_valid_keys(log).select(
        *OBSERVATION_COLUMNS, write_order(log).alias("order")
    )
    unioned = snapshot.unionByName(changes, allowMissingColumns=True)
    return latest_per_key(unioned, KEY, ["order"]).drop("order")


def compute_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify the effect of upserting each ``incoming`` row into ``current``.

    Both inputs must have one row per key. ``change`` is ``insert``, ``update`` or ``none``. For an
    update, ``changed_values`` lists the columns that differ.
    """
    existing = current.select(*KEY, F.struct(*VALUES).alias("before")).hint("merge")
    changed_names = [
        F.expr(f"if({name} <=> before.{name}, NULL, '{name}')") for name in VALUES
    ]
    changed_values = F.when(F.isnotnull("before"), F.concat_ws(",", *changed_names))
    change_type = (
        F.when(F.isnull("changed_values"), "insert")
        .when(F.col("changed_values") != "", "update")
        .otherwise("none")
    )
    joined = incoming.join(existing, list(KEY), "left").withColumn(
        "changed_values", changed_values
    )
    return joined.select(*KEY, change_type.alias("change"), "changed_values")
