"""Version history (SCD Type 2) per city and date, which the serving table does not retain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.keyed import (
    has_message_metadata,
    filter_valid_keys,
    write_order,
)
from skyledger.operators.skew import HotKeys
from skyledger.schemas import KEY, VALUES
from skyledger.session import materialize

_CHUNK_KEY = (*KEY, "chunk")
_VALIDITY_COLUMNS = ("from_seq", "to_seq")


def history(log: DataFrame) -> DataFrame:
    """Return one row per version: a run of consecutive writes to a key with identical values.

    A version is valid from ``from_seq`` (inclusive) to ``to_seq`` (exclusive), which is null for
    the current version. Non-skewed keys use a single window. Hot keys are split into chunks that
    are versioned in parallel and then merged.
    """
    order = write_order(log).alias("order")
    writes = filter_valid_keys(log).select(
        *KEY, order, F.struct(*VALUES).alias("values")
    )
    if hot_keys := HotKeys.find(writes, KEY):
        order_expr = (
            "nvl(double(order.sent_at), -1e18)"
            if has_message_metadata(log)
            else "order"
        )
        non_skewed, chunked = hot_keys.split(
            writes.withColumn("clock", F.expr(order_expr)), "clock"
        )
        hot_versions = _merge_chunk_versions(
            materialize(_build_versions(chunked, _CHUNK_KEY), "hot-key-versions")
        )
        versions = _build_versions(non_skewed, KEY).unionByName(hot_versions)
    else:
        versions = _build_versions(writes, KEY)
    if has_message_metadata(log):
        versions = versions.withColumns(
            {name: F.col(f"{name}.ingest_seq") for name in _VALIDITY_COLUMNS}
        )
    return versions.select(
        *KEY, "version", *_VALIDITY_COLUMNS, "n_deliveries", "values.*"
    )


def _build_versions(writes: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Build versions per window partition. In struct comparisons, null = null and NaN = NaN."""
    window = Window.partitionBy(*partition_cols).orderBy("order")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = writes.withColumns(
        {
            "repeats": F.col("values").eqNullSafe(F.lag("values").over(window)),
            "rows_before": F.row_number().over(window) - 1,
            "n_rows": F.count("*").over(full_window),
        }
    ).filter("NOT repeats")
    rows_before_next = F.coalesce(F.lead("rows_before").over(window), "n_rows")
    return version_starts.select(
        *partition_cols,
        F.row_number().over(window).alias("version"),
        F.col("order").alias("from_seq"),
        F.lead("order").over(window).alias("to_seq"),
        (rows_before_next - F.col("rows_before")).alias("n_deliveries"),
        "values",
    )


def _merge_chunk_versions(versions: DataFrame) -> DataFrame:
    """Renumber chunk-local versions per key, merging those that span a chunk boundary."""
    joined = versions.join(_chunk_boundaries(versions), list(_CHUNK_KEY), "left")
    return joined.filter("version > 1 OR NOT continues").selectExpr(
        *KEY,
        "int(versions_before + version - int(continues)) AS version",
        "from_seq",
        "coalesce(to_seq, next_start) AS to_seq",
        "n_deliveries + if(to_seq IS NULL, rows_carried, 0) AS n_deliveries",
        "values",
    )


def _chunk_boundaries(versions: DataFrame) -> DataFrame:
    """Return one row per chunk with the metadata needed to merge it with adjacent chunks.

    ``continues``: whether its first version continues the previous chunk's last version.
    ``versions_before``: the number of versions that start in earlier chunks.
    ``next_start``: the write in a later chunk that ends its last version.
    ``rows_carried``: the number of rows in later chunks that belong to its last version.
    """
    chunks = versions.groupBy(*_CHUNK_KEY).agg(
        F.count("*").alias("n_versions"),
        F.sum("n_deliveries").alias("n_rows"),
        F.min_by(
            F.struct("from_seq", "to_seq", "n_deliveries", "values"), "version"
        ).alias("head"),
        F.max_by("values", "version").alias("last_values"),
    )
    window = Window.partitionBy(*KEY).orderBy("chunk")
    following_window = window.orderBy(F.desc("chunk")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunks = chunks.withColumns(
        {
            "continues": F.col("head.values").eqNullSafe(
                F.lag("last_values").over(window)
            ),
            "rows_through": F.sum("n_rows").over(window),
        }
    )
    n_new_versions = F.expr("n_versions - int(continues)")
    first_start = F.expr("if(continues, head.to_seq, head.from_seq)")
    rows_before_start = F.expr(
        "rows_through - n_rows + if(continues, head.n_deliveries, 0)"
    )
    rows_before_next = F.coalesce(
        F.min(F.when(n_new_versions > 0, rows_before_start)).over(following_window),
        F.max("rows_through").over(following_window),
        "rows_through",
    )
    return chunks.select(
        *_CHUNK_KEY,
        "continues",
        (F.sum(n_new_versions).over(window) - n_new_versions).alias("versions_before"),
        F.min(first_start).over(following_window).alias("next_start"),
        (rows_before_next - F.col("rows_through")).alias("rows_carried"),
    )
