"""Helpers for joining per-document results back to the documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import fits_broadcast, materialize

ROW_KEY = ["row_id", "row_tag"]


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which identify documents even with null or duplicate ids.

    The columns are never null. Rows with the same ``doc_id`` and ``text`` have the same key.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [row_id.alias("row_id"), F.xxhash64("doc_id", "text").alias("row_tag")]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Select the row key and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*row_key_columns(), F.struct("*").alias("row"))


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with one row per key.

    The table is materialized and broadcast if it is small enough. Otherwise a sort-merge join is
    used, with both sides read directly from a shuffle so that adaptive query execution can split
    skewed partitions.
    """
    table = materialize(table, "lookup")
    return df.join(
        table.hint("broadcast" if fits_broadcast(table) else "merge"), list(keys), how
    )


def join_spans(docs: DataFrame, span_rows: DataFrame) -> DataFrame:
    """Add a ``spans`` array to documents from rows of row key, ``start``, ``end`` and ``kind``."""
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "kind")))
    spans_by_doc = span_rows.groupBy(*ROW_KEY).agg(spans.alias("spans"))
    joined = lookup(wrap_with_row_key(docs.drop("spans")), spans_by_doc, ROW_KEY)
    return joined.select("row.*", F.coalesce("spans", F.array()).alias("spans"))
