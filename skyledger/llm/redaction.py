"""Putting placeholders for what a scan finds in documents, with built-in functions only."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import spans


def redact(
    docs: DataFrame,
    scan: Callable[[DataFrame], DataFrame],
    length_column: str | None = None,
) -> DataFrame:
    """Every row, with each of the ``spans`` that ``scan`` adds replaced in ``text`` by its kind.

    Rows without spans stay as they are. In the others ``length_column``, if the table has it, is
    set to the new number of characters. No other column changes, even one named ``spans``.
    """
    others = F.struct("*").withField("text", F.lit("")).alias("document")
    found = scan(docs.select(others, "doc_id", "text"))
    found = found.withColumn("text", spans.redact_spans(F.col("text"), F.col("spans")))
    clean = F.col("document").withField("text", F.col("text"))
    if length_column in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("text"))
        length = length.cast(docs.schema[length_column].dataType)
        clean = clean.withField(
            length_column, F.coalesce(length, F.col("document")[length_column])
        )
    return found.select(clean.alias("clean")).select("clean.*")
