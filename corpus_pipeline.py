"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents``
schema. Each result is materialized as Parquet, so losing an executor only requires recomputing
some tasks of the current stage.

Every stage processes texts without truncation and returns no rows for empty input. The first four
pass all other columns through unchanged, regardless of their names or null values.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import decontamination, language, personal_data, queries, simhash
from skyledger.session import materialize, configure_worker_import_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no clearly identified language.

    The model is trained on rows labeled with ``lang``. Rows are classified by text alone, so
    duplicates are kept or dropped together. A tie between languages counts as unidentified. If no
    row is labeled, every text containing a letter is kept.
    """
    configure_worker_import_path(spark)
    return language.drop_unidentified(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates.

    Null and blank texts form one group. Null ids sort last, ties on id are broken by a hash of the
    text, and at most one copy of a duplicate row is kept.
    """
    configure_worker_import_path(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null or empty texts have no words, so such documents are kept and such benchmark items match
    nothing. Each row is evaluated independently, including duplicates and rows with a null id.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(
        docs, benchmark, window_words=13, min_hit_percent=5
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the redacted rows.

    No rows are dropped, and null or empty texts are unchanged. Identical texts are redacted the
    same way regardless of id. Overlapping matches are merged and use the first match's placeholder.
    """
    return personal_data.redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens.

    A null or empty text yields only the end token. Every row is packed, including duplicates and
    rows with a null id. Chunks of equal length are ordered by id. Other columns are ignored.
    """
    configure_worker_import_path(spark)
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
