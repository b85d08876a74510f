"""Queries that run each operator on a data directory, reducing texts and spans to digests.

The directory contains ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id, embedding),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each as ``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination,
    embedding_dedup,
    language,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    spans,
    substring_dedup,
    token_files,
)
from skyledger.llm.tokenizer import get_tokenizer_path
from skyledger.session import materialize, new_workspace, configure_worker_import_path
from skyledger.sources.datasets import table_path

SEQUENCE_LENGTH = 2048
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the worker import path and read a corpus table."""
    configure_worker_import_path(spark)
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that belong to a duplicated passage of at least 35 words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substring_dedup.remove_repeats(docs, min_words=35)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}+|[\t-\r]", " "))
    text_digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's location and checksum."""
    output_dir = output or new_workspace(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(docs, output_dir, get_tokenizer_path(), end_id=2)
    return _with_checksum(token_files.read_tokens(spark, output_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of 2,048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(), end_id=0, capacity=SEQUENCE_LENGTH
    )
    return packing.pack(_with_checksum(chunks), SEQUENCE_LENGTH)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate group at cosine similarity 0.95."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.95
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data detected in each document."""
    scanned = personal_data.with_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(scanned, personal_data.SEED_KINDS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    scanned = secret_scan.with_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(scanned, secret_scan.STRONG_KINDS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap = decontamination.with_overlap(
        docs, items, window_words=13, min_hit_percent=5
    )
    return overlap.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on 80% of the corpus and its positive labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    featurized = quality.with_features(docs).select(
        "doc_id", _is_held_out(0, 5), "features"
    )
    featurized = materialize(featurized, "style")
    training = featurized.filter("NOT held_out")
    model = quality.train(
        training.join(labels.filter("quality = 1"), "doc_id", "semi"), training
    )
    scored = featurized.select(
        "doc_id", "held_out", model.score(F.col("features")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group within Hamming distance 3."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, 4)
    model = language.train(docs.filter(~held_out))
    return language.with_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _build_span_report(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest for the spans of ``kinds``, plus all spans serialized as text."""

    def serialize_spans(span_array: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            rank = F.array_position(F.lit(list(kinds)), span["kind"])
            text = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(span["start"], rank == 0, rank, text.alias("text"))

        return F.array_join(
            F.sort_array(F.transform(span_array, to_sortable_entry))["text"], ","
        )

    all_spans = F.col("spans")
    return scanned.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(all_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(spans.filter_by_kind(all_spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(all_spans).alias("spans"),
    )
