"""Tests for the five corpus pipeline stages, each run on the previous stage's output."""

import pytest

import corpus_pipeline
from skyledger.session import materialize
from tests.llm.corpus import (
    TABLES,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, checked_sequence_lengths
from tests.support import collect_dicts, collect_tuples

BENCHMARK_ITEM = random_text(99, 30)


def write_data_folder(spark, folder, rows):
    full_rows = [
        (n, text, "en" if n else None, None, text and len(text) or None)
        for n, text in rows
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(full_rows, TABLES["documents"])
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, BENCHMARK_ITEM)], TABLES["benchmark"])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean = random_text(20, 3000)
    other = random_text(21, 50)
    # The email address is synthetic.
    rows = [
        (1, clean),
        (2, f"{clean} too"),
        (3, "404"),
        (4, BENCHMARK_ITEM),
        (5, f"{other} ann@a.example"),
    ]
    folder = write_data_folder(spark, tmp_path, rows + edge_case_rows())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    affected_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes
        affected_ids.append(
            [n for (n,) in collect_tuples(input_df.exceptAll(docs), "doc_id")]
        )
    assert affected_ids == [[None, -1, 0, 3, 1001, 1003], [2, 1006], [4], [5]]
    redacted = f"{other} [EMAIL]"
    assert collect_tuples(docs.filter("doc_id = 5"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]

    packed_rows = collect_dicts(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    pieces = list(expected_pieces(collect_tuples(docs, "doc_id", "text"), 2048))
    assert len(packed_rows) == len(pieces)
    assert sum(checked_sequence_lengths(packed_rows, 2048)) * 4 == sum(
        len(ids) for *_, ids in pieces
    )


def test_each_stage_handles_all_null_rows_in_isolation(spark, null_dir):
    docs = spark.read.parquet(f"{null_dir}/documents.parquet")
    row_counts = [
        len(collect_dicts(stage(spark, docs, null_dir)))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 1, 2, 2, 2]


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), ([(1, "a text"), (2, "A  text")], [(1, 0)])]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    assert collect_tuples(result, "doc_id", "offset") == kept
