"""End-to-end tests for each CLI command, from Parquet input to written output."""

import pytest

from skyledger.llm.__main__ import build_parser, run
from skyledger.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import documents, random_text

TOKENIZER_ARGS = f"--tokenizer {get_tokenizer_path()} --end-id 0"


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> str:
    """Write three rows, two with identical text, with the columns of all input tables."""
    path = str(tmp_path_factory.mktemp("corpus") / "table")
    docs = documents(
        spark,
        enumerate([random_text(1, 40), random_text(1, 40), random_text(2, 40)]),
        partitions=1,
    )
    extra_columns = [
        "'en' AS lang",
        "doc_id AS item_id",
        "doc_id AS vec_id",
        "array(1F, 0F) AS embedding",
    ]
    docs.selectExpr("*", *extra_columns).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("line", "figure", "expected"),
    [
        ("remove-repeats", "sum(n_removed)", 80),
        ("drop-near-duplicates", "count(*)", 2),
        ("group-embeddings --min-cosine 0.9", "count_if(kept)", 1),
        ("decontaminate --benchmark @ --cut-spans", "max(text)", ""),
        ("redact", "count(text)", 3),
        ("scan-secrets", "sum(size(spans))", 0),
        ("scan-secrets --redact", "count(text)", 3),
        ("identify-languages --labelled @", "max(lang_pred)", "en"),
        ("score-quality --trusted @", "min(score) > 0.5", True),
        (f"pack {TOKENIZER_ARGS}", "max(size(documents))", 3),
        (f"tokenise {TOKENIZER_ARGS}", "sum(n_documents)", 3),
    ],
)
def test_command_writes_expected_output(spark, table, tmp_path, line, figure, expected):
    output = f"{tmp_path}/out"
    run(
        spark,
        build_parser().parse_args([*line.replace("@", table).split(), table, output]),
    )
    result = spark.read.parquet(
        f"{output}/manifest" if line.startswith("tokenise") else output
    )
    assert result.selectExpr(figure).first()[0] == expected
