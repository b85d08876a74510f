"""Tests for encoder parity with the ``tokenizers`` library and the token file round trip."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries, token_files
from skyledger.llm.token_files import read_tokens, write_tokens
from skyledger.llm.tokenizer import Encoder, encoder, get_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, sample_rows
from tests.support import to_multiset, collect_dicts, collect_tuples

REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path())
EDGE_CASE_CHARS = [*" \n\n\t\r.,'!<|>7aé日\u00a0\u0085\u2003\u3000\x1c"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]


def encode_text(text, end_id, tokenizer=REFERENCE_TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, offsets = encoder(get_tokenizer_path()).encode(pa.array(texts), 2)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        encode_text(t, 2) for t in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Some  Words,\nand more."
    ids, _ = Encoder(path).encode(pa.array([text]), 7)
    assert ids.tolist() == encode_text(text, 7, Tokenizer.from_file(path))


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_in_order_and_can_be_memory_mapped(
    spark, tmp_path, end_id, id_bytes
):
    folder = str(tmp_path / "a corpus")
    write_tokens(
        documents(spark, edge_case_rows()),
        folder,
        get_tokenizer_path(),
        end_id,
        n_shards=3,
    )
    # Simulate an orphaned file left by a failed task attempt.
    Path(folder, "shard-000000-lost.tokens").write_bytes(b"torn")
    rows = collect_dicts(read_tokens(spark, folder).orderBy("start"))

    stored = [
        {"id": r["doc_id"], "ids": tuple(np.frombuffer(r["ids"], "<u4"))} for r in rows
    ]
    assert to_multiset(stored) == to_multiset(
        {"id": n, "ids": tuple(encode_text(t, end_id))} for n, t in edge_case_rows()
    )
    assert [r["doc_id"] for r in rows] == [None] * 2 + sorted(
        r["doc_id"] for r in rows[2:]
    )
    assert [r["start"] for r in rows[1:]] == np.cumsum([r["n_tokens"] for r in rows])[
        :-1
    ].tolist()

    shards = pq.read_table(f"{folder}/manifest").sort_by("shard")["name"].to_pylist()
    memmaps = [
        np.memmap(f"{folder}/{name}.tokens", f"<u{id_bytes}", "r") for name in shards
    ]
    assert np.concatenate(memmaps).tolist() == [
        token_id for row in stored for token_id in row["ids"]
    ]
    assert np.memmap(f"{folder}/{shards[1]}.offsets", "<u8", "r")[-1] == len(memmaps[1])


def shard_sizes(folder):
    return pq.read_table(f"{folder}/manifest")["n_documents"].to_pylist()


def test_shard_count_scales_with_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_SHARD", 50)
    write_tokens(
        documents(spark, enumerate(["a"] * 1000)),
        str(tmp_path),
        get_tokenizer_path(),
        2,
    )
    assert sum(shard_sizes(tmp_path)) == 1000 and max(shard_sizes(tmp_path)) <= 50


def test_duplicate_rows_are_spread_across_shards(spark, tmp_path):
    docs = documents(spark, [(7, "same")] * 900 + [(8, "same")], partitions=6)
    write_tokens(docs, str(tmp_path), get_tokenizer_path(), 2, n_shards=3)
    assert max(shard_sizes(tmp_path)) < 500
    expected = [(n * 2, 7 + n // 900) for n in range(901)]
    assert (
        collect_tuples(read_tokens(spark, str(tmp_path)), "start", "doc_id") == expected
    )


def test_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), get_tokenizer_path(), 2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_raises_before_writing_if_output_exists(spark, tmp_path):
    write_tokens(
        documents(spark, [(1, "first")]), str(tmp_path), get_tokenizer_path(), 2
    )
    paths_before = set(tmp_path.iterdir())
    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, [(2, "second")]), str(tmp_path), get_tokenizer_path(), 2
        )
    assert set(tmp_path.iterdir()) == paths_before


def test_matches_reference_on_sample_data(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows(sample_dir)):
        ids = np.array(encode_text(text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result = queries.token_export(spark, sample_dir)
    assert (
        collect_tuples(result, "doc_id", "start", "n_tokens", "ids_crc32") == expected
    )
