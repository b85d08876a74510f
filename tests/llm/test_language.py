"""Test the suffix automaton against substring search, and language identification on held-out data."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import language, queries
from skyledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    assert_preserves_documents,
    documents,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

ENGLISH = (
    "The children are playing in the garden while their mother reads the morning paper."
)
GERMAN = (
    "Die Kinder spielen im Garten, während ihre Mutter die Zeitung vom Morgen liest."
)


def train_model(spark, rows):
    return language.train(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string")
        )
    )


def count_greedy_phrases(text, sample):
    n_phrases = start = 0
    while start < len(text):
        ends = [
            end for end in range(start + 1, len(text) + 1) if text[start:end] in sample
        ]
        n_phrases, start = n_phrases + 1, max(ends, default=start + 1)
    return n_phrases


@given(
    st.text("abc", min_size=1).map(str.encode),
    st.text("abcd", min_size=1).map(str.encode),
)
def test_automaton_finds_longest_matches(sample, text):
    segments = np.array([list(text), list(text[::-1])], np.uint8).T
    expected = [
        count_greedy_phrases(text, sample),
        count_greedy_phrases(text[::-1], sample),
    ]
    assert SuffixAutomaton.of(sample).count_phrases(segments).tolist() == expected


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(spark):
    model = train_model(
        spark, [("en", ENGLISH), ("de", GERMAN), (None, "?"), ("fr", None), ("x", "a")]
    )
    texts = [
        "their paper",
        "WÄHREND!! IHRE!!",
        GERMAN * 300 + ENGLISH * 900,
        None,
        "",
        "12 + 3 €",
    ]
    predictions = language.with_language(documents(spark, enumerate(texts)), model)
    actual = collect_tuples(predictions, "doc_id", "lang_pred")
    assert model.languages == ["de", "en", "x"]
    assert actual == list(enumerate(["en", "de", "en", "und", "und", "und"]))


def test_edge_case_scores_are_independent_of_partitioning(spark):
    model = train_model(spark, [("en", ENGLISH), ("de", GERMAN)] * 3)
    single_partition, multi_partition = (
        language.with_language(documents(spark, edge_case_rows(), n), model)
        for n in (1, 8)
    )
    scores = collect_tuples(single_partition, "doc_id", "lang_pred", "score")
    assert scores == collect_tuples(multi_partition, "doc_id", "lang_pred", "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row[2] <= 1 for row in scores
    )


def test_breaks_ties_alphabetically_and_drops_multiway_ties(spark):
    model = train_model(
        spark, [("c", ENGLISH), ("a", ENGLISH), ("b", ENGLISH), ("de", GERMAN)]
    )
    docs = documents(spark, [(1, ENGLISH), (2, GERMAN), (3, "42"), (4, None)])
    assert collect_tuples(language.with_language(docs, model), "doc_id", "lang_pred")[
        0
    ] == (1, "a")
    assert_preserves_documents(
        language.drop_unidentified(docs, model), docs, [(2, GERMAN)]
    )


def test_unknown_script_gets_known_label_with_low_confidence(spark):
    model = train_model(spark, [("en", ENGLISH), ("de", GERMAN * 2)])
    [row] = collect_dicts(
        language.with_language(documents(spark, [(1, "日本語の文章 " * 50)]), model)
    )
    assert row["lang_pred"] in model.languages and row["score"] < 0.01


def test_empty_tables(spark):
    model = train_model(spark, [])
    docs = documents(spark, [(1, ENGLISH), (2, "42")])
    assert (
        collect_tuples(language.with_language(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert_preserves_documents(
        language.drop_unidentified(docs, model), docs, [(1, ENGLISH)]
    )
    assert language.with_language(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    true_labels = dict(sample_rows(sample_dir, columns=("doc_id", "lang")))
    held_out = collect_dicts(
        queries.language_predictions(spark, sample_dir).filter("held_out")
    )
    assert 200 < len(held_out) < 300
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.99
    )
