"""Tests for the positive-unlabeled (PU) quality classifier, evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import quality, queries, style
from skyledger.session import materialize
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows
from tests.support import collect_dicts, collect_tuples


def spam(seed):
    """Generate synthetic, deliberately corrupted text."""
    text = random_text(seed, 80)
    variants = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        f"{text[:5]} " * 80,
    ]
    return variants[seed % 3]


def compute_features(spark, texts):
    return materialize(
        quality.with_features(documents(spark, enumerate(texts))), "style"
    )


def test_style_features_for_short_text():
    ratios = dict(
        zip(style.FEATURES, style.features(pa.array(["go Go go go #1!", ""])).T ** 2)
    )
    assert ratios["stutters"] == pytest.approx([3 / 8, 0])
    assert ratios["commonest_word"] == pytest.approx([3 / 8, 0])
    assert ratios["repeated_trigrams"] == pytest.approx([1 / 8, 0])
    assert ratios["symbols"] == pytest.approx([2 / 35, 0])


@pytest.mark.parametrize("n_good", [150, 400])
def test_estimates_prior_and_classifies_without_negative_labels(spark, n_good):
    positives_df = compute_features(
        spark, [random_text(n, 40 + n % 90) for n in range(300)]
    )
    unlabeled_texts = [
        random_text(n + 1000, 40 + n % 90) if n < n_good else spam(n)
        for n in range(500)
    ]
    model = quality.train(
        positives_df, compute_features(spark, unlabeled_texts), max_positives=250
    )
    assert model.prior == pytest.approx(n_good / 500, abs=0.03)

    held_out_df = documents(
        spark, enumerate([random_text(5000, 70), *map(spam, range(5001, 5004))])
    )
    scores = collect_tuples(
        quality.with_quality_score(held_out_df, model), "doc_id", "score"
    )
    assert [score >= 0.3 for _, score in scores] == [True, False, False, False]


def test_scores_all_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    features_df = materialize(quality.with_features(docs), "style")
    scored_df = quality.with_quality_score(
        docs, quality.train(features_df.filter("doc_id > 1003"), features_df)
    )
    assert scored_df.columns == [*docs.columns, "score"]
    assert [0 <= row["score"] <= 1 for row in collect_dicts(scored_df)] == [True] * len(
        edge_case_rows()
    )


def test_empty_tables(spark):
    nonempty_df = compute_features(spark, ["a text"])
    empty_df = compute_features(spark, [])
    assert quality.train(nonempty_df, empty_df) == (
        model := quality.train(empty_df, nonempty_df)
    )
    assert collect_tuples(quality.with_quality_score(nonempty_df, model), "score") == [
        (0.5,)
    ]
    assert quality.with_quality_score(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    true_labels = dict(sample_rows(sample_dir, "labels", ("doc_id", "quality")))
    held_out = collect_dicts(
        queries.quality_scores(spark, sample_dir).filter("held_out")
    )
    for label in (0, 1):
        predicted = [
            row["predicted"]
            for row in held_out
            if true_labels.get(row["doc_id"]) == label
        ]
        assert len(predicted) >= 5 and np.mean(np.equal(predicted, label)) >= 0.95
