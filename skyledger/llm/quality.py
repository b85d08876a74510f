"""A text quality classifier trained with positive-unlabelled (PU) learning.

The unlabelled data is a mixture of positive and negative documents, with positive class prior
``prior``. The negative risk is therefore the loss of the unlabelled rows treated as negatives,
minus ``prior`` times the same loss on the positives. It is clamped at zero to prevent overfitting
(Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017). The prior
comes from best bin estimation (Garg et al., "Mixture proportion estimation and PU learning", 2021).

The model is linear in the ``style`` features. Each iteration evaluates several step sizes in a
single pass over the features of all unlabelled rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays, style

MAX_POSITIVES = 100_000

_N_WEIGHTS = len(style.FEATURES) + 1
_STEP_SIZES = (4, 2, 1, 0.5, 0.25, 0.1)
_MIN_GAIN = 1e-4
_RIDGE = 1e-3
_BIN_QUANTILES = np.linspace(0, 0.9, 46)
_DOUBT = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear model weights (the intercept, then one per feature) and the positive class prior."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1, where higher means more likely to be high quality."""
        intercept, *coefs = self.weights
        logit = sum(
            (features[i] * coef for i, coef in enumerate(coefs)), F.lit(intercept)
        )
        return 1 / (1 + F.exp(-logit))


class _OptimizerState(NamedTuple):
    """A weight vector with its risk and Gauss-Newton step."""

    risk: float
    weights: np.ndarray
    step: np.ndarray


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column computed from the full ``text``. Null text is treated as empty."""
    return docs.withColumn(
        "features", arrays.map_texts(_extract_features, "array<float>", "text")
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column that depends only on ``text``.

    Null or empty text is scored as text with no words. Ids are ignored, so they may be null or
    duplicated, and identical texts get identical scores. Empty input returns no rows.
    """
    featurized = with_features(
        docs.drop("score").select(F.struct("*").alias("row"), "text")
    )
    return featurized.select("row.*", model.score(F.col("features")).alias("score"))


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    l2_penalty: float = 0.03,
    max_steps: int = 20,
) -> QualityModel:
    """Minimise the non-negative PU risk with sigmoid loss on materialized ``with_features`` rows.

    Uses all unlabelled rows, including duplicates, and a sample of at most ``max_positives``
    positives. ``prior`` is estimated if omitted. The L2 regularisation strength is ``l2_penalty``
    divided by the number of sampled positives. If either input is empty, every text scores 0.5.
    """
    x_pos = _sample_positives(positives, max_positives)
    if not len(x_pos) or unlabelled.isEmpty():
        return QualityModel((0.0,) * _N_WEIGHTS, 0.5)
    prior = _estimate_prior(x_pos, unlabelled) if prior is None else prior
    penalties = np.array([1e-9, *[l2_penalty / len(x_pos)] * (_N_WEIGHTS - 1)])

    def select_best(candidates: list[np.ndarray]) -> _OptimizerState:
        means = _distributed_mean(
            unlabelled, lambda x: np.array([_loss_sums(x, w) for w in candidates])
        )
        states = [
            _evaluate_weights(weights, unlabelled_terms, x_pos, prior, penalties)
            for weights, unlabelled_terms in zip(
                candidates, means.reshape(len(candidates), -1)
            )
        ]
        return min(states, key=lambda state: state.risk)

    best = select_best([np.zeros(_N_WEIGHTS)])
    for _ in range(max_steps):
        candidate = select_best(
            [best.weights + step_size * best.step for step_size in _STEP_SIZES]
        )
        gain = best.risk - candidate.risk
        best = candidate if gain > 0 else best
        if gain < _MIN_GAIN:
            break
    return QualityModel(tuple(best.weights.tolist()), prior)


def _sample_positives(positives: DataFrame, max_rows: int) -> np.ndarray:
    """Sample up to ``max_rows`` rows as a design matrix, prefiltering by hash to limit the sort."""
    row_hash = F.xxhash64("doc_id", "features")
    prefiltered = positives.filter(
        F.pmod(row_hash, F.lit(max(positives.count(), 1))) < max_rows
    )
    sample = prefiltered.orderBy(row_hash).limit(max_rows).select("features").toArrow()
    return _design_matrix(sample["features"].combine_chunks())


def _evaluate_weights(
    weights: np.ndarray,
    unlabelled_terms: np.ndarray,
    x_pos: np.ndarray,
    prior: float,
    penalties: np.ndarray,
) -> _OptimizerState:
    """Compute the risk and next step. ``unlabelled_terms`` is the mean unlabelled ``_loss_sums``."""
    positive_terms = prior * _loss_sums(-x_pos, weights) / len(x_pos)
    negative_terms = unlabelled_terms - prior * _loss_sums(x_pos, weights) / len(x_pos)
    total = (
        positive_terms + negative_terms if negative_terms[0] >= 0 else positive_terms
    )
    gradient = total[1 : _N_WEIGHTS + 1] + penalties * weights
    curvature = unlabelled_terms[_N_WEIGHTS + 1 :].reshape(
        _N_WEIGHTS, _N_WEIGHTS
    ) + np.diag(penalties)
    risk = total[0] + penalties @ weights**2 / 2
    return _OptimizerState(risk, weights, -np.linalg.solve(curvature, gradient))


def _loss_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the sigmoid loss, gradient and curvature into one vector, treating rows as negatives."""
    losses = (1 + np.tanh(x @ weights / 2)) / 2
    weighted = x.T * (losses * (1 - losses))
    return np.concatenate(
        [[losses.sum()], weighted.sum(axis=1), (weighted @ x).ravel()]
    )


def _estimate_prior(x_pos: np.ndarray, unlabelled: DataFrame) -> float:
    """Estimate the class prior as the unlabelled-to-positive density ratio among the top scores.

    Rows are scored along the least-squares direction from the unlabelled rows to half of the
    positives. Scores on that half are biased upwards, so the ratio is measured on the other half.
    Negatives can only raise the ratio, while sampling noise can lower it in narrow bins, so the
    estimate uses the widest bin whose ratio does not exceed any bin's upper confidence bound.
    """
    x_train = x_pos[: len(x_pos) // 2 + 1]
    x_held_out = x_pos[len(x_pos) // 2 :]
    moments = _distributed_mean(unlabelled, lambda x: x.T @ x).reshape(
        _N_WEIGHTS, _N_WEIGHTS
    )
    mean_diff = x_train.mean(axis=0) - moments[0]
    direction = np.linalg.solve(moments + _RIDGE * np.eye(_N_WEIGHTS), mean_diff)
    thresholds = (
        np.quantile(x_held_out @ direction, _BIN_QUANTILES, method="lower") - 1e-9
    )

    def count_above(x: np.ndarray) -> np.ndarray:
        return (x @ direction >= thresholds[:, None]).sum(axis=1)

    positive_fractions = count_above(x_held_out) / len(x_held_out)
    ratios = _distributed_mean(unlabelled, count_above) / positive_fractions
    relative_errors = np.sqrt(
        2 * np.log(4 / _DOUBT) * (1 - positive_fractions) / count_above(x_held_out)
    )
    best_bin = np.argmax(ratios <= np.min(ratios * (1 + relative_errors)))
    return min(float(ratios[best_bin]), 1.0)


def _distributed_mean(
    featurized: DataFrame, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``sum_fn`` over each batch's design matrix and return the flattened per-row mean."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            np.append(sum_fn(_design_matrix(batch["features"])), len(batch))
            for batch in batches
        )
        if np.ndim(sums):
            yield pa.record_batch(
                {"place": np.arange(len(sums)), "total": sums.astype(float)}
            )

    partial_sums = featurized.select("features").mapInArrow(
        sum_partition, "place long, total double"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    *sums, n_rows = totals.sort_by("place")["total"].to_pylist()
    return np.array(sums) / n_rows


def _design_matrix(features: pa.Array) -> np.ndarray:
    values = features.flatten().to_numpy().reshape(-1, _N_WEIGHTS - 1)
    return np.column_stack([np.ones(len(values)), values])


def _extract_features(texts: pa.Array) -> pa.Array:
    values = style.features(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * values.shape[1], values.ravel()
    )
