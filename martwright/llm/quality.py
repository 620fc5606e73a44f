"""Train a text quality classifier from positive (trusted) and unlabelled examples (PU learning).

Unlabelled text is a mixture in which a fraction ``prior`` is positive. The loss on negatives can
therefore be estimated as the loss on all text minus ``prior`` times the loss on positives. An
estimate below zero indicates overfitting, so training reverses its gradient (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The weights are warm-started on a sample. The final steps compute the unlabelled loss over every
document with Spark aggregations, so rare kinds of low-quality text also contribute.

The class prior is estimated over all documents. A preliminary model is trained to separate positive
from unlabelled text. Above a score that only positives reach, the fraction of unlabelled text is
``prior`` times the fraction of positive text (best-bin estimation; Garg et al., "Mixture Proportion
Estimation and PU Learning", 2021).

Edge cases: a null or blank text scores 0 and is excluded from training. Without positive examples
there is no basis for rejecting text, so all other texts score 1. Null and duplicate trusted ids
have no effect. Scores depend only on the full text, so identical texts get identical scores. An
empty table returns no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.documents import settle, select_texts, sanitize_text
from martwright.llm.text_features import FEATURES, extract_text_features
from martwright.operators.joins import lookup

# Maximum number of positive rows used for training, and of unlabelled rows used for the warm start.
MAX_TRAINING_ROWS = 20_000
MIN_QUALITY_SCORE = 0.3

_STEPS = 400
_STEP_SIZE = 0.3
_FINAL_STEPS = 20
_FINAL_STEP_SIZE = 0.1
_SCORE_BINS = 1000

# Losses are summed in fixed point at this resolution, so the weights do not depend on row order.
_LOSS_UNIT = 2.0**-40

# Underestimating the prior only scales down the scores of good text, while overestimating it lets
# bad text pass as good. The estimate is therefore discounted by this factor.
_CONFIDENCE_FACTOR = 0.95

# The L2 penalty is divided by the number of positive rows, so it weakens with more training data.
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over ``FEATURES``, with the class prior of its corpus."""

    bias: float
    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is high quality."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            margins = (extract_text_features(texts) * self.weights).sum(
                axis=1
            ) + self.bias
            return pa.array(np.nan_to_num(_sigmoid(margins)))

        return predict_quality(sanitize_text(text))


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    fitted_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model on ``docs``, using rows whose ``doc_id`` is in ``trusted`` as positives."""
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in FEATURES)])
    labels = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    features = select_texts(docs).mapInArrow(_extract_feature_batches, schema)
    train_df = settle(lookup(features, labels, "doc_id"), "features")
    positives = _sample_feature_matrix(train_df.filter("trusted"), fitted_rows)
    unlabelled = _sample_feature_matrix(train_df, fitted_rows)
    if not len(positives):
        return QualityModel(np.inf, (0.0,) * len(FEATURES), 1.0)
    prior_estimate = prior or _estimate_prior(train_df, fitted_rows)
    prior = prior or _CONFIDENCE_FACTOR * prior_estimate
    coefficients = _minimize_adam(
        lambda w: _risk_gradient(
            w, positives, *_logistic_loss(w, unlabelled, -1), prior
        ),
        len(positives),
    )
    if len(unlabelled) < train_df.count():
        coefficients = _minimize_adam(
            lambda w: _risk_gradient(
                w, positives, *_unlabelled_loss(w, train_df), prior
            ),
            len(positives),
            start=coefficients,
            steps=_FINAL_STEPS,
            step_size=_FINAL_STEP_SIZE,
        )
    bias, *weights = coefficients.tolist()
    return QualityModel(bias, tuple(weights), prior_estimate)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with all their columns."""
    return docs.filter(model.score() >= min_score)


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = extract_text_features(batch["text"])
        feature_batch = pa.record_batch(
            [batch["doc_id"], *features.T], names=["doc_id", *FEATURES]
        )
        yield feature_batch.filter(~np.isnan(features[:, 0]))


def _sample_feature_matrix(train_df: DataFrame, max_rows: int) -> np.ndarray:
    """Return a deterministic sample as a matrix with a leading column of ones for the bias."""
    hash_bucket = F.pmod(F.xxhash64("doc_id", *FEATURES), max(train_df.count(), 1))
    sample_df = (
        train_df.filter(hash_bucket < max_rows)
        .orderBy(hash_bucket, *FEATURES)
        .limit(max_rows)
    )
    return np.column_stack(sample_df.select(F.lit(1.0), *FEATURES).toArrow().columns)


def _estimate_prior(train_df: DataFrame, fitted_rows: int) -> float:
    def fit_fold_margin(in_fold: Column) -> Column:
        fold_df = train_df.filter(in_fold)
        positives = _sample_feature_matrix(fold_df.filter("trusted"), fitted_rows)
        unlabelled = _sample_feature_matrix(fold_df, fitted_rows)
        if not len(positives):
            return F.lit(0.0)
        weights = _minimize_adam(
            lambda w: _logistic_loss(w, positives, 1)[1]
            + _logistic_loss(w, unlabelled, -1)[1],
            len(positives),
        )
        return _margin(weights)

    # Scores are inflated on positives seen in training, so score each fold with the other's model.
    in_even_fold = F.pmod(F.hash("doc_id"), 2) == 0
    margin = F.when(in_even_fold, fit_fold_margin(~in_even_fold)).otherwise(
        fit_fold_margin(in_even_fold)
    )
    bins = (
        train_df.groupBy(F.floor(_SCORE_BINS / (1 + F.exp(-margin))).alias("bin"))
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )
    tail_counts = np.cumsum(sorted(bins, reverse=True), axis=0)[:, 1:]
    tail_counts = tail_counts[tail_counts[:, 0] > 0]
    positive_fraction, unlabelled_fraction = (tail_counts / tail_counts[-1]).T
    # Small bins are pure but noisy, so select the bin with the lowest upper confidence bound.
    error_bound = np.sqrt(np.log(4 / 0.1) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((unlabelled_fraction + error_bound) / positive_fraction)
    return float(
        np.clip(unlabelled_fraction[best_bin] / positive_fraction[best_bin], 0.01, 0.99)
    )


def _margin(weights: np.ndarray) -> Column:
    bias, *feature_weights = weights.tolist()
    return bias + sum(
        F.col(name) * weight for name, weight in zip(FEATURES, feature_weights)
    )


def _risk_gradient(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled_loss: float,
    unlabelled_grad: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient of the unbiased PU risk, with the non-negative correction.

    If the negative-class risk is below zero, return the negated gradient of that term instead.
    """
    positive_loss, positive_grad = _logistic_loss(weights, positives, -1)
    negative_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_loss < prior * positive_loss:
        return -negative_grad
    return prior * _logistic_loss(weights, positives, 1)[1] + negative_grad


def _logistic_loss(
    weights: np.ndarray, features: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, using ``label`` (1 or -1) for every row."""
    neg_margins = -label * (features @ weights)
    return np.logaddexp(0, neg_margins).mean(), -label * _sigmoid(
        neg_margins
    ) @ features / len(features)


def _unlabelled_loss(
    weights: np.ndarray, train_df: DataFrame
) -> tuple[float, np.ndarray]:
    """Compute the equivalent of ``_logistic_loss`` with label -1 over an entire DataFrame."""
    loss_expr = "greatest(margin, 0) + log1p(exp(-abs(margin)))"
    terms = (loss_expr, "score", *(f"score * {name}" for name in FEATURES))
    sum_exprs = (
        f"sum(CAST(bigint(({term}) / {_LOSS_UNIT}D) AS decimal(20)))" for term in terms
    )
    [(n_rows, *totals)] = (
        train_df.withColumn("margin", _margin(weights))
        .selectExpr("*", "1 / (1 + exp(-margin)) AS score")
        .selectExpr("count(*)", *sum_exprs)
        .collect()
    )
    means = np.array(totals, dtype=float) * _LOSS_UNIT / n_rows
    return means[0], means[1:]


def _minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_examples: int,
    start: np.ndarray | float = 0.0,
    steps: int = _STEPS,
    step_size: float = _STEP_SIZE,
) -> np.ndarray:
    """Minimise with Adam and linear step size decay. The L2 penalty excludes the bias."""
    weights, first_moment, second_moment = (
        np.full(1 + len(FEATURES), value) for value in (start, 0.0, 0.0)
    )
    l2_penalty = np.append(0, np.full(len(FEATURES), _L2_PENALTY / n_examples))
    for step in range(1, steps + 1):
        grad = gradient_fn(weights) + l2_penalty * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - step_size * (1 - step / steps) * direction
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
