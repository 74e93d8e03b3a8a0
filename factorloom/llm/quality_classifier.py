"""Quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

The corpus is an unlabelled mixture of positive (high-quality) and negative text. Given the class
prior, the fraction of positives, the risk on negatives equals the risk on the corpus minus the
prior times the risk on trusted positives. Training minimises this unbiased risk estimate with a
non-negativity correction (Kiryo et al., 2017). The prior is estimated from the scores of all
documents (Garg et al., 2021).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    pmod,
    xxhash64,
)

from factorloom.llm import batches
from factorloom.llm.tables import materialize
from factorloom.llm.text_features import N_FEATURES, compute_text_features
from factorloom.llm.words import text_or_empty

_SCORE_BINS = 200
_GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ClassifierConfig:
    """Training hyperparameters for the quality classifier.

    Training uses at most `max_examples` positives and as many unlabelled documents, sampled by a
    seeded hash. Only their small feature vectors are collected to the driver. Weight decay is
    `penalty` divided by the number of positives, so fewer positives mean stronger regularisation.
    """

    max_examples: int = 20_000
    hidden_units: int = 8
    steps: int = 200
    rate: float = 0.02
    penalty: float = 4.0
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """MLP with one hidden layer over standardised features. Each layer's last row is its bias."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and score for each feature row."""
        inputs = np.clip((features - self.mean) / self.scale, -6, 6)
        activations = np.tanh(inputs @ self.hidden[:-1] + self.hidden[-1])
        logits = activations @ self.output[:-1] + self.output[-1]
        return inputs, activations, (1 + np.tanh(logits / 2)) / 2

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1, where higher is better."""

        @arrow_udf("double")
        def score_udf(rows: pa.Array) -> pa.Array:
            return pa.array(self.forward(_to_feature_matrix(rows))[2].round(9))

        return score_udf(features)


def score_quality(
    docs: DataFrame,
    positive_ids: DataFrame,
    config: ClassifierConfig = ClassifierConfig(),
) -> DataFrame:
    """Train on the documents listed in `positive_ids` and return doc_id and `score` for each row.

    The score depends only on the text, and a null text is treated as empty. Duplicate rows are
    each scored. If no document is a positive, training is skipped and every score is 0.5. Empty
    input returns no rows. Other columns are ignored, regardless of name. Features are computed
    over the full text, so memory use is proportional to its length.
    """
    positives = positive_ids.select("doc_id", lit(True).alias("positive")).distinct()
    examples = extract_features(docs).join(positives, "doc_id", "left")
    examples = materialize(examples.fillna(False, ["positive"]), "text-features")
    if examples.where("positive").isEmpty():
        return examples.select("doc_id", lit(0.5).alias("score"))
    model, _ = fit_quality_model(examples, config)
    return examples.select("doc_id", model.score(col("features")).alias("score"))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return doc_id and a `features` vector computed over each document's full text."""

    def featurize(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_size(batch_iter):
            offsets = np.arange(len(batch) + 1) * N_FEATURES
            features = batches.Ragged(
                compute_text_features(batch["text"]).ravel(), offsets
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "features": features.to_arrow()}
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(featurize, "doc_id long, features array<float>")


def fit_quality_model(
    examples: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> tuple[QualityModel, float]:
    """Fit on rows of doc_id, features and `positive`; return the model and estimated class prior.

    The prior defaults to 0.5 when there are too few positives to estimate it.
    """
    samples = [_sample(df, config) for df in (examples.where("positive"), examples)]
    prior = 0.5
    if all(len(fold) for sample in samples for fold in sample):
        fold_models = [
            _train(*fold, _log_loss_gradients, config) for fold in zip(*samples)
        ]
        prior = _estimate_prior(examples, fold_models)
    return (
        _train(*map(np.concatenate, samples), _make_nnpu_gradient_fn(prior), config),
        prior,
    )


def _log_loss_gradients(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the positive-vs-unlabelled log loss with respect to each row's logit."""
    return positive - 1, unlabelled


def _make_nnpu_gradient_fn(prior: float) -> _GradientFn:
    """Build a function for per-logit gradients of the non-negative PU risk with sigmoid loss."""

    def gradient_fn(
        positive: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grad = positive * (1 - positive)
        unlabelled_grad = unlabelled * (1 - unlabelled)
        negative_class_risk = unlabelled.mean() - prior * positive.mean()
        if negative_class_risk < 0:
            # A risk below zero indicates overfitting, so take a gradient ascent step on this term.
            return prior * positive_grad, -unlabelled_grad
        return -2 * prior * positive_grad, unlabelled_grad

    return gradient_fn


def _train(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    grad_fn: _GradientFn,
    config: ClassifierConfig,
) -> QualityModel:
    """Train with full-batch Adam and a learning rate that decays linearly to 0."""
    rng = np.random.default_rng(config.seed)
    model = QualityModel(
        mean=unlabelled.mean(axis=0),
        scale=unlabelled.std(axis=0) + 0.01,
        hidden=rng.normal(0, N_FEATURES**-0.5, (N_FEATURES + 1, config.hidden_units)),
        output=np.zeros(config.hidden_units + 1),
    )
    features = np.concatenate([positives, unlabelled])
    layers = (model.hidden, model.output)
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    for step in range(1, config.steps + 1):
        inputs, activations, scores = model.forward(features)
        logit_grads = grad_fn(*np.split(scores, [len(positives)]))
        output_delta = np.concatenate([grad / len(grad) for grad in logit_grads])
        hidden_delta = np.outer(output_delta, model.output[:-1]) * (1 - activations**2)
        gradients = (
            np.vstack([inputs.T @ hidden_delta, hidden_delta.sum(axis=0)]),
            np.append(activations.T @ output_delta, output_delta.sum()),
        )
        lr = config.rate * (1 - (step - 1) / config.steps)
        for layer, gradient, (m, v) in zip(layers, gradients, moments):
            gradient[:-1] += config.penalty / len(positives) * layer[:-1]
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            layer -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _estimate_prior(examples: DataFrame, fold_models: Sequence[QualityModel]) -> float:
    """Estimate the class prior using best bin estimation.

    Above a score threshold that only positives reach, the prior equals the fraction of the corpus
    divided by the fraction of labelled positives. Negatives inflate this ratio, so the threshold
    with the lowest upper confidence bound is used. Scores are out-of-fold: each of the two folds
    is scored by the model trained on the other.
    """
    scores = array(*[model.score(col("features")) for model in fold_models])
    score_bin = floor(get(scores, 1 - _hash_split()) * _SCORE_BINS).alias("bin")
    bins = examples.select(score_bin, "positive").groupBy("bin")
    histogram = sorted(
        bins.agg(count("*"), count_if("positive")).collect(), reverse=True
    )
    tail_counts = np.cumsum(np.array(histogram)[:, 1:], axis=0)
    corpus_frac, positive_frac = (tail_counts / tail_counts[-1])[
        tail_counts[:, 1] > 0
    ].T
    margin = np.sqrt(np.log(40) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((corpus_frac + margin) / positive_frac)
    return min(float(corpus_frac[best_bin] / positive_frac[best_bin]), 1.0)


def _hash_split() -> Column:
    """Assign each row to fold 0 or 1. Duplicate texts always get the same fold."""
    return pmod(F.hash("features"), lit(2))


def _sample(examples: DataFrame, config: ClassifierConfig) -> list[np.ndarray]:
    """Collect a sample of at most `max_examples` rows, as one feature matrix per fold."""
    sample_key = xxhash64(lit(config.seed), "doc_id", "features")
    # Pre-filter by hash; otherwise every partition would send its own `max_examples` rows.
    fraction = (config.max_examples**0.5 + 4) ** 2 / examples.count()
    candidates = examples.where(sample_key / 2.0**64 + 0.5 <= fraction)
    sampled = (
        candidates.orderBy(sample_key)
        .limit(config.max_examples)
        .select("features", _hash_split())
    )
    features, folds = map(np.array, zip(*sampled.collect()))
    return [features[folds == fold] for fold in (0, 1)]


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, N_FEATURES)
