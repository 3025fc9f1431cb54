"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text statistics. High-quality text clusters
tightly while low-quality text is scattered around it, which a shared covariance cannot capture.

Each row is scored independently, and null text is treated as empty. Labels other than 0 and 1
are ignored, as are labels with no matching document. Labels are deduplicated, but documents are
not. If either class is missing from the training data, every score is the smoothed class 1 prior.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from gapwise.llm.text_statistics import text_statistics
from gapwise.plans.cluster import pin


def _share(numerator: str, denominator: str) -> str:
    """Return SQL for the variance-stabilising arcsine square root transform of a proportion."""
    return f"asin(sqrt({numerator} / ({denominator} + 1)))"


FEATURES = (
    "log1p(n_words)",
    "log((word_chars + 5) / (n_words + 1))",
    "log((n_words + 1) / (n_lines + 1))",
    "log(n_distinct_words + 2) / log(n_words + 2)",
    _share("n_symbols", "word_chars"),
    _share("n_capitals", "word_chars"),
    _share("n_digits", "word_chars"),
    _share("n_exclamations", "word_chars"),
    _share("n_short_words", "n_words"),
    _share("(n_words - n_plain_words)", "n_words"),
    _share("n_stutters", "n_words"),
    _share("n_repeat_words", "n_words"),
    _share("n_dup_lines", "n_lines"),
)
# Keeps the covariance matrix invertible when a class has one sample or only identical samples.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class DiscriminantModel:
    """Per-class means and inverse Cholesky factors, plus the log odds at equal distances."""

    means: np.ndarray
    whiteners: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row."""
        whitened = np.einsum(
            "cij,ncj->nci", self.whiteners, features[:, None] - self.means
        )
        sq_dist_bad, sq_dist_good = np.square(whitened).sum(axis=2).T
        return np.exp(-np.logaddexp(0, (sq_dist_good - sq_dist_bad) / 2 - self.bias))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``features`` for each row so the text is scanned only once."""
    doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    counts = doc_stats.select(col("doc_id").cast("bigint"), "statistics.*")
    return pin(counts.selectExpr("doc_id", f"array({', '.join(FEATURES)}) AS features"))


def fit_discriminant(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> DiscriminantModel:
    """Fit the model on all rows of ``labels``, which has ``doc_id`` and ``quality`` columns.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    overall feature variances by ``shrinkage``. The driver collects only two moment matrices.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality)")
        .distinct()
    )
    training = features.select("doc_id", "features").join(valid_labels, "doc_id")
    partial_sums = training.mapInArrow(_compute_moments, "cell bigint, total double")
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return _fit_from_moments(moments, pooling, shrinkage)


def score_quality(features: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for each feature row."""

    @arrow_udf("double")
    def predict_probability(column: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_matrix(column)))

    return features.select("doc_id", predict_probability("features").alias("score"))


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class Gram matrices. A leading column of ones adds the count and feature sums."""
    for batch in batches:
        rows = np.insert(_to_matrix(batch["features"]), 0, 1, axis=1)
        rows_by_class = (rows[batch["quality"].to_numpy() == label] for label in (0, 1))
        totals = np.ravel([class_rows.T @ class_rows for class_rows in rows_by_class])
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> DiscriminantModel:
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    prior = np.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return DiscriminantModel(np.zeros_like(sums), np.zeros_like(products), prior)
    means = sums / counts[:, None]
    n_rows = counts.sum()
    scatters = products - np.einsum("ci,cj->cij", sums, means)
    overall_var = np.diag(products.sum(axis=0)) / n_rows - np.square(
        sums.sum(axis=0) / n_rows
    )
    blended_cov = (1 - pooling) * scatters / counts[
        :, None, None
    ] + pooling * scatters.sum(0) / n_rows
    covariances = (1 - shrinkage) * blended_cov + np.diag(
        shrinkage * overall_var + _MIN_VARIANCE
    )
    factors = np.linalg.cholesky(covariances)
    half_log_dets = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return DiscriminantModel(
        means, np.linalg.inv(factors), prior + half_log_dets[0] - half_log_dets[1]
    )
