"""A quality classifier trained only on trusted documents and the unlabelled corpus.

The weights are fitted on a bounded sample, while the class prior comes from a histogram of scores
over all documents. Features are extracted from the full text in the task that reads it, so text
is never shuffled or stored.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, floor, lit, xxhash64

from leafline.llm import pu_learning
from leafline.llm.text_features import (
    SURFACE_FEATURES,
    N_FEATURES,
    WORD_BUCKETS,
    extract_text_features,
)
from leafline.operators.repeats import deduplicate_by_key
from leafline.sources.folders import Folder

_SCORE_BINS = 1000
# L2 penalties. Word features easily overfit a small trusted set, so their penalty increases as
# the number of trusted documents decreases.
_FORM_DECAY = 1e-3
_WORD_DECAY = 0.02
_WORD_DECAY_OF_ONE_TEXT = 2000


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``extract_text_features``, with its estimated class prior and risk."""

    weights: list[float]
    prior: float | None
    risk: float | None

    @classmethod
    def fit(
        cls, documents: DataFrame, trusted: DataFrame, max_training_rows: int = 10_000
    ) -> "QualityModel":
        """Fit on ``documents`` (doc_id, text), using those in ``trusted`` (doc_id) as positives.

        Weights are trained on up to ``max_training_rows`` documents each from the trusted and
        unlabelled sets, sampled by hash. Rows with a null id are dropped, the rest are
        deduplicated by id, and other columns are ignored. With fewer than two trusted documents,
        training is skipped and every text scores 0.5.
        """
        texts_df = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
        ids_df = texts_df.select("doc_id")
        trusted_ids_df = ids_df.join(
            trusted.select("doc_id").distinct(), "doc_id", "semi"
        )
        positive = _sample_features(texts_df, trusted_ids_df, max_training_rows, seed=1)
        if len(positive) < 2:
            return cls([0.0] * (N_FEATURES + 1), None, None)

        unlabelled = _sample_features(texts_df, ids_df, max_training_rows, seed=2)
        word_penalty = _WORD_DECAY + _WORD_DECAY_OF_ONE_TEXT / len(positive)
        l2_penalty = np.repeat(
            [_FORM_DECAY, word_penalty], [len(SURFACE_FEATURES), WORD_BUCKETS]
        )
        # The prior must be estimated on positives held out from ranker training.
        ranker_weights = pu_learning.fit_ranker(positive[::2], unlabelled, l2_penalty)
        bins = (
            pu_learning.probability(positive[1::2], ranker_weights) * _SCORE_BINS
        ).astype(int)
        holdout_hist = np.bincount(bins, minlength=_SCORE_BINS + 1)
        prior = pu_learning.estimate_prior(
            holdout_hist, _score_histogram(texts_df, ranker_weights)
        )
        weights = pu_learning.fit_classifier(positive, unlabelled, prior, l2_penalty)
        scores = (
            pu_learning.probability(sample, weights)
            for sample in (positive, unlabelled)
        )
        return cls(
            weights.tolist(), prior, pu_learning.non_negative_risk(*scores, prior)
        )

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1, where higher means more similar to the trusted documents.

        Null text is treated as empty.
        """
        return _predict_probability(text, np.array(self.weights))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON in the directory ``path``."""
        Folder.at(spark, path).write_json("quality_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model from the directory ``path``."""
        return cls(**Folder.at(spark, path).read_json("quality_model.json"))


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    return (extract_text_features(text.as_py() or b"") for text in texts)


def _predict_probability(text: Column, weights: np.ndarray) -> Column:
    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        scores = (
            pu_learning.probability(features, weights)
            for features in _extract_features(texts)
        )
        return pa.array(np.fromiter(scores, float, len(texts)))

    return probability(text.cast("binary"))


def _sample_features(
    documents: DataFrame, doc_ids: DataFrame, sample_size: int, seed: int
) -> np.ndarray:
    """Return features for the ``sample_size`` ids with the lowest hashes, in hash order."""

    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _extract_features(texts)], pa.binary()
        )

    sampled_ids_df = (
        doc_ids.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(sample_size)
    )
    sampled_df = documents.join(broadcast(sampled_ids_df), "doc_id")
    table = sampled_df.select("draw", features(col("text").cast("binary"))).toArrow()
    feature_matrix = np.empty((table.num_rows, N_FEATURES), np.float32)
    for row, source_idx in zip(
        feature_matrix, np.argsort(table["draw"].to_numpy()), strict=True
    ):
        row[:] = np.frombuffer(table[1][source_idx].as_buffer(), np.float32)
    return feature_matrix


def _score_histogram(documents: DataFrame, ranker_weights: np.ndarray) -> np.ndarray:
    """Compute the histogram of ranker scores over all documents."""
    bins_df = documents.select(
        floor(_predict_probability(col("text"), ranker_weights) * _SCORE_BINS).alias(
            "bin"
        )
    )
    histogram = np.zeros(_SCORE_BINS + 1)
    for bin_idx, count in bins_df.groupBy("bin").count().collect():
        histogram[bin_idx] = count
    return histogram
