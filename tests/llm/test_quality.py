"""The positive-unlabelled quality classifier."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from leafline.llm import jobs, pu_learning
from leafline.llm.quality import QualityModel
from tests.llm.rows import EDGE_CASE_TEXTS, documents, make_corrupted_prose, make_prose
from tests.support import collect_by_key, read_stored_rows


def scores_by_id(model: QualityModel, corpus_df) -> list[float]:
    scored_df = corpus_df.select("doc_id", model.score(col("text")))
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_learns_class_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    unlabelled = rng.normal(size=(6000, 4)) + 3 * is_positive[:, None]
    positive = rng.normal(size=(1500, 4)) + 3
    ranker = pu_learning.fit_ranker(positive, unlabelled, 1e-3)
    histograms = (
        np.histogram(pu_learning.probability(features, ranker), 1000, (0, 1))[0]
        for features in (positive, unlabelled)
    )
    estimated_prior = pu_learning.estimate_prior(*histograms)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    weights = pu_learning.fit_classifier(positive, unlabelled, estimated_prior, 1e-3)
    assert (
        (pu_learning.probability(unlabelled, weights) > 0.5) == is_positive
    ).mean() > 0.98


def test_negative_class_risk_is_clamped_at_zero():
    positive_scores = np.ones(4)
    assert (
        pu_learning.non_negative_risk(positive_scores, np.array([1.0, 1, 1, 0]), 0.5)
        == 0.25
    )
    assert pu_learning.non_negative_risk(positive_scores, np.zeros(4), 0.5) == 0


def test_rejects_unseen_low_quality_text_and_scores_edge_cases(spark, tmp_path):
    texts = [
        make_corrupted_prose(i, 30 + i) if i % 5 == 0 else make_prose(i, 30 + i)
        for i in range(400)
    ] + EDGE_CASE_TEXTS
    corpus_df = documents(spark, [*enumerate(texts), (1, texts[1]), (None, texts[2])])
    positive_df = corpus_df.filter("doc_id % 5 = 1 AND doc_id < 400")
    QualityModel.fit(corpus_df, positive_df, max_training_rows=300).save(
        spark, str(tmp_path)
    )
    model = QualityModel.load(spark, str(tmp_path))
    assert model.prior == pytest.approx(0.8, abs=0.1)

    clean_texts = [make_prose(1000 + i, n) for i, n in enumerate([40, 200, 90_000])]
    corrupted_texts = [make_corrupted_prose(1000 + i, 80) for i in range(3)] + [
        make_prose(5, 300) + " " + make_corrupted_prose(3, 3000)
    ]
    unseen_df = documents(
        spark, enumerate(clean_texts + corrupted_texts + EDGE_CASE_TEXTS)
    )
    scores = scores_by_id(model, unseen_df)
    assert min(scores[:3]) > 0.5 and max(scores[3:7]) < jobs.MIN_QUALITY
    assert all(0 <= score <= 1 for score in scores) and scores[7] == scores[8]


def test_separates_classes_using_only_lexical_features(spark):
    # Reversing a text preserves its character, word length and repetition statistics.
    texts = [
        make_prose(i, 150).lower().replace(".", "")[:: 1 if i % 4 else -1]
        for i in range(3000)
    ]
    corpus_df = documents(spark, enumerate(texts))
    model = QualityModel.fit(corpus_df, corpus_df.filter("doc_id % 2 = 1"))
    scores = np.array(scores_by_id(model, corpus_df))
    assert (scores[2::4] > 0.5).mean() > 0.98 and (scores[::4] < 0.5).mean() > 0.98


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_scores_default_to_one_half_without_positive_examples(spark, texts):
    corpus_df = documents(spark, enumerate(texts))
    model = QualityModel.fit(corpus_df, corpus_df.limit(0))
    assert scores_by_id(model, corpus_df) == [0.5] * len(texts)


def test_held_out_accuracy_on_sample_tables(spark, large_farm):
    scored = collect_by_key(jobs.score_quality(spark, large_farm), "doc_id")
    assert len(scored) == len(read_stored_rows(large_farm, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scored.items()
    )
    labels = read_stored_rows(large_farm, "labels")
    held_out = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    for quality in (0, 1):
        predictions = [
            scored[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) / len(predictions) >= 0.97
