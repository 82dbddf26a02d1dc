"""Test crop preprocessing against reference calculations and the crop model on held-out data."""

import json
import math
from collections import Counter
from statistics import NormalDist, fmean

import numpy as np
import pytest

from leafline.domain import (
    GROWING_CONDITIONS,
    CROP_CATEGORICAL_FEATURES,
    CROP_NUMERIC_FEATURES,
    GROWING_LIMITS,
    VALID_RANGES,
)
from leafline.models.crop import CropClassifier
from leafline.models.preparation import Preparation
from leafline.operators.columns import Roles
from leafline.plans.crops import modelling, preparation
from leafline.sources.tables import read_table
from tests.brute_force import (
    filter_finite,
    compute_knots,
    make_crop_ranker,
    normal_score,
)
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    collect_rows,
    read_stored_rows,
)


@pytest.fixture(params=["odd_farm", "small_farm"])
def farm(request) -> str:
    return request.getfixturevalue(request.param)


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def test_approx_cardinality_is_within_tolerance(spark, farm):
    samples = read_stored_rows(farm, "crop_samples")
    result = collect_by_key(
        preparation.approx_column_cardinality(spark, farm), "column_name"
    )
    assert len(result) == 12
    for name, row in result.items():
        values = column(samples, name)
        valid_values = (
            filter_finite(values)
            if name in CROP_NUMERIC_FEATURES
            else [value for value in values if value]
        )
        assert row["n_values"] == len(valid_values)
        assert row["approx_distinct"] == pytest.approx(len(set(valid_values)), rel=0.03)


def test_approx_quantile_knots_have_bounded_rank_error_and_exact_endpoints(spark, farm):
    samples = read_stored_rows(farm, "crop_samples")
    result = collect_rows(preparation.approx_quantile_knots(spark, farm))
    for name in CROP_NUMERIC_FEATURES:
        values = sorted(filter_finite(column(samples, name)))
        rows = sorted(
            (row for row in result if row["variable"] == name),
            key=lambda row: row["knot_no"],
        )
        knots = column(rows, "knot")
        last_index = len(values) - 1
        assert len(knots) == min(len(values), 1000) and knots == sorted(knots)
        assert knots[:1] + knots[-1:] == values[:1] + values[-1:]
        for row in rows:
            rank = row["level"] * last_index
            tolerance = 0.002 * len(values) + 1
            low = max(math.floor(rank - tolerance), 0)
            high = min(math.ceil(rank + tolerance), last_index)
            assert values[low] <= row["knot"] <= values[high]


def test_prepared_features_match_reference_before_and_after_reload(
    spark, farm, tmp_path
):
    samples = read_stored_rows(farm, "crop_samples")

    def encode_categories(name, impute):
        counts = Counter(category for category in column(samples, name) if category)
        category_codes = {
            category: code for code, category in enumerate(sorted(counts))
        }
        mode = min(
            counts, key=lambda category: (-counts[category], category), default=None
        )
        return [
            category_codes.get(category or (mode if impute else None))
            for category in column(samples, name)
        ]

    def compute_normal_scores(name):
        finite_values = filter_finite(column(samples, name))
        mean = fmean(finite_values) if finite_values else None
        imputed_values = [
            value if filter_finite([value]) else mean for value in column(samples, name)
        ]
        knots = compute_knots(imputed_values)
        return [normal_score(value, knots) for value in imputed_values]

    features = zip(
        *(encode_categories(name, impute=True) for name in CROP_CATEGORICAL_FEATURES),
        *map(compute_normal_scores, CROP_NUMERIC_FEATURES),
    )
    expected = [
        {"sample_id": sample["sample_id"], "label_code": code, "features": list(values)}
        for sample, code, values in zip(
            samples, encode_categories("label", impute=False), features
        )
    ]
    assert_rows_equal(
        collect_rows(preparation.prepare_crop_features(spark, farm, str(tmp_path))),
        expected,
    )
    reloaded_preparation = Preparation.load(spark, f"{tmp_path}/preparation")
    transformed_df = reloaded_preparation.transform(
        reloaded_preparation.encode_target(read_table(spark, farm, "crop_samples"))
    )
    assert_rows_equal(collect_rows(transformed_df.select(*expected[0])), expected)


def test_readings_are_normalised_with_quantiles_fitted_on_samples(spark, odd_farm):
    samples = read_stored_rows(odd_farm, "crop_samples")
    knots = {name: compute_knots(column(samples, name)) for name in GROWING_CONDITIONS}
    expected = {
        row["reading_id"]: {name: row[name] for name in ("reading_id", "tray_id")}
        | {name: normal_score(row[name], knots[name]) for name in GROWING_CONDITIONS}
        for row in read_stored_rows(odd_farm, "sensor_readings")
    }
    assert_rows_equal(
        collect_rows(preparation.normalise_live_readings(spark, odd_farm)),
        list(expected.values()),
    )


def test_mean_scores_inverse_transform_to_original_units(spark, farm):
    samples = read_stored_rows(farm, "crop_samples")
    expected = []
    for name in CROP_NUMERIC_FEATURES:
        knots = compute_knots(column(samples, name))
        for label in set(column(samples, "label")) - {None, ""}:
            if values := filter_finite(
                sample[name] for sample in samples if sample["label"] == label
            ):
                mean_score = fmean(normal_score(value, knots) for value in values)
                typical_value = float(np.quantile(knots, NormalDist().cdf(mean_score)))
                expected.append(
                    {
                        "label": label,
                        "variable": name,
                        "mean_score": mean_score,
                        "typical": typical_value,
                    }
                )
    assert_rows_equal(
        collect_rows(preparation.invert_crop_scores(spark, farm)), expected
    )


def test_stratified_split_holds_out_20_percent_of_each_crop(spark, odd_farm):
    split_rows = collect_by_key(
        modelling.stratified_crop_split(spark, odd_farm), "sample_id"
    ).values()
    label_counts = Counter(
        label
        for label in column(read_stored_rows(odd_farm, "crop_samples"), "label")
        if label
    )
    assert Counter(row["label"] for row in split_rows) == label_counts
    test_counts = Counter(row["label"] for row in split_rows if row["split"] == "test")
    assert test_counts == Counter(
        {label: round(count / 5) for label, count in label_counts.items()}
    )


def test_held_out_accuracy(spark, training_farm, tmp_path):
    result = collect_rows(
        modelling.train_crop_classifier(spark, training_farm, str(tmp_path))
    )
    accuracy = fmean(
        row["label"] == row["predicted_label"]
        for row in result
        if row["split"] == "test"
    )
    assert len(result) == sum(
        map(bool, column(read_stored_rows(training_farm, "crop_samples"), "label"))
    )
    assert accuracy >= 0.9
    metrics = json.loads((tmp_path / "accuracy.json").read_text())
    assert metrics == {"test_accuracy": pytest.approx(accuracy)}


def test_reloaded_model_matches_original_and_keeps_edge_case_rows(
    spark, odd_farm, tmp_path
):
    samples_df = read_table(spark, odd_farm, "crop_samples")
    model = CropClassifier.fit(
        samples_df.filter("label <> '' AND soil_type <> 'loam'"), Roles.of(samples_df)
    )
    model.save(spark, str(tmp_path))
    predictions, reloaded_predictions = (
        collect_by_key(
            classifier.predict(samples_df).select(
                "sample_id", "predicted_label", "probability"
            ),
            "sample_id",
        )
        for classifier in (model, CropClassifier.load(spark, str(tmp_path)))
    )
    assert predictions == reloaded_predictions and len(predictions) == 60
    assert all(
        row["predicted_label"] and 0 < row["probability"] <= 1
        for row in predictions.values()
    )


def test_readings_match_crop_with_nearest_centroid(spark, training_farm):
    result = collect_by_key(
        modelling.match_crop_to_readings(spark, training_farm), "reading_id"
    )
    rank_crops = make_crop_ranker(training_farm)
    matches = []
    for reading in read_stored_rows(training_farm, "sensor_readings"):
        n_valid = sum(
            VALID_RANGES[name][0] <= value <= VALID_RANGES[name][1]
            for name in GROWING_CONDITIONS
            for value in filter_finite([reading[name]])
        )
        assert result.get(reading["reading_id"], {"n_valid": 0})["n_valid"] == n_valid
        if n_valid == 6:
            matches.append(
                result[reading["reading_id"]]["predicted_crop"]
                == rank_crops(reading)[0]
            )
    assert fmean(matches) >= 0.8


def test_suggested_conditions_are_typical_and_within_limits(spark, training_farm):
    result = collect_by_key(
        modelling.suggest_crop_conditions(spark, training_farm), "crop"
    )
    rank_crops = make_crop_ranker(training_farm)
    labels = column(read_stored_rows(training_farm, "crop_samples"), "label")
    assert result.keys() == set(labels) - {None, ""}
    assert fmean(crop in rank_crops(row)[:3] for crop, row in result.items()) >= 0.9
    assert sum(column(result.values(), "start_probability")) == pytest.approx(1)
    for row in result.values():
        assert row["start_probability"] <= row["probability"] <= 1
        assert all(
            low <= row[name] <= high for name, (low, high) in GROWING_LIMITS.items()
        )


def test_suggestion_probability_matches_model_prediction(spark, odd_farm):
    samples_df = read_table(spark, odd_farm, "crop_samples").filter("label <> ''")
    model = CropClassifier.fit(samples_df, Roles("label", (), GROWING_CONDITIONS))
    initial_sample = modelling.get_initial_sample(samples_df)
    suggestions_df = model.suggest(initial_sample).withColumnRenamed(
        "probability", "claimed"
    )
    predictions = collect_rows(
        model.predict(suggestions_df).filter("predicted_label = crop")
    )
    assert predictions and column(predictions, "claimed") == pytest.approx(
        column(predictions, "probability")
    )


def test_growing_conditions_have_higher_importance_than_noise_features(
    spark, training_farm
):
    result = collect_by_key(
        modelling.crop_feature_importance(spark, training_farm), "feature"
    )
    importances = {feature: row["importance"] for feature, row in result.items()}
    assert sum(importances.values()) == pytest.approx(1)
    assert min(importances[name] for name in GROWING_CONDITIONS) > max(
        importances["sunlight"], importances["growth_stage"]
    )
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    assert [result[feature]["place"] for feature in ranked_features] == list(
        range(1, 12)
    )
