"""Scalability tests: no hidden limits, data skew or costs that grow with history."""

from statistics import NormalDist

import numpy as np
import pytest

from leafline.functions.normal import from_scores, to_scores
from leafline.models.crop import CropClassifier
from leafline.models.softmax import SoftmaxClassifier
from leafline.operators.columns import Roles
from leafline.operators.kmeans import fit_kmeans
from leafline.operators.points import Points
from leafline.operators.quantiles import approximate_knots, collect_knots
from leafline.operators.repeats import deduplicate_by_key
from leafline.operators.skew import salted_join
from leafline.operators.small_tables import create_local_table
from leafline.sources.tables import publish_table
from leafline.sources.versioned import MAX_PENDING, HourlyTable
from leafline.streaming.selections import ChangeLog
from tests.support import at, get_physical_plan


def test_crop_classifier_handles_high_cardinality_categories(spark):
    crops = np.random.default_rng(0).choice(["rice", "maize", "jute"], 200).tolist()
    rows = [(crops[n % 200], f"soil {n % 200}", float(n % 7)) for n in range(2000)]
    samples_df = create_local_table(
        spark, "label string, soil_type string, ph double", rows
    )
    model = CropClassifier.fit(
        samples_df.filter("ph > 0"), Roles("label", ("soil_type",), ("ph",))
    )
    predictions_df = model.predict(samples_df.filter("ph = 0"))
    assert model.classifier.converged
    assert (
        predictions_df.selectExpr("avg(int(label = predicted_label))").first()[0]
        >= 0.95
    )


def test_models_report_non_convergence_at_iteration_limit(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 6))
    rows = [(vector, int(vector[0] > vector[1])) for vector in vectors.tolist()]
    df = create_local_table(spark, "features array<double>, label int", rows)
    assert not SoftmaxClassifier.fit(df, "label", 2, 1e-4, max_iterations=2).converged
    assert not fit_kmeans(Points(df, "features"), 7, max_passes=1).converged


def test_normal_scores_match_exact_distribution():
    levels = np.append(
        np.geomspace(1e-7, 0.5, 500), np.linspace(0.5, 1 - 1e-7, 500)
    ).round(9)
    knots = np.array([0.0, 1.0])
    exact = np.array([NormalDist().inv_cdf(level) for level in levels])
    assert np.allclose(to_scores(levels, knots), exact, rtol=0, atol=1e-11)
    assert np.allclose(from_scores(exact, knots), levels, rtol=1e-11, atol=0)


def test_approximate_knots_merge_partitions_with_disjoint_ranges(spark):
    df = spark.range(0, 130_000, 1, 130).selectExpr("double(id) AS ph")
    knots = collect_knots(approximate_knots(df, ["ph"]))["ph"]
    assert np.abs(knots - np.linspace(0, 129_999, 1000)).max() <= 130


@pytest.mark.parametrize("max_keys", [1, 100])
def test_deduplicate_shuffles_only_duplicates_unless_max_keys_exceeded(spark, max_keys):
    ids_df = spark.range(103).selectExpr("id % 100 AS frame_id")
    frames_df = ids_df.selectExpr("*", "binary(string(frame_id)) AS pixels")
    deduplicated_df = deduplicate_by_key(frames_df, "frame_id", max_keys)
    assert ("BroadcastHashJoin LeftAnti" in get_physical_plan(deduplicated_df)) == (
        max_keys == 100
    )
    assert sorted(deduplicated_df.collect()) == [(n, b"%d" % n) for n in range(100)]
    already_unique_df = deduplicate_by_key(frames_df.filter("frame_id > 2"), "frame_id")
    assert "Exchange" not in get_physical_plan(already_unique_df)


def test_salted_join_salts_hot_key_and_preserves_all_rows(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(1500).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id")
    assert "_salt" in get_physical_plan(joined_df)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )


def test_hourly_table_file_io_does_not_grow_with_history(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), ["id"])
    batches_per_hour = MAX_PENDING + 1
    files_read, files_written = [], []
    for batch_id in range(3 * batches_per_hour):
        ts_expr = f"timestamp_seconds({3600 * (batch_id // batches_per_hour)}) AS ts"
        _, hours = table.upsert(
            spark.range(batch_id, batch_id + 1, 1, 1).selectExpr("id", ts_expr),
            batch_id,
        )
        files_read.append(len(table.read(hours).inputFiles()))
        files_written.append(
            len(list(tmp_path.glob(f"{batch_id:012d}-*/**/*.parquet")))
        )
    assert (
        files_read == files_read[:batches_per_hour] * 3
        and files_written == files_written[:batches_per_hour] * 3
    )
    assert sorted(row.id for row in table.read().collect()) == list(
        range(3 * batches_per_hour)
    )


def test_change_log_does_not_read_earlier_hour_partitions(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path))
    schema = "poll_id long, tray_id long, ts timestamp, crop string"
    log.record(create_local_table(spark, schema, [(1, 1, at(0), "rice")]), 0)
    for file in tmp_path.glob("*/*/_hour=*/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    later_df = create_local_table(
        spark, schema, [(2, 1, at(7200), "rice"), (3, 1, at(7300), "jute")]
    )
    assert log.record(later_df, 1).select("poll_id", "previous_crop").collect() == [
        (3, "rice")
    ]


def test_publish_table_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "dataset").mkdir()
    with pytest.raises(FileExistsError):
        publish_table(spark.range(1), str(tmp_path), "dataset")
