"""Test clustering, PCA and embedding classifiers against NumPy reference implementations."""

import json
import weakref
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from leafline.models.heads import EmbeddingClassifier
from leafline.operators import manifests
from leafline.operators.kmeans import fit_kmeans, sweep_cluster_counts
from leafline.operators.points import Points
from leafline.operators.scaling import Scaler
from leafline.operators.small_tables import create_local_table
from leafline.plans.clusters import classifiers, embeddings, labelling
from leafline.plans.clusters.inputs import read_valid_embeddings
from leafline.sources.file_trees import read_files
from leafline.sources.tables import read_table
from tests import brute_force
from tests.support import collect_by_key, collect_rows, run_sql, read_stored_rows


def create_points(spark, vectors, cluster_ids=None) -> Points:
    rows = zip(
        range(len(vectors)),
        vectors,
        cluster_ids if cluster_ids is not None else [0] * len(vectors),
    )
    df = create_local_table(
        spark, "id int, embedding array<double>, cluster_id int", rows
    )
    return Points(df if cluster_ids is not None else df.drop("cluster_id"))


def compute_pca_scores(vectors: np.ndarray) -> np.ndarray:
    left_vectors, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    return (left_vectors * singular_values)[:, : min(50, len(vectors) - 1)]


def assert_near_optimal_clustering(result_df, paths, vectors):
    rows = collect_by_key(result_df, "image_path")
    assert rows.keys() == set(paths)
    cluster_ids = np.array([rows[path]["cluster_id"] for path in paths])
    assert set(cluster_ids) == set(range(7))
    distances = brute_force.compute_distances(
        vectors, [vectors[cluster_ids == j].mean(axis=0) for j in range(7)]
    )
    assigned_distances = distances[np.arange(len(paths)), cluster_ids]
    assert np.allclose([rows[path]["distance"] for path in paths], assigned_distances)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.99
    assert (assigned_distances**2).sum() <= 1.02 * brute_force.best_kmeans_cost(
        vectors, 7
    )


def test_scaler_is_numerically_stable_with_large_offset_across_partitions(spark):
    vectors = 1e9 + np.random.default_rng(0).normal(size=(200, 3))
    assert np.allclose(
        Scaler.fit(create_points(spark, vectors)).std, vectors.std(axis=0), rtol=1e-6
    )


def test_pca_matches_numpy_svd(spark, odd_farm, tmp_path):
    paths, vectors = brute_force.load_standardised_embeddings(odd_farm)
    expected = compute_pca_scores(vectors)
    variances = expected.var(axis=0, ddof=1)
    variance_rows = collect_rows(embeddings.pca_explained_variance(spark, odd_farm))
    assert [row["component"] for row in variance_rows] == list(range(1, len(paths)))
    assert np.allclose([row["explained_variance"] for row in variance_rows], variances)
    cumulative_ratios = variances.cumsum() / vectors.var(axis=0, ddof=1).sum()
    assert np.allclose(
        [row["cumulative_ratio"] for row in variance_rows], cumulative_ratios
    )

    reduced = collect_by_key(
        embeddings.pca_reduce_embeddings(spark, odd_farm, str(tmp_path)), "image_path"
    )
    scores = np.array([reduced[path]["scores"] for path in paths])
    assert np.allclose(scores * np.sign((scores * expected).sum(axis=0)), expected)
    assert np.allclose([reduced[path]["residual"] for path in paths], 0)
    assert np.allclose(vectors @ np.load(tmp_path / "components.npz")["axes"], scores)


def test_kmeans_separates_rare_vectors_from_many_duplicates(spark):
    points = create_points(spark, np.vstack([np.full((3000, 4), 0.1), 5 * np.eye(4)]))
    assert sorted(fit_kmeans(points, 7).sizes) == [1, 1, 1, 1, 3000]
    assert sorted(sweep_cluster_counts(points, range(2, 11))) == [2, 3, 4]


def test_cluster_export_copies_selected_source_files(spark, odd_farm, tmp_path):
    contents = {
        row["path"]: row["content"] for row in read_stored_rows(odd_farm, "leaf_files")
    }
    result = collect_rows(
        labelling.export_cluster_folders(spark, odd_farm, str(tmp_path))
    )
    exported_contents = {
        str(file.relative_to(tmp_path)): file.read_bytes()
        for file in tmp_path.glob("cluster_*/*")
    }
    assert exported_contents == {
        row["target_path"]: contents[row["source_path"]] for row in result
    }
    assert all((tmp_path / f"cluster_{cluster_id}").is_dir() for cluster_id in range(7))
    missing_paths = {
        row.image_path
        for row in spark.read.parquet(f"{tmp_path}/missing_files").collect()
    }
    assert missing_paths == {f"captures/{index}.png" for index in (1, *range(4, 45))}


def test_labelled_dataset_is_balanced_and_replaced_on_rerun(
    spark, small_farm, odd_farm, tmp_path
):
    labelling.build_labelled_dataset(spark, small_farm, str(tmp_path))
    result = collect_by_key(
        labelling.build_labelled_dataset(spark, odd_farm, str(tmp_path)), "image_path"
    )
    selected_rows = {
        path: row for path, row in result.items() if row["split"] != "unused"
    }
    counts = Counter(
        (row["class_name"], row["split"]) for row in selected_rows.values()
    )
    assert counts == {
        (name, split): size
        for name in ("Healthy", "Water_Stress", "Nitrogen_Deficiency")
        for split, size in (("train", 10), ("val", 1), ("test", 2))
    }
    assert (
        collect_by_key(spark.read.parquet(f"{tmp_path}/dataset"), "image_path")
        == selected_rows
    )
    assert len(list(tmp_path.glob("dataset/split=*/class_name=*"))) == 9
    assert len(list(tmp_path.glob("replaced/dataset-*/split=train"))) == 1
    unnamed_clusters_df = spark.read.parquet(f"{tmp_path}/unnamed_clusters")
    assert dict(unnamed_clusters_df.collect()) == {-1: 1, 7: 1}


def test_exported_dataset_is_balanced_and_readable_for_training(
    spark, learnable_farm, tmp_path
):
    result = collect_by_key(
        labelling.export_dataset_folders(spark, learnable_farm, str(tmp_path)),
        "target_path",
    )
    class_counts = Counter(row["class_name"] for row in result.values())
    assert len(class_counts) == 7 and len(set(class_counts.values())) == 1
    contents = {
        row["path"]: row["content"]
        for row in read_stored_rows(learnable_farm, "leaf_files")
    }
    files_df = read_files(spark, f"{tmp_path}/dataset")
    exported_files = collect_by_key(
        manifests.prepend_folder(manifests.with_labels(files_df), "dataset"), "path"
    )
    assert exported_files.keys() == result.keys()
    for path, row in result.items():
        assert exported_files[path]["content"] == contents[row["image_path"]]
        assert all(
            exported_files[path][name] == row[name] for name in ("split", "class_name")
        )


def test_fusion_classifier_joins_latest_reading_and_meets_accuracy_threshold(
    spark, training_farm
):
    result = collect_by_key(
        classifiers.train_fusion_classifier(spark, training_farm), "image_path"
    )
    readings = run_sql(
        training_farm,
        """SELECT image_path, arg_max(reading_id, (r.ts, reading_id)) AS reading_id
        FROM leaf_embeddings e LEFT JOIN sensor_readings r
            ON r.tray_id = e.tray_id AND r.ts BETWEEN e.ts - INTERVAL 60 SECONDS AND e.ts
        WHERE health_class BETWEEN 0 AND 6 AND len([x FOR x IN embedding IF isfinite(x)]) = 576
        GROUP BY ALL""",
    )
    expected = dict(map(dict.values, readings.to_pylist()))
    assert {path: row["reading_id"] for path, row in result.items()} == expected
    assert np.allclose([sum(row["probs"]) for row in result.values()], 1)
    test_rows = [row for row in result.values() if row["split"] == "test"]
    assert (
        fmean(row["predicted_class"] == row["health_class"] for row in test_rows) >= 0.8
    )


def test_classifier_head_learns_from_noisy_pseudo_labels_and_reloads(
    spark, training_farm, tmp_path
):
    result = collect_by_key(
        classifiers.train_on_pseudo_labels(spark, training_farm, str(tmp_path)),
        "image_path",
    )
    test_rows = [row for row in result.values() if row["split"] == "test"]
    accuracy = fmean(row["predicted_class"] == row["pseudo_label"] for row in test_rows)
    assert accuracy >= 0.6
    metrics = json.loads((tmp_path / "accuracy.json").read_text())
    assert metrics["test_accuracy"] == pytest.approx(accuracy)
    reloaded_model = EmbeddingClassifier.load(spark, f"{tmp_path}/model")
    reloaded_predictions = collect_by_key(
        reloaded_model.predict(read_valid_embeddings(spark, training_farm).rows),
        "image_path",
    )
    assert all(
        reloaded_predictions[path]["predicted_class"] == row["predicted_class"]
        for path, row in result.items()
    )


def test_sweep_releases_each_block_before_loading_the_next(spark):
    block_refs = []

    def track_block(vectors):
        assert all(block_ref() is None for block_ref in block_refs)
        block = vectors.copy()
        block_refs.append(weakref.ref(block))
        return block

    three_rings_expr = "array(id % 3 * 9 + sin(id), cos(id)) AS embedding"
    df = spark.range(0, 7000, 1, 1).selectExpr(three_rings_expr)
    clusterings = sweep_cluster_counts(Points(df).mapped(track_block), [2, 3])
    assert sorted(clusterings[3].sizes) == [2333, 2333, 2334]
