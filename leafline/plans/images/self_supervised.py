"""Self-supervised pipeline that trains and evaluates a health model from unlabelled leaf images."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from leafline.domain import N_CLASSES
from leafline.functions.paths import is_safe_relative_path
from leafline.models.encoder import Encoder
from leafline.models.health import (
    FROZEN_EPOCHS,
    HealthNetwork,
    leaf_thumbnail,
    train_network,
)
from leafline.operators import assignments, manifests
from leafline.operators.batches import limit_arrow_batch_size
from leafline.operators.kmeans import fit_kmeans
from leafline.operators.points import Points
from leafline.operators.scaling import PrincipalComponents
from leafline.operators.small_tables import create_local_table
from leafline.plans.images import steps
from leafline.plans.images.files import UNLABELLED, read_unlabelled_files
from leafline.sources.csv_files import read_csv
from leafline.sources.file_trees import read_files, with_content, write_files
from leafline.sources.folders import Folder, build_once
from leafline.sources.tables import write_table
from leafline.workspace import checkpoint, resolve_output_folder


def health_model_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    naming_csv: str | None = None,
) -> DataFrame:
    """Pre-train on a flat folder of images, then cluster, label, balance, fine-tune and evaluate.

    The first run saves the ``encoder``, the ``clusters`` and a review folder per cluster under
    ``clustering``. Later runs with the same output folder reuse them, so a grower can rerun
    with a ``naming_csv`` of ``cluster_id,class_name``. If it is omitted, cluster i is named
    ``cluster_i``. Each run writes its ``dataset``, ``model`` and reports to ``training_<n>``.
    """
    output = resolve_output_folder(spark, output_dir)
    clustering_dir = build_once(
        spark,
        f"{output}/clustering",
        lambda path: _cluster_images(spark, input_dir, path),
    )
    members = spark.read.parquet(f"{clustering_dir}/clusters")
    n_previous_runs = sum(
        name.startswith("training_") for name, _ in Folder.at(spark, output).entries()
    )
    training_dir = f"{output}/training_{n_previous_runs + 1}"

    named = checkpoint(
        assignments.with_names(members, _load_cluster_names(spark, naming_csv))
    )
    assignments.unnamed_clusters(named).write.parquet(
        f"{training_dir}/unnamed_clusters"
    )
    splits = checkpoint(
        assignments.balanced_splits(named.filter("class_name IS NOT NULL"))
    )
    path_expr = "concat_ws('/', split, class_name, image_path) AS path"
    selected = splits.filter("split <> 'unused'").selectExpr("image_path", path_expr)
    dataset = write_files(
        with_content(selected, input_dir, "image_path"), f"{training_dir}/dataset"
    )

    decoded = steps.decode_and_quarantine(
        _read_image_files(spark, input_dir), leaf_thumbnail, training_dir, input_dir
    )
    thumbnails = decoded.withColumnRenamed("path", "image_path")
    # Force a sort-merge join: Spark can't size a file listing and would broadcast all thumbnails.
    examples = checkpoint(
        manifests.with_labels(dataset.join(thumbnails.hint("merge"), "image_path"))
    )
    encoder = Encoder.load(spark, f"{clustering_dir}/encoder")
    model_path = f"{training_dir}/model"
    training_curve = train_network(
        examples, model_path, backbone=encoder, frozen_epochs=FROZEN_EPOCHS
    )
    model = HealthNetwork.load(spark, model_path)
    steps.evaluate(model, training_curve, examples, training_dir)

    with limit_arrow_batch_size(spark):
        predictions = checkpoint(
            model.predict(thumbnails, ["image_path"]).drop("probs")
        )
    result = (
        members.join(predictions.hint("merge"), "image_path")
        .join(splits.drop("cluster_id"), "image_path", "left")
        .withColumn("split", coalesce("split", lit("unused")))
        .select(
            "image_path",
            "scores",
            "cluster_id",
            "class_name",
            "split",
            "predicted_class",
        )
    )
    return manifests.prepend_folder(result, PurePosixPath(input_dir).name, "image_path")


def self_supervised_health_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    naming_csv: str | None = None,
) -> DataFrame:
    """Stage the unlabelled images and train a health model with ``health_model_from_folder``."""
    input_dir = steps.stage_files(read_unlabelled_files(spark, data_dir), UNLABELLED)
    return health_model_from_folder(spark, input_dir, output_dir, naming_csv)


def _read_image_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_files(spark, input_dir, manifests.IS_UNLABELLED_IMAGE, recursive=False)


def _cluster_images(spark: SparkSession, input_dir: str, output: str) -> None:
    images = steps.decode_and_quarantine(
        _read_image_files(spark, input_dir), Encoder.prepare, output, input_dir
    )
    encoder, _ = steps.pretrain(images, output)
    with limit_arrow_batch_size(spark):
        embeddings = Points(
            checkpoint(encoder.embed(images).withColumnRenamed("path", "image_path"))
        )
        pca_scores = embeddings.mapped(PrincipalComponents.fit(embeddings)).transformed(
            "scores"
        )
        points = Points(checkpoint(pca_scores.drop("embedding")), "scores")
    members = write_table(
        fit_kmeans(points, N_CLASSES).assign(points), f"{output}/clusters"
    )
    file_assignments = members.selectExpr("image_path AS file_name", "cluster_id")
    steps.copy_to_cluster_folders(file_assignments, input_dir, output, N_CLASSES)


def _load_cluster_names(spark: SparkSession, naming_csv: str | None) -> DataFrame:
    if naming_csv is None:
        default_names = (
            (cluster_id, f"cluster_{cluster_id}") for cluster_id in range(N_CLASSES)
        )
        return create_local_table(spark, assignments.NAMING_SCHEMA, default_names)
    cluster_names = read_csv(spark, naming_csv, assignments.NAMING_SCHEMA)
    is_folder_name = (
        f"NOT contains(class_name, '/') AND {is_safe_relative_path('class_name')}"
    )
    if invalid_row := cluster_names.filter(
        f"class_name <> '' AND NOT ({is_folder_name})"
    ).first():
        raise ValueError(
            f"a class must be able to name a folder: {invalid_row.class_name!r}"
        )
    return cluster_names
