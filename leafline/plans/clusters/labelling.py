"""Jobs for reviewing and naming clusters and building a labelled dataset from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from leafline.domain import CLASS_FOLDERS, N_CLASSES
from leafline.functions.paths import is_safe_relative_path
from leafline.functions.scalars import exprs, string_array_literal
from leafline.operators import assignments
from leafline.operators.clusters import get_nearest_to_centroids
from leafline.operators.kmeans import fit_kmeans
from leafline.operators.points import Points
from leafline.operators.scaling import standardise_points
from leafline.plans.clusters.inputs import IS_VALID_EMBEDDING, read_checkpointed_members
from leafline.sources.csv_files import read_csv, write_csv
from leafline.sources.file_trees import write_files
from leafline.sources.folders import Folder
from leafline.sources.tables import SCHEMAS, publish_table, read_table, write_table
from leafline.workspace import checkpoint, resolve_output_folder


def write_cluster_folders(files: DataFrame, output: str, n_clusters: int) -> DataFrame:
    """Write files into ``cluster_<id>/`` folders. Every cluster gets a folder, even if empty."""
    folder = Folder.at(files.sparkSession, output)
    for cluster_id in range(n_clusters):
        folder.create(f"cluster_{cluster_id}")
    return write_files(files, output)


def summarise_assignments_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Count the images per cluster in an assignments CSV and write ``cluster_distribution``."""
    assigned = read_csv(spark, csv_path, SCHEMAS["cluster_assignments"])
    summary = assignments.distribution(assigned).orderBy("cluster_id")
    return write_table(
        summary, f"{resolve_output_folder(spark, output_dir)}/cluster_distribution"
    )


def cluster_distribution_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the assignments as an editable CSV and report each cluster's share of the images."""
    output = resolve_output_folder(spark, output_dir)
    write_csv(
        read_table(spark, data_dir, "cluster_assignments"),
        f"{output}/cluster_assignments",
    )
    return summarise_assignments_csv(spark, f"{output}/cluster_assignments", output)


def cluster_review_sheet(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Select the images nearest to each cluster's centroid for manual review."""
    return get_nearest_to_centroids(
        read_checkpointed_members(spark, data_dir), "image_path", places
    )


def export_cluster_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy every assigned image to ``cluster_<id>`` for review and write ``missing_files``.

    File name collisions are resolved using only the paths, so content is shuffled at most once.
    """
    output = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "leaf_files").selectExpr(
        "path AS image_path", "content"
    )
    assigned = read_table(spark, data_dir, "cluster_assignments").dropna().distinct()
    assigned.join(files, "image_path", "left_anti").write.parquet(
        f"{output}/missing_files"
    )

    targets = assignments.cluster_targets(
        assigned.join(files, "image_path", "left_semi")
    )
    sources = files.withColumnRenamed("image_path", "source_path")
    copies = targets.join(sources, "source_path").selectExpr(
        *targets.columns,
        "md5(content) AS content_md5",
        "target_path AS path",
        "content",
    )
    return write_cluster_folders(copies, output, N_CLASSES).drop("path")


def name_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the embeddings and name each cluster after its most frequent inspection label.

    Writes ``cluster_assignments`` and the draft ``cluster_names`` as CSV, followed by the outputs
    of ``apply_cluster_names``. To override the draft names, run that job with a custom naming CSV.
    """
    output = resolve_output_folder(spark, output_dir)
    embeddings = read_table(spark, data_dir, "leaf_embeddings").filter(
        IS_VALID_EMBEDDING
    )
    valid_embeddings = checkpoint(
        embeddings.select("image_path", "embedding", "health_class")
    )
    points = standardise_points(Points(valid_embeddings))
    members = checkpoint(fit_kmeans(points, N_CLASSES).assign(points).drop("embedding"))
    assignments_csv = f"{output}/cluster_assignments"
    naming_csv = f"{output}/cluster_names"
    write_csv(members.select("image_path", "cluster_id"), assignments_csv)
    write_csv(assignments.draft_names(members).coalesce(1), naming_csv)

    named = apply_cluster_names(spark, assignments_csv, naming_csv, output)
    label_expr = f"get({string_array_literal(CLASS_FOLDERS)}, health_class)"
    agreement_stats = (
        named.join(members.select("image_path", "health_class"), "image_path")
        .groupBy("cluster_id")
        .agg(
            *exprs(
                f"count({label_expr}) AS n_inspected",
                f"avg(int({label_expr} = class_name)) AS agreement",
            )
        )
    )
    enriched = named.join(broadcast(agreement_stats), "cluster_id")
    return enriched.select(*named.columns, "n_inspected", "agreement")


def apply_cluster_names(
    spark: SparkSession,
    assignments_csv: str,
    naming_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Label assigned images from a CSV of ``cluster_id,class_name``, without reclustering.

    Writes ``unnamed_clusters``, and ``named_images`` for ``build_labelled_dataset``. A rerun
    replaces both and archives the previous versions under ``replaced``.
    """
    output = resolve_output_folder(spark, output_dir)
    assigned = read_csv(spark, assignments_csv, SCHEMAS["cluster_assignments"])
    cluster_names = read_csv(spark, naming_csv, assignments.NAMING_SCHEMA)
    named = checkpoint(assignments.with_names(assigned, cluster_names))
    publish_table(named, output, "named_images")
    publish_table(assignments.unnamed_clusters(named), output, "unnamed_clusters")
    return named


def build_labelled_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    named_images: str | None = None,
) -> DataFrame:
    """Name the reviewed clusters, balance the classes and split them into train, val and test.

    Writes the selected images to ``dataset``, partitioned by split and class. Clusters without a
    name are counted in ``unnamed_clusters``. A rerun replaces both and archives the previous
    versions under ``replaced``. If given, ``named_images`` (written by ``apply_cluster_names``)
    is read instead of the reviewed clusters.
    """
    output = resolve_output_folder(spark, output_dir)
    images = checkpoint(_read_named_assignments(spark, data_dir, named_images))
    publish_table(assignments.unnamed_clusters(images), output, "unnamed_clusters")
    named = images.filter("class_name IS NOT NULL").drop("cluster_id")
    dataset = checkpoint(assignments.balanced_splits(named))
    publish_table(
        dataset.filter("split <> 'unused'"), output, "dataset", ["split", "class_name"]
    )
    return dataset


def export_dataset_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    named_images: str | None = None,
) -> DataFrame:
    """Copy a class-balanced sample of labelled images to ``dataset/<split>/<class>/`` for training.

    Images without a file are excluded. Each image keeps its full path under its class folder to
    avoid file name collisions. Paths that would escape that folder are listed in ``unsafe_paths``.
    """
    output = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "leaf_files").selectExpr(
        "path AS image_path", "content"
    )
    matched = _read_named_assignments(spark, data_dir, named_images).join(
        files, "image_path", "left_semi"
    )
    named = checkpoint(matched.filter("class_name IS NOT NULL"))
    is_safe = is_safe_relative_path("image_path")
    named.filter(f"NOT ({is_safe})").write.parquet(f"{output}/unsafe_paths")
    selected = assignments.balanced_splits(named.filter(is_safe)).filter(
        "split <> 'unused'"
    )
    path_expr = "concat_ws('/', 'dataset', split, class_name, image_path) AS path"
    written = write_files(
        selected.join(files, "image_path").selectExpr("*", path_expr), output
    )
    return written.selectExpr(
        "image_path", "class_name", "split", "path AS target_path"
    )


def _read_named_assignments(
    spark: SparkSession, data_dir: str, path: str | None
) -> DataFrame:
    if path:
        return spark.read.parquet(path)
    reviewed = read_table(spark, data_dir, "cluster_assignments")
    return assignments.with_names(reviewed, assignments.default_names(spark))
