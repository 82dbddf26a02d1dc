"""Training and inference jobs for the image encoder and the leaf health classifier.

The first three jobs read image folders from the file system. Jobs that use the ``leaf_files``
table either stage its files and delegate to those three, or read its rows directly.
"""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import BATCH_SIZE, N_CLASSES
from leafline.functions.paths import has_extension
from leafline.models.encoder import PRETRAINING_EPOCHS, Encoder, load_encoder
from leafline.models.health import (
    FROZEN_EPOCHS,
    HEALTH_EPOCHS,
    HealthNetwork,
    leaf_thumbnail,
    train_network,
)
from leafline.operators import manifests
from leafline.operators.batches import limit_arrow_batch_size, ensure_parallelism
from leafline.operators.cluster_quality import quality_scores
from leafline.operators.kmeans import fit_kmeans
from leafline.operators.points import Points
from leafline.operators.scaling import standardise_points
from leafline.plans.images import steps
from leafline.plans.images.files import (
    DATASET,
    UNLABELLED,
    read_labelled_files,
    read_unlabelled_files,
)
from leafline.sources.csv_files import write_csv
from leafline.sources.file_trees import read_files
from leafline.sources.folders import write_report
from leafline.sources.images import decode_files, quarantine_undecodable
from leafline.sources.tables import write_table
from leafline.workspace import checkpoint, resolve_output_folder


def pseudo_label_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    epochs: int = PRETRAINING_EPOCHS,
    n_clusters: int = N_CLASSES,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Cluster a flat folder of leaf images for manual labelling.

    Pre-trains and saves an ``encoder``, embeds and clusters the images, reports
    ``cluster_quality``, copies each image to ``cluster_<id>`` and writes ``cluster_assignments``
    as CSV. Files that fail to decode are listed in ``undecodable``. Each ``image_path`` is
    prefixed with the input folder's name.
    """
    output = resolve_output_folder(spark, output_dir)
    files = read_files(spark, input_dir, manifests.IS_UNLABELLED_IMAGE, recursive=False)
    images = steps.decode_and_quarantine(files, Encoder.prepare, output, input_dir)
    encoder, _ = steps.pretrain(images, output, epochs, batch_size)

    file_embeddings = encoder.embed(images).selectExpr(
        "path AS image_path", "path AS file_name", "embedding"
    )
    embeddings = manifests.prepend_folder(
        file_embeddings, PurePosixPath(input_dir).name, "image_path"
    )
    with limit_arrow_batch_size(spark):
        embeddings = checkpoint(embeddings)
    points = standardise_points(Points(embeddings))
    members = points.over(checkpoint(fit_kmeans(points, n_clusters).assign(points)))

    write_report(
        spark, output, "cluster_quality", quality_scores(members, "image_path")
    )
    write_csv(
        members.rows.select("image_path", "cluster_id"), f"{output}/cluster_assignments"
    )
    steps.copy_to_cluster_folders(members.rows, input_dir, output, n_clusters)
    return members.transformed("embedding").select(*embeddings.columns, "cluster_id")


def train_health_from_folders(
    spark: SparkSession,
    dataset_dir: str,
    output_dir: str | None = None,
    epochs: int = HEALTH_EPOCHS,
    batch_size: int = BATCH_SIZE,
    model_path: str | None = None,
) -> DataFrame:
    """Train the health network on ``<train|val|test>/<class>/`` and evaluate its best checkpoint.

    Checkpoints go to ``model_path``, by default ``model`` in the output folder. Also writes
    ``undecodable`` and, as CSV, ``training_curve``, ``confusion_matrix``, ``class_report`` and
    ``class_accuracy``. Returns the predictions for the val and test images.
    """
    output = resolve_output_folder(spark, output_dir)
    model_path = model_path or f"{output}/model"
    files = read_files(spark, dataset_dir, manifests.IS_LABELLED_IMAGE)
    examples = manifests.with_labels(
        steps.decode_and_quarantine(files, leaf_thumbnail, output, dataset_dir)
    )
    training_curve = train_network(examples, model_path, epochs, batch_size)
    return steps.evaluate(
        HealthNetwork.load(spark, model_path), training_curve, examples, output
    )


def diagnose_images(
    spark: SparkSession, model_path: str, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every image under a folder with a saved health network and write ``diagnoses``.

    Files that fail to decode are kept with a null class and are also listed in ``undecodable``.
    """
    output = resolve_output_folder(spark, output_dir)
    model = HealthNetwork.load(spark, model_path)
    files = read_files(spark, input_dir, has_extension("path"))
    thumbnails = decode_files(files, leaf_thumbnail, input_dir)
    quarantine_undecodable(thumbnails, f"{output}/undecodable")
    with_status = thumbnails.selectExpr(
        "*", "if(problem IS NULL, 'ok', 'undecodable') AS status"
    )
    with limit_arrow_batch_size(spark):
        return write_table(
            model.predict(with_status, ["path", "status"]), f"{output}/diagnoses"
        )


def classify_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Stage the unlabelled images and classify them with ``diagnose_images``.

    Without a ``model_path``, ``train_health_classifier`` first saves a network under ``training``.
    """
    output = resolve_output_folder(spark, output_dir)
    if model_path is None:
        train_health_classifier(spark, data_dir, f"{output}/training")
        model_path = f"{output}/training/model"
    input_dir = steps.stage_files(read_unlabelled_files(spark, data_dir), UNLABELLED)
    return manifests.prepend_folder(
        diagnose_images(spark, model_path, input_dir, output), UNLABELLED
    )


def pseudo_label_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the unlabelled images and assign them to seven clusters with ``pseudo_label_folder``."""
    input_dir = steps.stage_files(read_unlabelled_files(spark, data_dir), UNLABELLED)
    return pseudo_label_folder(spark, input_dir, output_dir)


def train_health_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the labelled dataset, then train and evaluate with ``train_health_from_folders``."""
    dataset_dir = steps.stage_files(read_labelled_files(spark, data_dir), DATASET)
    return manifests.prepend_folder(
        train_health_from_folders(spark, dataset_dir, output_dir), DATASET
    )


def contrastive_pretraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = PRETRAINING_EPOCHS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Pre-train an ``encoder`` with contrastive learning on two views of each unlabelled image.

    Returns the mean loss per epoch.
    """
    output = resolve_output_folder(spark, output_dir)
    images = steps.decode_and_quarantine(
        read_unlabelled_files(spark, data_dir), Encoder.prepare, output
    )
    _, loss_curve = steps.pretrain(images, output, epochs, batch_size)
    return loss_curve


def extract_network_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder_path: str | None = None,
) -> DataFrame:
    """Run a pre-trained encoder on the unlabelled images and write their ``embeddings``.

    ``encoder_path`` points to a saved encoder or an ``.onnx`` file. If omitted, a new encoder is
    pre-trained.
    """
    output = resolve_output_folder(spark, output_dir)
    encoder = load_encoder(spark, encoder_path) if encoder_path else None
    images = steps.decode_and_quarantine(
        read_unlabelled_files(spark, data_dir), (encoder or Encoder).prepare, output
    )
    if encoder is None:
        encoder, _ = steps.pretrain(images, output)
    embeddings = manifests.prepend_folder(encoder.embed(images), UNLABELLED)
    with limit_arrow_batch_size(spark):
        return write_table(
            embeddings.withColumnRenamed("path", "image_path"), f"{output}/embeddings"
        )


def finetune_image_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder_path: str | None = None,
    frozen_epochs: int = FROZEN_EPOCHS,
    full_epochs: int = 8,
) -> DataFrame:
    """Train the health heads on a frozen pre-trained encoder, then fine-tune the whole network.

    ``encoder_path`` points to a saved encoder. If omitted, a new encoder is pre-trained on the
    unlabelled images. Outputs and return value match ``train_health_from_folders``.
    """
    output = resolve_output_folder(spark, output_dir)
    if encoder_path:
        encoder = Encoder.load(spark, encoder_path)
    else:
        pretraining_dir = f"{output}/pretraining"
        unlabelled = steps.decode_and_quarantine(
            read_unlabelled_files(spark, data_dir), Encoder.prepare, pretraining_dir
        )
        encoder, _ = steps.pretrain(unlabelled, pretraining_dir)
    files = ensure_parallelism(read_labelled_files(spark, data_dir))
    examples = manifests.with_labels(
        steps.decode_and_quarantine(files, leaf_thumbnail, output)
    )
    epochs = frozen_epochs + full_epochs
    training_curve = train_network(
        examples, f"{output}/model", epochs, BATCH_SIZE, encoder, frozen_epochs
    )
    model = HealthNetwork.load(spark, f"{output}/model")
    return manifests.prepend_folder(
        steps.evaluate(model, training_curve, examples, output), DATASET
    )
