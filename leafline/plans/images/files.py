"""Jobs for listing, decoding and augmenting leaf image files.

Paths in the ``leaf_files`` table follow ``unlabeled/<file>`` and ``dataset/<split>/<class>/...``.
"""

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import BATCH_SIZE
from leafline.functions.augment import CONTRASTIVE, SUPERVISED
from leafline.functions.paths import (
    JPEG_EXTENSIONS,
    extension,
    file_name,
    has_extension,
)
from leafline.functions.png import MAX_PIXELS, TOO_LARGE
from leafline.models import network
from leafline.operators import images, manifests
from leafline.operators.batches import ensure_parallelism
from leafline.operators.splits import assign_batches
from leafline.sources.images import decode_files, quarantine_undecodable
from leafline.sources.tables import read_table, write_table
from leafline.workspace import resolve_output_folder

UNLABELLED, DATASET = "unlabeled", "dataset"


def read_unlabelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image files directly in the unlabelled folder, with paths relative to it."""
    files = manifests.select_folder_files(
        read_table(spark, data_dir, "leaf_files"), UNLABELLED
    )
    return files.filter(manifests.IS_UNLABELLED_IMAGE)


def read_labelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image files in the split and class folders, with paths relative to the dataset."""
    files = manifests.select_folder_files(
        read_table(spark, data_dir, "leaf_files"), DATASET
    )
    return files.filter(manifests.IS_LABELLED_IMAGE)


def unlabelled_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of the image files directly in the unlabelled folder."""
    return manifests.prepend_folder(
        read_unlabelled_files(spark, data_dir), UNLABELLED
    ).selectExpr(
        "path",
        f"{file_name('path')} AS file_name",
        f"{extension('path')} AS extension",
        "bigint(length(content)) AS n_bytes",
    )


def labelled_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of the labelled images with their split, class name and class ID."""
    labelled = manifests.with_labels(
        read_labelled_files(spark, data_dir).select("path")
    )
    manifest = manifests.prepend_folder(manifests.with_class_ids(labelled), DATASET)
    return manifest.select("path", "split", "class_name", "class_id")


def training_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Shuffle the training images into batches, dropping the last batch if it is incomplete."""
    labelled = manifests.prepend_folder(
        manifests.with_labels(read_labelled_files(spark, data_dir)), DATASET
    )
    train = labelled.filter("split = 'train'").select("path", "class_name")
    return assign_batches(train, "path", batch_size)


def decode_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Decode every image file into three-channel pixels.

    Writes ``pixels``, with one row per pixel, and ``undecodable`` for files that fail to decode.
    A PNG exceeding ``max_pixels`` is skipped with the status 'too large'.
    """
    output = resolve_output_folder(spark, output_dir)
    decoded = _decode_all(spark, data_dir, max_pixels)
    valid_images = quarantine_undecodable(decoded, f"{output}/undecodable")
    images.explode_pixels(valid_images, ["path"]).write.parquet(f"{output}/pixels")
    return _summarise_decoding(decoded).drop("format")


def decode_jpeg_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode files with a JPEG extension or magic bytes and report their detected format.

    Writes ``images``, with one row per decoded image, and ``undecodable``.
    """
    output = resolve_output_folder(spark, output_dir)
    is_jpeg = (
        f"{has_extension('path', JPEG_EXTENSIONS)} OR startswith(content, X'FFD8FF')"
    )
    decoded = decode_files(read_table(spark, data_dir, "leaf_files").filter(is_jpeg))
    quarantine_undecodable(decoded, f"{output}/undecodable").write.parquet(
        f"{output}/images"
    )
    return _summarise_decoding(decoded)


def augment_image_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    side: int = network.SIDE,
) -> DataFrame:
    """Generate two contrastive views and one supervised view per image and write ``views``.

    Contrastive views use aggressive cropping, horizontal flips, colour jitter, greyscale and blur.
    Supervised views use mild cropping, horizontal and vertical flips, colour jitter and rotation.
    All views are ``side`` x ``side`` pixels.
    """
    output = resolve_output_folder(spark, output_dir)
    decoded = _decode_all(spark, data_dir)
    valid_images = quarantine_undecodable(decoded, f"{output}/undecodable")
    contrastive_inputs = valid_images.selectExpr(
        "*", "explode(array('contrastive_a', 'contrastive_b')) AS view"
    )
    supervised_inputs = valid_images.selectExpr("*", "'supervised' AS view")
    views = images.generate_random_views(
        contrastive_inputs, ["path", "view"], CONTRASTIVE, side
    ).union(
        images.generate_random_views(
            supervised_inputs, ["path", "view"], SUPERVISED, side
        )
    )
    stored = write_table(views, f"{output}/views")
    return stored.selectExpr("* EXCEPT (pixels)", "md5(pixels) AS pixels_md5")


def _decode_all(
    spark: SparkSession, data_dir: str, max_pixels: int = MAX_PIXELS
) -> DataFrame:
    files = read_table(spark, data_dir, "leaf_files").filter(has_extension("path"))
    return decode_files(ensure_parallelism(files), max_pixels=max_pixels)


def _summarise_decoding(decoded: DataFrame) -> DataFrame:
    status_expr = f"nvl2(problem, if(problem = '{TOO_LARGE}', problem, 'undecodable'), 'ok') AS status"
    digest_expr = "md5(pixels) AS pixels_md5"
    return decoded.selectExpr(
        "path", "format", status_expr, "height", "width", digest_expr
    )
