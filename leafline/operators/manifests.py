"""Identify image files in a folder tree and derive splits and labels from their paths."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from leafline.functions.paths import has_extension
from leafline.operators.dictionaries import build_dictionaries, encode
from leafline.operators.small_tables import materialise_lookup

# Predicates on paths relative to the unlabelled image folder and the labelled dataset root.
IS_UNLABELLED_IMAGE = f"NOT contains(path, '/') AND {has_extension('path')}"
IS_LABELLED_IMAGE = f"path RLIKE '^(train|val|test)/[^/]+/' AND {has_extension('path')}"


def select_folder_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the files under a top-level folder, with ``path`` relative to it."""
    folder_files = files.filter(f"startswith(path, '{folder}/')")
    return folder_files.selectExpr(
        f"substring(path, {len(folder) + 2}) AS path", "* EXCEPT (path)"
    )


def prepend_folder(df: DataFrame, folder: str, column: str = "path") -> DataFrame:
    """Restore the folder prefix that ``select_folder_files`` strips from the paths."""
    return df.withColumn(column, concat(lit(f"{folder}/"), column))


def with_labels(images: DataFrame) -> DataFrame:
    """Add ``split`` and ``class_name``, parsed from paths of the form ``<split>/<class>/...``."""
    return images.selectExpr(
        "*",
        "split_part(path, '/', 1) AS split",
        "split_part(path, '/', 2) AS class_name",
    )


def with_class_ids(labelled_images: DataFrame) -> DataFrame:
    """Add ``class_id``, the index of ``class_name`` among all class names in code point order."""
    class_lookup = materialise_lookup(
        build_dictionaries(labelled_images, ["class_name"])
    )
    return encode(labelled_images, class_lookup, "class_name", "class_name", "class_id")
