"""Jobs that detect crop selection changes and encode the selected crops."""

from pyspark.sql import DataFrame, SparkSession

from leafline.functions.scalars import exprs
from leafline.operators.dictionaries import build_dictionaries, encode
from leafline.operators.selections import filter_crop_selections, build_crop_periods
from leafline.operators.small_tables import materialise_lookup
from leafline.sources.tables import read_table
from leafline.workspace import resolve_output_folder


def selection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each tray's crop change events from the selection polls."""
    return build_crop_periods(
        filter_crop_selections(read_table(spark, data_dir, "crop_selections"))
    )


def encode_crop_selections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the crop model's class code for every selected crop.

    Crops missing from the model's labels are written to the ``unknown_crops`` table.
    """
    crop_lookup = materialise_lookup(
        build_dictionaries(read_table(spark, data_dir, "crop_samples"), ["label"])
    )
    polls = filter_crop_selections(read_table(spark, data_dir, "crop_selections"))
    encoded = (
        encode(polls, crop_lookup, "label", "crop", "code")
        .selectExpr(
            "poll_id",
            "tray_id",
            "crop AS selected_crop",
            "code IS NOT NULL AS known",
            "code",
        )
        .distinct()
    )
    unknown_crops = (
        encoded.filter("NOT known")
        .groupBy("selected_crop")
        .agg(
            *exprs(
                "'unknown crop' AS error",
                "count(*) AS n_polls",
                "min(poll_id) AS first_poll_id",
            )
        )
    )
    unknown_crops.write.parquet(
        f"{resolve_output_folder(spark, output_dir)}/unknown_crops"
    )
    return encoded
