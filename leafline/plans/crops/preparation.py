"""Jobs for loading, profiling and preprocessing the crop samples."""

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import (
    GROWING_CONDITIONS,
    CROP_CATEGORICAL_FEATURES,
    CROP_NUMERIC_FEATURES,
    CROP_TARGET,
)
from leafline.functions.scalars import exprs, unpivot_variables
from leafline.models.preparation import Preparation
from leafline.operators import columns, quantiles
from leafline.operators.columns import Roles
from leafline.operators.control import compute_median_setpoints
from leafline.operators.dictionaries import build_dictionaries, count_categories
from leafline.operators.readings import deduplicate_readings
from leafline.sources.crop_samples import read_samples_csv
from leafline.sources.csv_files import write_csv
from leafline.sources.tables import read_table, write_table
from leafline.workspace import resolve_output_folder


def load_crop_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the samples to ``crop_samples_csv`` and read them back in a lossless round trip."""
    path = f"{resolve_output_folder(spark, output_dir)}/crop_samples_csv"
    write_csv(_read_samples(spark, data_dir), path)
    return read_samples_csv(spark, path)


def crop_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's role, feature vector position and exact cardinality."""
    samples = _read_samples(spark, data_dir)
    return columns.profile_columns_exact(samples, Roles.of(samples))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's cardinality, for tables too large to count exactly."""
    samples = _read_samples(spark, data_dir)
    return columns.profile_columns_approx(samples, Roles.of(samples))


def impute_crop_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the mean for numeric columns and the mode for categorical ones."""
    samples = _read_samples(spark, data_dir)
    roles = Roles.of(samples)
    fill_values = columns.fit_fill_values(
        samples, roles, count_categories(samples, roles.categories)
    )
    return columns.impute_missing(samples, roles, fill_values)


def category_code_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``dictionaries`` lookup table for encoding and decoding labels and categories."""
    dictionaries = build_dictionaries(
        _read_samples(spark, data_dir), [CROP_TARGET, *CROP_CATEGORICAL_FEATURES]
    )
    return write_table(
        dictionaries, f"{resolve_output_folder(spark, output_dir)}/dictionaries"
    )


def quantile_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the exact quantile knots used to normalise each numeric column."""
    return quantiles.exact_knots(_read_samples(spark, data_dir), CROP_NUMERIC_FEATURES)


def approx_quantile_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit approximate quantile knots in one pass, for tables too large to sort."""
    return quantiles.approximate_knots(
        _read_samples(spark, data_dir), CROP_NUMERIC_FEATURES
    )


def prepare_crop_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values, encode categories and convert numeric features to normal scores.

    Writes the ``features`` table and saves the fitted preprocessing as ``preparation``.
    """
    output = resolve_output_folder(spark, output_dir)
    samples = _read_samples(spark, data_dir)
    preparation = Preparation.fit(samples, Roles.of(samples))
    preparation.save(spark, f"{output}/preparation")
    prepared = preparation.transform(preparation.encode_target(samples))
    return write_table(
        prepared.select("sample_id", "label_code", "features"), f"{output}/features"
    )


def normalise_live_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert sensor readings to normal scores using quantile knots fitted on the crop samples.

    The knots are saved to the ``knots`` table and read back before being applied.
    """
    fitted_knots = quantiles.exact_knots(
        _read_samples(spark, data_dir), GROWING_CONDITIONS
    )
    saved_knots = write_table(
        fitted_knots, f"{resolve_output_folder(spark, output_dir)}/knots"
    )
    knots = quantiles.collect_knots(saved_knots)
    readings = deduplicate_readings(read_table(spark, data_dir, "sensor_readings"))
    normalised = readings.withColumn(
        "scores", quantiles.to_normal_scores(GROWING_CONDITIONS, knots)
    )
    return normalised.select("reading_id", "tray_id", "scores.*")


def invert_crop_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-transform each crop's mean normal scores to get its typical growing conditions."""
    samples = _read_samples(spark, data_dir)
    knots = quantiles.collect_knots(
        quantiles.exact_knots(samples, CROP_NUMERIC_FEATURES)
    )
    unpivot_expr = unpivot_variables(
        CROP_NUMERIC_FEATURES,
        lambda name: f"{name} AS mean_score, real.{name} AS typical",
    )
    return (
        samples.filter("label <> ''")
        .withColumn("scores", quantiles.to_normal_scores(CROP_NUMERIC_FEATURES, knots))
        .groupBy("label")
        .agg(
            *exprs(*(f"avg(scores.{name}) AS {name}" for name in CROP_NUMERIC_FEATURES))
        )
        .withColumn("real", quantiles.from_normal_scores(CROP_NUMERIC_FEATURES, knots))
        .selectExpr("label", unpivot_expr)
        .filter("mean_score IS NOT NULL")
    )


def baseline_crop_setpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline setpoints from each crop's medians, clipped to the growing limits."""
    return compute_median_setpoints(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crop_samples")
