"""CSV readers for crop samples from the farm's own export or an external file."""

import re

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import GROWING_CONDITIONS, CROP_CATEGORICAL_FEATURES, CROP_TARGET
from leafline.functions.scalars import text_or_null
from leafline.sources.csv_files import read_csv, read_header
from leafline.sources.tables import SCHEMAS
from leafline.workspace import checkpoint

_COLUMN_TYPES = {"sample_id": "bigint"} | dict.fromkeys(
    (CROP_TARGET, *CROP_CATEGORICAL_FEATURES), "string"
)


def read_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with the exact ``crop_samples`` schema, failing on a header mismatch."""
    return _nullify_missing_values(read_csv(spark, path, SCHEMAS["crop_samples"]))


def import_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with the label, categorical features and six conditions in any order or case.

    Additional columns are read as doubles. A ``sample_id`` is generated if the file has none.
    """
    header = read_header(spark, path)
    names = [
        re.sub(r"\W+|^(?=\d)", "_", raw_name.strip().lower(), flags=re.ASCII)
        for raw_name in header
    ]
    if missing := {CROP_TARGET, *CROP_CATEGORICAL_FEATURES, *GROWING_CONDITIONS} - set(
        names
    ):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    fields = (
        f"`{raw_name}` {_COLUMN_TYPES.get(name, 'double')}"
        for raw_name, name in zip(header, names)
    )
    samples = _nullify_missing_values(
        read_csv(spark, path, ", ".join(fields)).toDF(*names)
    )
    if "sample_id" in names:
        return samples
    # Checkpoint so the generated IDs are stable before a dataset split depends on them.
    return checkpoint(
        samples.selectExpr("monotonically_increasing_id() AS sample_id", "*")
    )


def _nullify_missing_values(samples: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null."""
    cleaners = {"string": text_or_null, "double": "nanvl({}, NULL)".format}
    columns = (
        f"{cleaners.get(dtype, str)(name)} AS {name}" for name, dtype in samples.dtypes
    )
    return samples.selectExpr(*columns)
