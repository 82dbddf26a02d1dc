"""Read and write CSV with a header, using a dialect that round-trips strings exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim written values.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new folder of CSV files, each with a header."""
    df.write.options(**_DIALECT).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or folder, failing on a header mismatch or an unparsable value.

    Large files are split across tasks unless a value contains a line break. In that case record
    boundaries within a split are ambiguous, so each file is read by a single task.
    """
    reader = spark.read.schema(schema).options(
        **_DIALECT, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, multiLine=not _has_single_line_records(spark, path))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or folder."""
    return spark.read.options(**_DIALECT).csv(path).columns


def _has_single_line_records(spark: SparkSession, path: str) -> bool:
    line = col("value")
    return (
        spark.read.text(path)
        .filter(line.contains('"') & ~line.rlike(_COMPLETE_RECORD))
        .isEmpty()
    )
