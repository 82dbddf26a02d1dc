"""Deduplication of redelivered wide rows that avoids shuffling rows with a unique key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64

# Maximum number of duplicate keys to broadcast: 16 MB of 64-bit ids.
MAX_BROADCAST_KEYS = 2_000_000


def deduplicate_by_key(
    df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Keep one row per value of the ``key`` column and drop rows with a null key.

    Duplicate keys are found from that column alone, and only their rows are shuffled. With more
    than ``max_keys`` duplicate keys, all rows are shuffled. If rows with the same key differ, a
    hash of their values breaks the tie, so the result is deterministic.
    """
    df = df.filter(col(key).isNotNull())
    key_counts = df.select(key).groupBy(key).agg(count("*").alias(f"{key}_copies"))
    duplicate_keys = (
        key_counts.filter(col(f"{key}_copies") > 1)
        .select(key)
        .limit(max_keys + 1)
        .toArrow()
    )
    if duplicate_keys.num_rows == 0:
        return df
    if duplicate_keys.num_rows > max_keys:
        return _keep_one_per_key(df, key)
    broadcast_keys = broadcast(df.sparkSession.createDataFrame(duplicate_keys))
    unique_rows, duplicate_rows = (
        df.join(broadcast_keys, df[key] == broadcast_keys[key], how)
        for how in ("anti", "semi")
    )
    return unique_rows.union(_keep_one_per_key(duplicate_rows, key))


def _keep_one_per_key(df: DataFrame, key: str) -> DataFrame:
    hashable_cols = [
        col("row")[name] for name, dtype in df.dtypes if "map<" not in dtype
    ]
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(*hashable_cols))
    )
    packed = df.select(col(key).alias("key"), struct("*").alias("row"))
    return packed.withColumn("place", row_number).filter("place = 1").select("row.*")
