"""A salted lookup join that handles data skew by spreading hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, least, lit, xxhash64

from leafline.session import get_parallelism

# Maximum number of keys to salt. Any other key has less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 4096
_ROWS_PER_SALT = 256


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_expr: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of any size; ``how`` must be left or inner.

    Rows with a hot key are salted by a hash of ``id_expr``, and the matching lookup row is
    replicated for each salt value. The keys of ``df`` are counted first, so checkpoint it if it
    is expensive to compute.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys).alias("_key")
    key_counts = df.groupBy(key_hash).count().filter(col("count") > _ROWS_PER_SALT)
    n_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(get_parallelism(spark)))
    top_counts = key_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    hot_keys = top_counts.select("_key", n_salts.alias("_shares")).toArrow()
    if hot_keys.num_rows == 0:
        return df.join(lookup, list(keys), how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side.select("*", key_hash).join(
            broadcast(spark.createDataFrame(hot_keys)), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", expr(salt_expr)).drop(
            "_key", "_shares"
        )

    salted = add_salt(df, f"pmod(xxhash64({id_expr}), coalesce(_shares, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_shares, 1) - 1))"
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
