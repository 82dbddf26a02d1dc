"""Select the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key.

    Partial aggregation means only one row per key and task is shuffled, even for hot keys.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_expr = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _newest"
    columns = (name if name in keys else f"_newest.{name}" for name in df.columns)
    return df.groupBy(*keys).agg(expr(latest_expr)).selectExpr(*columns)
