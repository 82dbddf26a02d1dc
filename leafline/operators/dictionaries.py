"""Dictionary encoding of categorical strings as dense integer codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leafline.operators.ordered import OrderedGroups, running_sum
from leafline.workspace import checkpoint

DICTIONARY_SCHEMA = "column_name string, category string, code int, n_samples bigint"


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-empty values as ``n_samples`` per ``column_name`` and ``category``."""
    categories_df = df.unpivot([], list(columns), "column_name", "category").filter(
        "category <> ''"
    )
    return (
        categories_df.groupBy("column_name", "category")
        .count()
        .withColumnRenamed("count", "n_samples")
    )


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend ``count_categories`` with a zero-based ``code``, in code point order per column."""
    counts_df = checkpoint(count_categories(df, columns))
    groups = OrderedGroups(counts_df, ["column_name"], ["category"])
    return groups.scan(counts_df, position=running_sum("1")).selectExpr(
        "column_name", "category", "int(position - 1) AS code", "n_samples"
    )


def encode(
    df: DataFrame,
    dictionaries_df: DataFrame,
    dictionary_name: str,
    category_col: str,
    code_col: str,
) -> DataFrame:
    """Add ``code_col`` by looking up ``category_col`` in the named dictionary; null if unknown."""
    return df.join(
        _select_column_entries(
            dictionaries_df, dictionary_name, category_col, code_col
        ),
        category_col,
        "left",
    )


def decode(
    df: DataFrame,
    dictionaries_df: DataFrame,
    dictionary_name: str,
    code_col: str,
    category_col: str,
) -> DataFrame:
    """Add ``category_col`` by looking up ``code_col`` in the named dictionary; null if unknown."""
    return df.join(
        _select_column_entries(
            dictionaries_df, dictionary_name, category_col, code_col
        ),
        code_col,
        "left",
    )


def _select_column_entries(
    dictionaries_df: DataFrame, dictionary_name: str, category_col: str, code_col: str
) -> DataFrame:
    entries_df = dictionaries_df.filter(f"column_name = '{dictionary_name}'")
    return entries_df.selectExpr(f"category AS {category_col}", f"code AS {code_col}")
