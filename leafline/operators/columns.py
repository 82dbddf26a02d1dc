"""Column profiling and missing value imputation.

A value is missing if it is null, an empty string, NaN or infinite.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leafline.domain import CROP_CATEGORICAL_FEATURES, CROP_TARGET
from leafline.functions.scalars import (
    exprs,
    finite_or_null,
    unpivot_variables,
    text_or_null,
)

# 2^14 HyperLogLog registers estimate a distinct count to within about 1%.
_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 512

FillValues = Mapping[str, float | str | None]


@dataclass(frozen=True)
class Roles:
    """A model's target, categorical feature and numeric feature columns."""

    target: str
    categories: Sequence[str]
    numbers: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_col: str = "sample_id",
        target_col: str = CROP_TARGET,
        categorical_cols: Sequence[str] = CROP_CATEGORICAL_FEATURES,
    ) -> "Roles":
        """Assign column roles, treating all remaining columns as numeric, in schema order."""
        excluded_cols = {id_col, target_col, *categorical_cols}
        return cls(
            target_col,
            categorical_cols,
            [name for name in df.columns if name not in excluded_cols],
        )

    @property
    def features(self) -> list[str]:
        """The feature columns in model input order: categorical, then numeric."""
        return [*self.categories, *self.numbers]

    def present(self, name: str) -> str:
        """Return a SQL expression that converts the column's missing values to null."""
        return finite_or_null(name) if name in self.numbers else text_or_null(name)


def profile_columns_exact(df: DataFrame, roles: Roles) -> DataFrame:
    """Return each column's role, feature index, and exact missing and distinct counts."""

    def build_value_fields(name: str) -> str:
        if name in roles.numbers:
            return f"string(NULL) AS text, double({roles.present(name)}) AS number"
        return f"{roles.present(name)} AS text, double(NULL) AS number"

    def build_role_fields(name: str) -> str:
        if name == roles.target:
            return "'target' AS role, int(NULL) AS feature_index"
        role = "numeric" if name in roles.numbers else "category"
        return f"'{role}' AS role, {roles.features.index(name)} AS feature_index"

    columns = [roles.target, *roles.features]
    is_missing = "(text IS NULL AND number IS NULL)"
    counts_df = (
        df.selectExpr(unpivot_variables(columns, build_value_fields))
        .groupBy("variable", "text", "number")
        .count()
        .groupBy("variable")
        .agg(
            *exprs(
                f"sum(count) FILTER (WHERE {is_missing}) AS n_missing",
                f"count_if(NOT {is_missing}) AS n_distinct",
            )
        )
    )
    roles_df = df.sparkSession.sql(
        f"SELECT {unpivot_variables(columns, build_role_fields)}"
    )
    return roles_df.join(counts_df, "variable", "left").selectExpr(
        "variable AS column_name",
        "role",
        "feature_index",
        "coalesce(n_missing, 0) AS n_missing",
        "coalesce(n_distinct, 0) AS n_distinct",
    )


def profile_columns_approx(df: DataFrame, roles: Roles) -> DataFrame:
    """Compute each column's exact non-missing count and approximate distinct count in one pass.

    HyperLogLog sketches are merged in two stages, so no task receives one from every partition.
    """

    def build_sketch_expr(name: str) -> str:
        value_expr = roles.present(name)
        sketch_expr = f"hll_sketch_agg(if({value_expr} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS})"
        return f"struct(count({value_expr}) AS n_values, {sketch_expr} AS registers) AS {name}"

    def build_estimate_expr(name: str) -> str:
        return (
            f"struct(coalesce(sum({name}.n_values), 0) AS n_values, "
            f"hll_sketch_estimate(hll_union_agg({name}.registers)) AS approx_distinct) AS {name}"
        )

    columns = [roles.target, *roles.features]
    return (
        df.groupBy(expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"))
        .agg(*exprs(*map(build_sketch_expr, columns)))
        .agg(*exprs(*map(build_estimate_expr, columns)))
        .selectExpr(unpivot_variables(columns, lambda name: f"{name} AS counts"))
        .selectExpr("variable AS column_name", "counts.*")
    )


def fit_fill_values(
    df: DataFrame, roles: Roles, category_counts_df: DataFrame
) -> FillValues:
    """Compute numeric column means and categorical modes, breaking ties by smallest value."""
    means_df = df.agg(
        *exprs(*(f"avg({roles.present(name)}) AS {name}" for name in roles.numbers))
    )
    fill_values = dict.fromkeys(roles.categories) | means_df.first().asDict()
    if roles.categories:
        mode_expr = expr("min_by(category, struct(-n_samples, category))")
        modes = category_counts_df.groupBy("column_name").agg(mode_expr).collect()
        fill_values |= {
            name: category for name, category in modes if name in roles.categories
        }
    return fill_values


def impute_missing(df: DataFrame, roles: Roles, fill_values: FillValues) -> DataFrame:
    """Impute missing feature values, leaving them null where the fill value is None."""
    cleaned_exprs = (
        f"{roles.present(name)} AS {name}" if name in fill_values else name
        for name in df.columns
    )
    non_null_fills = {
        name: value for name, value in fill_values.items() if value is not None
    }
    cleaned_df = df.selectExpr(*cleaned_exprs)
    return cleaned_df.fillna(non_null_fills) if non_null_fills else cleaned_df
