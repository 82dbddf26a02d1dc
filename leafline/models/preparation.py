"""Fitted preprocessing that transforms raw crop samples into model features."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from leafline.operators.columns import (
    FillValues,
    Roles,
    impute_missing,
    fit_fill_values,
)
from leafline.operators.dictionaries import (
    DICTIONARY_SCHEMA,
    build_dictionaries,
    encode,
)
from leafline.operators.quantiles import (
    Knots,
    collect_knots,
    exact_knots,
    to_normal_scores,
)
from leafline.operators.small_tables import materialise_lookup
from leafline.sources.folders import Folder


@dataclass(frozen=True)
class Preparation:
    """Fill values, category dictionaries and quantile knots, all fitted on the same samples."""

    roles: Roles
    fills: FillValues
    knots: Knots
    dictionaries: DataFrame

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        roles: Roles,
        fit_knots: Callable[[DataFrame, Sequence[str]], DataFrame] = exact_knots,
    ) -> "Preparation":
        """Fit on ``samples``. Quantile knots are fitted after missing values are imputed."""
        dictionaries = materialise_lookup(
            build_dictionaries(samples, [roles.target, *roles.categories])
        )
        fill_values = fit_fill_values(samples, roles, dictionaries)
        knots = collect_knots(
            fit_knots(impute_missing(samples, roles, fill_values), roles.numbers)
        )
        return cls(roles, fill_values, knots, dictionaries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load saved preprocessing parameters from a folder."""
        params = Folder.at(spark, path).read_json("preparation.json")
        knots = {name: np.array(values) for name, values in params["knots"].items()}
        dictionaries = spark.read.schema(DICTIONARY_SCHEMA).parquet(
            f"{path}/dictionaries"
        )
        return cls(
            Roles(**params["roles"]),
            params["fills"],
            knots,
            materialise_lookup(dictionaries),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessing parameters to a folder."""
        self.dictionaries.hint("rebalance").write.parquet(f"{path}/dictionaries")
        knots = {name: values.tolist() for name, values in self.knots.items()}
        params = {"roles": asdict(self.roles), "fills": self.fills, "knots": knots}
        Folder.at(spark, path).write_json("preparation.json", params)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add ``features``: category codes followed by normal scores.

        A feature is null for an unseen category and for a column that had no values to fit on.
        """
        encoded_df = impute_missing(df, self.roles, self.fills)
        for name in self.roles.categories:
            encoded_df = encode(
                encoded_df, self.dictionaries, name, name, f"{name}_code"
            )
        feature_exprs = [
            *(f"double({name}_code)" for name in self.roles.categories),
            *(f"scores.{name}" for name in self.roles.numbers),
        ]
        normalised_df = encoded_df.withColumn(
            "scores", to_normal_scores(self.roles.numbers, self.knots)
        )
        return normalised_df.selectExpr(
            *df.columns, f"array({', '.join(feature_exprs)}) AS features"
        )

    def encode_target(self, df: DataFrame) -> DataFrame:
        """Add ``label_code``, which is null for a missing or unseen label."""
        return encode(
            df, self.dictionaries, self.roles.target, self.roles.target, "label_code"
        )
