"""Spark ML's multinomial logistic regression over a column of arrays or vectors."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from leafline.operators.batches import ensure_parallelism
from leafline.sources.folders import Folder

MAX_ITERATIONS = 1000
_MIN_ROWS_PER_TASK = 30_000


@dataclass(frozen=True)
class SoftmaxClassifier:
    """Predicts ``n_classes`` probabilities, even if the training set was empty or lacked classes.

    ``converged`` is false if fitting reached the iteration limit before meeting the tolerance.
    """

    n_classes: int
    model: LogisticRegressionModel | None
    converged: bool = True

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        n_classes: int,
        penalty: float,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "SoftmaxClassifier":
        """Fit on the ``features`` and ``label_col`` of checkpointed data with an L2 ``penalty``."""
        n_rows = df.count()
        if not n_rows:
            return cls(n_classes, None)
        estimator = LogisticRegression(
            family="multinomial",
            featuresCol="_vector",
            labelCol=label_col,
            probabilityCol="_probabilities",
            predictionCol="",
            rawPredictionCol="",
            regParam=penalty,
            maxIter=max_iterations,
            tol=1e-4,
            aggregationDepth=3,
        )
        partitioned_df = ensure_parallelism(
            df, max_tasks=1 + n_rows // _MIN_ROWS_PER_TASK
        )
        model = estimator.fit(
            partitioned_df.select(label_col, _vector(partitioned_df).alias("_vector"))
        )
        converged = model.summary.totalIterations < max_iterations
        if not converged:
            logging.getLogger(__name__).warning(
                "no convergence in %d iterations", max_iterations
            )
        return cls(n_classes, model, converged)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SoftmaxClassifier":
        """Load a saved classifier from a folder."""
        metadata = Folder.at(spark, path).read_json("classifier.json")
        model = (
            LogisticRegressionModel.load(f"{path}/regression")
            if metadata["fitted"]
            else None
        )
        return cls(metadata["n_classes"], model, metadata["converged"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a folder."""
        if self.model is not None:
            self.model.save(f"{path}/regression")
        metadata = {"n_classes": self.n_classes, "fitted": self.model is not None}
        Folder.at(spark, path).write_json(
            "classifier.json", metadata | {"converged": self.converged}
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features``, which must not be null, with the probability array ``probs``."""
        keep_cols = df.drop("features").columns
        if self.model is None:
            uniform_probs = (
                f"array_repeat(1D / {max(self.n_classes, 1)}, {self.n_classes})"
            )
            return df.selectExpr(*keep_cols, f"{uniform_probs} AS probs")
        scored_df = self.model.transform(df.withColumn("_vector", _vector(df)))
        padding = f"array_repeat(0D, {self.n_classes - self.model.numClasses})"
        return scored_df.withColumn(
            "probs", vector_to_array("_probabilities")
        ).selectExpr(*keep_cols, f"concat(probs, {padding}) AS probs")

    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a fitted model's coefficient matrix (features x classes) and intercepts."""
        intercepts = np.nan_to_num(self.model.interceptVector.toArray())
        return self.model.coefficientMatrix.toArray().T, intercepts


def _vector(df: DataFrame) -> Column:
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    return array_to_vector("features") if is_array else df["features"]
