"""Predict a crop from its growing conditions and recommend conditions for each crop.

The model is a softmax regression on one-hot encoded categories and three terms per numeric feature:
its value, its normal score and that score squared. The quadratic terms let a crop's probability
peak at an intermediate value, so its optimal conditions need not lie at an extreme.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr

from leafline.domain import GROWING_CONDITIONS, GROWING_LIMITS
from leafline.functions.normal import from_scores, to_scores
from leafline.functions.scalars import clip, double, exprs, string_array_literal
from leafline.functions.scores import argmax
from leafline.models.preparation import Preparation
from leafline.models.softmax import SoftmaxClassifier
from leafline.operators.batches import to_column
from leafline.operators.columns import Roles
from leafline.operators.dictionaries import decode
from leafline.operators.quantiles import approximate_knots
from leafline.sources.folders import Folder
from leafline.workspace import checkpoint

_REG_PARAM = 1e-3
# Clip numeric features at this normal score so that an outlier can't dominate the prediction.
_MAX_Z_SCORE = 2.5
_GRID_POINTS, _MAX_SWEEPS = 201, 50


@dataclass(frozen=True)
class CropClassifier:
    """A fitted preprocessor and classifier. ``sizes`` holds each encoded column's cardinality."""

    preparation: Preparation
    sizes: dict[str, int]
    classifier: SoftmaxClassifier

    @classmethod
    def fit(cls, samples: DataFrame, roles: Roles) -> "CropClassifier":
        """Fit the preprocessor and classifier on ``samples``, all of which must be labelled."""
        preparation = Preparation.fit(samples, roles, approximate_knots)
        cardinalities = dict(
            preparation.dictionaries.groupBy("column_name").count().collect()
        )
        train_df = _build_design_matrix(
            preparation, cardinalities, preparation.encode_target(samples)
        )
        train_df = checkpoint(train_df.select("label_code", "features"))
        n_crops = cardinalities.get(roles.target, 0)
        classifier = SoftmaxClassifier.fit(train_df, "label_code", n_crops, _REG_PARAM)
        return cls(preparation, cardinalities, classifier)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CropClassifier":
        """Load a model written by ``save``."""
        cardinalities = Folder.at(spark, path).read_json("sizes.json")
        return cls(
            Preparation.load(spark, path),
            cardinalities,
            SoftmaxClassifier.load(spark, path),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its preprocessor to a folder."""
        self.preparation.save(spark, path)
        self.classifier.save(spark, path)
        Folder.at(spark, path).write_json("sizes.json", self.sizes)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the top ``predicted_label`` and its ``probability``. Missing values are imputed."""
        predictions = self._probabilities(df).selectExpr(
            *df.columns,
            f"{argmax('probs')} AS best_code",
            "array_max(probs) AS probability",
        )
        preparation = self.preparation
        decoded = decode(
            predictions,
            preparation.dictionaries,
            preparation.roles.target,
            "best_code",
            "predicted_label",
        )
        return decoded.select(*df.columns, "predicted_label", "probability")

    def importances(self, samples: DataFrame) -> dict[str, float]:
        """Return the log-loss increase from masking each feature in turn, normalised to sum to 1."""
        roles = self.preparation.roles
        ablations_sql = string_array_literal(["", *roles.features])
        variants = samples.selectExpr("*", f"explode({ablations_sql}) AS hidden")
        masked = variants.selectExpr(
            "hidden",
            roles.target,
            *(
                f"if(hidden = '{name}', NULL, {name}) AS {name}"
                for name in roles.features
            ),
        )
        scored = self._probabilities(self.preparation.encode_target(masked))
        log_loss = expr("avg(-ln(greatest(get(probs, label_code), 1e-15)))")
        losses = dict(scored.groupBy("hidden").agg(log_loss).collect())
        baseline = losses.get("", 0)
        loss_increases = np.array(
            [max(losses.get(name, 0) - baseline, 0) for name in roles.features]
        )
        loss_increases = (
            loss_increases if loss_increases.any() else np.ones(len(loss_increases))
        )
        return dict(
            zip(roles.features, (loss_increases / loss_increases.sum()).tolist())
        )

    def suggest(self, initial_sample: DataFrame) -> DataFrame:
        """Find the conditions within the growing limits that maximise probability per ``crop``.

        Each crop's search starts from the single row in ``initial_sample``. The result also
        includes the optimised ``probability`` and the ``start_probability``.
        """
        preparation = self.preparation
        numeric_cols = list(preparation.roles.numbers)
        crops = preparation.dictionaries.filter(
            f"column_name = '{preparation.roles.target}'"
        )
        if self.classifier.model is None:
            optimised = crops.selectExpr("*", "CAST(NULL AS array<double>) AS found")
        else:
            search_space = self._landscape(initial_sample)

            def optimise_conditions(codes: pa.Array) -> pa.Array:
                results = [
                    _coordinate_ascent(code, *search_space)
                    for code in codes.to_pylist()
                ]
                return to_column(np.array(results), pa.list_(pa.float64()))

            optimised = crops.withColumn(
                "found", arrow_udf(optimise_conditions, "array<double>")("code")
            )
        return optimised.selectExpr(
            "category AS crop",
            *(
                f"found[{numeric_cols.index(name)}] AS {name}"
                for name in GROWING_CONDITIONS
            ),
            f"found[{len(numeric_cols)}] AS probability",
            f"found[{len(numeric_cols) + 1}] AS start_probability",
        )

    def _probabilities(self, df: DataFrame) -> DataFrame:
        return self.classifier.predict(
            _build_design_matrix(self.preparation, self.sizes, df)
        )

    def _landscape(
        self, initial_sample: DataFrame
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates per numeric feature, their logit contributions, and the base logits.

        The first candidate for each feature comes from ``initial_sample``.
        """
        preparation = self.preparation
        numeric_cols = preparation.roles.numbers
        sample = _build_design_matrix(preparation, self.sizes, initial_sample).first()
        weights, intercepts = self.classifier.coefficients()
        categorical_weights, numeric_weights = np.split(
            weights, [-3 * len(numeric_cols)]
        )

        candidates, contributions = [], []
        for name, feature_weights in zip(
            numeric_cols, np.split(numeric_weights, len(numeric_cols))
        ):
            knots, clip_bounds = _knots_and_usual_range(preparation, name)
            low, high = GROWING_LIMITS.get(name, clip_bounds)
            initial_value = (
                low if sample[name] is None else np.clip(sample[name], low, high)
            )
            values = np.append(initial_value, np.linspace(low, high, _GRID_POINTS))
            scores = np.clip(to_scores(values, knots), -_MAX_Z_SCORE, _MAX_Z_SCORE)
            terms = np.column_stack([np.clip(values, *clip_bounds), scores, scores**2])
            candidates.append(values)
            contributions.append(terms @ feature_weights)
        base_logits = (
            intercepts
            + sample.features.toArray()[: len(categorical_weights)]
            @ categorical_weights
        )
        return np.array(candidates), np.array(contributions), base_logits


def _build_design_matrix(
    preparation: Preparation, cardinalities: dict[str, int], df: DataFrame
) -> DataFrame:
    """Preprocess ``df`` and expand ``features`` into the regression's input vector.

    Categorical features are sparsely one-hot encoded; an unseen category encodes as all zeros.
    """
    roles, terms = preparation.roles, []
    for position, name in enumerate(roles.numbers, start=len(roles.categories)):
        _, clip_bounds = _knots_and_usual_range(preparation, name)
        score = clip(
            f"coalesce(features[{position}], 0)",
            double(-_MAX_Z_SCORE),
            double(_MAX_Z_SCORE),
        )
        terms += [
            clip(f"coalesce({name}, 0)", *map(double, clip_bounds)),
            score,
            f"pow({score}, 2)",
        ]
    # Supply the sizes as metadata so that Spark ML doesn't scan the data to infer them.
    numeric_vector = array_to_vector(array(*exprs(*terms)))
    columns = {"_numeric": (numeric_vector, {"num_attrs": len(terms)})}
    for position, name in enumerate(roles.categories):
        if cardinality := cardinalities.get(name):
            code = expr(f"coalesce(features[{position}], {cardinality})")
            columns[f"_code_{position}"] = code, {
                "type": "nominal",
                "num_vals": cardinality + 1,
            }
    inputs = [
        value.alias(name, metadata={"ml_attr": attrs})
        for name, (value, attrs) in columns.items()
    ]
    features_df = preparation.transform(df).select(*df.columns, *inputs)
    code_cols = list(columns)[1:]
    one_hot_cols = [f"{code_col}_slots" for code_col in code_cols]
    if code_cols:
        encoder = OneHotEncoder(
            inputCols=code_cols, outputCols=one_hot_cols, dropLast=True
        )
        features_df = encoder.fit(features_df).transform(features_df)
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, "_numeric"], outputCol="features"
    )
    return assembler.transform(features_df).select(*df.columns, "features")


def _knots_and_usual_range(
    preparation: Preparation, name: str
) -> tuple[np.ndarray, np.ndarray]:
    knots = preparation.knots.get(name, np.zeros(1))
    return knots, from_scores(np.array([-_MAX_Z_SCORE, _MAX_Z_SCORE]), knots)


def _coordinate_ascent(
    crop_code: int,
    candidates: np.ndarray,
    contributions: np.ndarray,
    base_logits: np.ndarray,
) -> list:
    """Maximise one crop's probability by coordinate ascent.

    Returns the optimised feature values, followed by the final and initial probabilities.
    """

    def compute_probability(logits: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return exp_logits[..., crop_code] / exp_logits.sum(axis=-1)

    feature_indices = np.arange(len(candidates))
    selected = np.zeros_like(feature_indices)
    best_prob = initial_prob = compute_probability(
        base_logits + contributions[feature_indices, selected].sum(axis=0)
    )
    for _ in range(_MAX_SWEEPS):
        previous_prob = best_prob
        for i in feature_indices:
            partial_logits = base_logits + contributions[feature_indices, selected][
                feature_indices != i
            ].sum(axis=0)
            candidate_probs = compute_probability(partial_logits + contributions[i])
            if candidate_probs.max() > best_prob:
                selected[i], best_prob = candidate_probs.argmax(), candidate_probs.max()
        if best_prob == previous_prob:
            break
    return [*candidates[feature_indices, selected], best_prob, initial_prob]
