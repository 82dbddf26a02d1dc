"""Plant-health diagnosis from camera class probabilities and tray sensor readings.

Early nutrient deficiencies look alike on camera, but the soil probe can distinguish them. Sensor
threshold breaches are therefore converted to class scores (``gate``) and fused with the camera
probabilities by weighted average. If either source is missing, the other is used alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leafline.domain import GROWING_CONDITIONS, HEALTH_CLASSES, N_CLASSES
from leafline.functions.scalars import (
    double,
    exprs,
    safe_divide,
    seconds_between,
    string_array_literal,
)
from leafline.functions.scores import has_finite_values, argmax_class, per_class_array
from leafline.functions.sensors import breach, valid_or_null
from leafline.operators.asof import asof_join
from leafline.operators.small_tables import create_local_table
from leafline.workspace import checkpoint

VISION_WEIGHT, SENSOR_WEIGHT = 0.7, 0.3
MAX_READING_AGE_SECONDS = 60
SOURCES = ("vision", "sensor", "fused")


def filter_valid_results(results_df: DataFrame) -> DataFrame:
    """Return the camera results that have a finite probability for every class."""
    return results_df.filter(has_finite_values("probs", N_CLASSES))


def with_breach_scores(readings_df: DataFrame) -> DataFrame:
    """Add ``n_breaches`` and ``gate``, which splits a score of 1 among the breached classes."""
    n_breaches_expr = " + ".join(f"breaches[{i}]" for i in range(N_CLASSES))
    gate_expr = per_class_array(lambda i: f"breaches[{i}] / greatest(n_breaches, 1)")
    return (
        readings_df.selectExpr("*", f"{per_class_array(breach)} AS breaches")
        .selectExpr("*", f"{n_breaches_expr} AS n_breaches")
        .selectExpr("* EXCEPT (breaches)", f"{gate_expr} AS gate")
    )


def with_recent_reading(
    events_df: DataFrame,
    event_id_col: str,
    readings_df: DataFrame,
    variables: Sequence[str] = GROWING_CONDITIONS,
    max_age_seconds: float = MAX_READING_AGE_SECONDS,
) -> DataFrame:
    """As-of join each event to its tray's latest reading within ``max_age_seconds``."""
    lookup_exprs = {"reading": f"struct(reading_id, {', '.join(variables)})"}
    joined_df = asof_join(
        events_df,
        event_id_col,
        readings_df,
        "reading_id",
        lookup_exprs,
        max_age_seconds,
    )
    return joined_df.select(*events_df.columns, "reading.*")


def with_recent_conditions(
    events_df: DataFrame,
    event_id_col: str,
    readings_df: DataFrame,
    max_age_seconds: float = MAX_READING_AGE_SECONDS,
) -> DataFrame:
    """Add each condition's latest valid value within ``max_age_seconds`` before each event.

    ``oldest_ts`` is the earliest timestamp among the values used.
    """
    lookup_exprs = {name: valid_or_null(name) for name in GROWING_CONDITIONS}
    return asof_join(
        events_df,
        event_id_col,
        readings_df,
        "reading_id",
        lookup_exprs,
        max_age_seconds,
    ).selectExpr(
        *events_df.columns,
        *GROWING_CONDITIONS,
        f"least({', '.join(f'{name}_ts' for name in GROWING_CONDITIONS)}) AS oldest_ts",
    )


def diagnose(df: DataFrame, probs_col: str = "probs") -> DataFrame:
    """Add ``mode``, ``scores`` and ``class_id`` from camera probabilities and a sensor reading.

    The reading consists of ``reading_id`` and the condition columns. ``mode`` records the sources
    used: 'fused', 'vision', 'sensor' or 'none'. A reading with no threshold breaches leaves the
    camera probabilities unchanged, or gives a healthy diagnosis if it is the only source.
    """
    has_valid_probs = has_finite_values(probs_col, N_CLASSES)
    mode_expr = f"""
        CASE WHEN {has_valid_probs} THEN if(n_breaches > 0, 'fused', 'vision')
             WHEN reading_id IS NOT NULL THEN 'sensor'
             ELSE 'none' END"""
    vision_weight = double(VISION_WEIGHT)
    sensor_weight = double(SENSOR_WEIGHT)
    fused_scores = per_class_array(
        lambda i: f"{vision_weight} * get({probs_col}, {i}) + {sensor_weight} * gate[{i}]"
    )
    healthy_scores = per_class_array(lambda i: double(i == 0))
    scores_expr = f"""
        CASE mode WHEN 'fused' THEN {fused_scores}
                  WHEN 'vision' THEN {probs_col}
                  WHEN 'sensor' THEN if(n_breaches > 0, gate, {healthy_scores}) END"""
    return (
        with_breach_scores(df)
        .selectExpr("*", f"{mode_expr} AS mode")
        .selectExpr("* EXCEPT (n_breaches, gate)", f"{scores_expr} AS scores")
        .selectExpr("*", f"{argmax_class('scores')} AS class_id")
    )


def build_diagnosis_documents(inputs_df: DataFrame) -> DataFrame:
    """Build a ``document`` struct per tray with its ``current`` and ``camera`` diagnoses.

    ``inputs_df`` holds each tray's latest camera ``result``, the reading to fuse with it
    (``fused``) and its latest ``reading``. The current diagnosis falls back to the latest reading
    alone when the camera result is missing or stale.
    """

    def with_diagnosis(
        df: DataFrame, probs_expr: str, reading_col: str, ts_col: str, output_col: str
    ) -> DataFrame:
        fields = (
            f"unix_micros({ts_col}) AS ts, mode, scores, "
            f"get({string_array_literal(HEALTH_CLASSES)}, class_id) AS class_name, "
            "get(scores, class_id) AS confidence"
        )
        diagnosed_df = diagnose(
            df.selectExpr("*", f"{probs_expr} AS probs", f"{reading_col}.*")
        )
        return diagnosed_df.selectExpr(
            *df.columns, f"nvl2({ts_col}, struct({fields}), NULL) AS {output_col}"
        )

    camera_df = with_diagnosis(
        inputs_df, "result.probs", "fused", "result.ts", "camera"
    )
    diagnoses_df = with_diagnosis(
        camera_df, "CAST(NULL AS array<double>)", "reading", "reading.ts", "sensors"
    )
    is_camera_stale = (
        f"{seconds_between('result.ts', 'reading.ts')} > {MAX_READING_AGE_SECONDS}"
    )
    current_expr = (
        f"if(result IS NULL OR {is_camera_stale}, sensors, camera) AS current"
    )
    return diagnoses_df.selectExpr(
        "tray_id", f"struct({current_expr}, camera) AS document"
    )


def compare_sources(
    inspections_df: DataFrame, results_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Evaluate diagnoses against the inspector's ``health_class``, per source and class.

    An inspection, keyed by ``image_path``, is included only if its tray has a valid camera result
    in the preceding minute and that result has a recent sensor reading.
    """
    lookup_exprs = {"result": "struct(result_id, ts, probs)"}
    valid_results_df = filter_valid_results(results_df)
    matched_df = asof_join(
        inspections_df,
        "image_path",
        valid_results_df,
        "result_id",
        lookup_exprs,
        MAX_READING_AGE_SECONDS,
    ).filter("result IS NOT NULL")
    labelled_results_df = checkpoint(
        matched_df.select("image_path", "tray_id", "health_class", "result.*")
    )
    with_reading_df = with_recent_reading(
        labelled_results_df, "image_path", readings_df
    ).filter("reading_id IS NOT NULL")
    source_inputs_df = with_reading_df.selectExpr(
        "*", f"explode({string_array_literal(SOURCES)}) AS source"
    ).selectExpr(
        "source",
        "health_class",
        "if(source = 'sensor', NULL, probs) AS probs",
        *(
            f"if(source = 'vision', NULL, {name}) AS {name}"
            for name in ("reading_id", *GROWING_CONDITIONS)
        ),
    )
    count_cols = ("support", "n_predicted", "hits")
    increments_df = diagnose(source_inputs_df).selectExpr(
        "source",
        "stack(2, health_class, 1, 0, int(class_id = health_class), class_id, 0, 1, 0)",
    )
    zero_counts = [
        (source, class_id, 0, 0, 0)
        for source in SOURCES
        for class_id in range(N_CLASSES)
    ]
    schema = "source string, class_id int, support int, n_predicted int, hits int"
    source_total_exprs = (
        f"sum({name}) OVER (PARTITION BY source)" for name in ("hits", "support")
    )
    return (
        create_local_table(inspections_df.sparkSession, schema, zero_counts)
        .union(increments_df)
        .groupBy("source", "class_id")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in count_cols)))
        .selectExpr(
            "*",
            f"{safe_divide('hits', 'n_predicted')} AS precision",
            f"{safe_divide('hits', 'support')} AS recall",
            f"{safe_divide(*source_total_exprs)} AS accuracy",
        )
    )
