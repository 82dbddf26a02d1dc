"""Tray state documents: defaults, upserts and dashboard views."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leafline.domain import GROWING_CONDITIONS, CROPS, JSON_NAMES
from leafline.functions.scalars import finite_or_null, string_array_literal
from leafline.functions.scores import argmax, class_name
from leafline.operators.diagnosis import filter_valid_results
from leafline.operators.latest import get_latest_per_key
from leafline.operators.readings import get_latest_readings
from leafline.operators.selections import get_latest_selections

_CONDITION_STRUCT = f"struct({', '.join(GROWING_CONDITIONS)})"


def get_distinct_trays(*feeds: DataFrame) -> DataFrame:
    """Return the distinct ``tray_id`` values across all feeds."""
    return reduce(
        DataFrame.union, (feed.select("tray_id") for feed in feeds)
    ).distinct()


def create_missing_states(states: DataFrame, trays: DataFrame) -> DataFrame:
    """Create a default document for each ``tray_id`` in ``trays`` missing from ``states``."""
    zero_conditions = (
        f"struct({', '.join(f'0D AS {name}' for name in GROWING_CONDITIONS)})"
    )
    new_trays = get_distinct_trays(trays).join(states, "tray_id", "left_anti")
    return new_trays.selectExpr(
        "tray_id",
        "timestamp(NULL) AS updated_at",
        f"{string_array_literal(CROPS)} AS available_crops",
        f"'{CROPS[0]}' AS selected_crop",
        f"{zero_conditions} AS sensors",
        f"struct('' AS predicted_crop, {zero_conditions} AS suggested_conditions) AS ai_output",
    )


def merge_latest_into_states(
    states: DataFrame, readings: DataFrame, selections: DataFrame
) -> DataFrame:
    """Upsert each tray's latest reading and crop selection, recording the ``action`` taken.

    Each is applied only if it is newer than the stored document, so the merge is idempotent.
    """
    latest_readings = get_latest_readings(readings).selectExpr(
        "tray_id", f"struct(ts, {_CONDITION_STRUCT} AS sensors) AS reading"
    )
    latest_selections = get_latest_selections(selections).selectExpr(
        "tray_id", "struct(ts, crop) AS poll"
    )
    newer_or_null = {
        name: expr(f"if(updated_at IS NULL OR {name}.ts > updated_at, {name}, NULL)")
        for name in ("reading", "poll")
    }
    action_expr = """
        CASE WHEN is_stored IS NULL THEN 'inserted'
             WHEN reading IS NULL AND poll IS NULL THEN 'kept'
             ELSE 'updated' END"""
    return (
        states.selectExpr("*", "true AS is_stored")
        .join(latest_readings, "tray_id", "full")
        .join(latest_selections, "tray_id", "full")
        .withColumns(newer_or_null)
        .selectExpr(
            "tray_id",
            "greatest(updated_at, reading.ts, poll.ts) AS updated_at",
            "available_crops",
            "coalesce(poll.crop, selected_crop) AS selected_crop",
            "coalesce(reading.sensors, sensors) AS sensors",
            "ai_output",
            f"{action_expr} AS action",
        )
    )


def with_advice(states: DataFrame, advice: DataFrame) -> DataFrame:
    """Return the documents of the trays in ``advice``, replacing only their ``ai_output``."""
    ai_output = (
        f"struct(crop AS predicted_crop, {_CONDITION_STRUCT} AS suggested_conditions)"
    )
    documents = states.unionByName(create_missing_states(states, advice)).drop(
        "ai_output"
    )
    return documents.join(
        advice.selectExpr("tray_id", f"{ai_output} AS ai_output"), "tray_id"
    )


def build_dashboard_documents(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Serialise each state as a JSON ``document`` with the tray's latest sensor values.

    Nulls, non-finite numbers (which JSON can't represent) and empty objects are omitted.
    """
    latest_readings = get_latest_readings(readings).selectExpr(
        "tray_id", "reading_id", f"{_CONDITION_STRUCT} AS measured"
    )
    document_fields = states.join(latest_readings, "tray_id", "left").selectExpr(
        "tray_id",
        "reading_id",
        "available_crops",
        "selected_crop",
        f"{_build_conditions_json('coalesce(measured, sensors)')} AS sensors",
        "ai_output.predicted_crop",
        f"{_build_conditions_json('ai_output.suggested_conditions')} AS suggested_conditions",
    )
    ai_output = _build_json_object(
        {name: name for name in ("predicted_crop", "suggested_conditions")}
    )
    document = (
        f"struct(available_crops, selected_crop, sensors, {ai_output} AS ai_output)"
    )
    return document_fields.selectExpr(
        "tray_id",
        "reading_id",
        f"to_json({document}, map('ignoreNullFields', 'true')) AS document",
    )


def build_snapshot(
    readings: DataFrame, selections: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per tray with its latest reading, crop selection and camera diagnosis."""
    valid_results = filter_valid_results(results).select(
        "tray_id", "ts", "result_id", "probs"
    )
    latest_diagnoses = get_latest_per_key(
        valid_results, ["tray_id"], ["ts", "result_id"]
    ).selectExpr(
        "tray_id",
        "ts AS vision_ts",
        f"{class_name(argmax('probs'))} AS class_name",
        "array_max(probs) AS confidence",
    )
    latest_readings = get_latest_readings(readings).selectExpr(
        "tray_id", "ts AS reading_ts", *GROWING_CONDITIONS
    )
    latest_selections = get_latest_selections(selections).selectExpr(
        "tray_id", "crop AS selected_crop"
    )
    return (
        get_distinct_trays(readings, selections, results)
        .join(latest_readings, "tray_id", "left")
        .join(latest_selections, "tray_id", "left")
        .join(latest_diagnoses, "tray_id", "left")
    )


def _build_conditions_json(conditions: str) -> str:
    return _build_json_object(
        {
            JSON_NAMES[name]: finite_or_null(f"{conditions}.{name}")
            for name in GROWING_CONDITIONS
        }
    )


def _build_json_object(fields: Mapping[str, str]) -> str:
    """Build a SQL expression for a struct of ``fields``, or null if every field is null."""
    any_non_null = " OR ".join(f"{value} IS NOT NULL" for value in fields.values())
    fields_sql = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    return f"if({any_non_null}, struct({fields_sql}), NULL)"
