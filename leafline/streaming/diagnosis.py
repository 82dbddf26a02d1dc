"""Streaming services that diagnose trays from camera output and sensor readings.

Each service unions both feeds into one stream. Unlike a stream-stream join, this doesn't stall
when a camera is offline, and a late row from either feed updates the affected diagnosis.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from leafline.domain import GROWING_CONDITIONS, CYCLE_SECONDS
from leafline.functions.scalars import exprs, seconds_between
from leafline.operators.diagnosis import (
    MAX_READING_AGE_SECONDS,
    diagnose,
    build_diagnosis_documents,
    filter_valid_results,
    with_recent_reading,
)
from leafline.operators.latest import get_latest_per_key
from leafline.operators.skew import salted_join
from leafline.sources.versioned import HourlyTable, KeyedTable
from leafline.streaming.service import Service, filter_rows_since
from leafline.workspace import cached

# Takes frames and pass-through columns; returns those columns and ``probs`` (null for bad frames).
FrameScorer = Callable[[DataFrame, Sequence[str]], DataFrame]

_FRAME_COLUMNS = ("frame_id", "tray_id", "ts")
_FRAME_ORDER = ("ts", "frame_id")
_READING_COLUMNS = ("ts", "reading_id", *GROWING_CONDITIONS)
_READING_STRUCT = f"struct({', '.join(_READING_COLUMNS)}) AS reading"
_LATEST_AGGREGATES = ("max(result) AS result", "max(reading) AS reading")


def diagnose_cycles(
    results_df: DataFrame,
    readings_df: DataFrame,
    folder: str,
    lateness: str | None = None,
) -> Service:
    """Maintain one diagnosis per tray and 30-second cycle in the ``diagnoses`` table.

    Each diagnosis uses the cycle's latest result and reading. If ``lateness`` is set, a stateful
    windowed aggregation tracks them; otherwise each batch is merged with the affected stored cycles.
    """
    keys = ["tray_id", "window_start"]
    table = HourlyTable(
        results_df.sparkSession, f"{folder}/diagnoses", keys, time="window_start"
    )

    def aggregate_by_cycle(df: DataFrame) -> DataFrame:
        cycle_groups = df.groupBy("tray_id", window("ts", f"{CYCLE_SECONDS} seconds"))
        latest_df = cycle_groups.agg(*exprs(*_LATEST_AGGREGATES))
        return latest_df.selectExpr(
            "tray_id", "window.start AS window_start", "result", "reading"
        )

    def upsert_diagnoses(cycles_df: DataFrame, batch_id: int) -> None:
        diagnoses_df = diagnose(
            cycles_df.select("*", "result.result_id", "result.probs", "reading.*")
        )
        table.upsert(diagnoses_df.drop("probs", "ts", *GROWING_CONDITIONS), batch_id)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_by_cycle(batch_df)) as cycles_df:
            if table.exists():
                stored_df = table.read(
                    table.hours_of(cycles_df), batch_id, cycles_df.select(*keys)
                )
                combined_df = cycles_df.union(stored_df.select(*cycles_df.columns))
                cycles_df = combined_df.groupBy(*keys).agg(*exprs(*_LATEST_AGGREGATES))
            upsert_diagnoses(cycles_df, batch_id)

    def get_result() -> DataFrame:
        return table.read().drop("result", "reading")

    feeds_df = _union_feeds(filter_valid_results(results_df), readings_df)
    if not lateness:
        return Service(feeds_df, folder, merge_batch, get_result)
    return Service(
        aggregate_by_cycle(feeds_df.withWatermark("ts", lateness)),
        folder,
        upsert_diagnoses,
        get_result,
        "update",
    )


def diagnose_frames(
    frames_df: DataFrame, readings_df: DataFrame, score_frames: FrameScorer, folder: str
) -> Service:
    """Score the leaves in each frame, fuse the scores with sensor readings and store the diagnosis.

    The ``diagnoses`` result table has one row per frame, and ``latest`` has the latest per tray.
    Stored frames that a late reading may affect are fused again without being rescored.
    """
    spark = frames_df.sparkSession
    readings_table = HourlyTable(spark, f"{folder}/readings")
    diagnoses_table = HourlyTable(spark, f"{folder}/diagnoses", ["frame_id"])
    latest_table = KeyedTable(spark, f"{folder}/latest", ["tray_id"], _FRAME_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings_df = batch_df.filter("frame_id IS NULL").select(
            "tray_id", *_READING_COLUMNS
        )
        written_readings_df, hours = readings_table.upsert(new_readings_df, batch_id)
        scored_df = score_frames(
            batch_df.filter("frame_id IS NOT NULL"), _FRAME_COLUMNS
        )
        if diagnoses_table.exists():
            since_df = written_readings_df.groupBy("tray_id").agg(
                F.min("ts").alias("since")
            )
            stored_df = filter_rows_since(
                diagnoses_table.read(_include_adjacent_hours(hours, 1), batch_id),
                since_df,
            )
            scored_df = scored_df.unionByName(
                stored_df.selectExpr(*_FRAME_COLUMNS, "neural_probs AS probs")
            )
        with cached(scored_df) as pending_df:
            candidates_df = readings_table.read(
                _include_adjacent_hours(readings_table.hours_of(pending_df), -1)
            )
            fused_df = diagnose(
                with_recent_reading(pending_df, "frame_id", candidates_df)
            )
            columns = (
                *_FRAME_COLUMNS,
                "reading_id",
                "mode",
                "probs AS neural_probs",
                "class_id",
            )
            diagnoses_df, _ = diagnoses_table.upsert(
                fused_df.selectExpr(*columns), batch_id
            )
        latest_table.upsert(
            get_latest_per_key(diagnoses_df, ["tray_id"], _FRAME_ORDER), batch_id
        )

    images_df = frames_df.select(*_FRAME_COLUMNS, "height", "width", "pixels")
    feeds_df = images_df.unionByName(
        readings_df.select("tray_id", *_READING_COLUMNS), allowMissingColumns=True
    )
    return Service(
        feeds_df, folder, process_batch, lambda: diagnoses_table.read().drop("ts")
    )


def publish_diagnoses(
    results_df: DataFrame, readings_df: DataFrame, folder: str
) -> Service:
    """Publish each tray's current diagnosis to the ``documents`` JSON table for the dashboard.

    The ``evidence`` table stores each tray's latest result, its latest reading, and the reading
    fused with that result.
    """
    spark = results_df.sparkSession
    readings_table = HourlyTable(spark, f"{folder}/readings")
    evidence_table = KeyedTable(spark, f"{folder}/evidence", ["tray_id"])
    documents_table = KeyedTable(
        spark, f"{folder}/documents", ["tray_id"], file_format="json"
    )
    is_recent_expr = f"{seconds_between('reading.ts', 'result_ts')} BETWEEN 0 AND {MAX_READING_AGE_SECONDS}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table.upsert(
            batch_df.filter("result IS NULL").drop("result"), batch_id
        )
        trays_df = batch_df.select("tray_id")
        evidence_df = batch_df.drop("ts")
        candidates_df = readings_table.read(
            _include_adjacent_hours(readings_table.hours_of(batch_df), -1)
        ).drop("ts")
        if evidence_table.exists(before=batch_id):
            stored_df = evidence_table.read(batch_id, trays_df)
            evidence_df = evidence_df.unionByName(stored_df.drop("fused"))
            candidates_df = candidates_df.union(stored_df.select("tray_id", "fused"))
        with cached(
            evidence_df.groupBy("tray_id").agg(*exprs(*_LATEST_AGGREGATES))
        ) as latest_df:
            result_times_df = latest_df.selectExpr("tray_id", "result.ts AS result_ts")
            matched_df = salted_join(
                candidates_df, result_times_df, ["tray_id"], "reading", "inner"
            ).filter(is_recent_expr)
            fused_df = matched_df.groupBy("tray_id").agg(
                F.max("reading").alias("fused")
            )
            evidence_table.upsert(latest_df.join(fused_df, "tray_id", "left"), batch_id)
        documents_df = build_diagnosis_documents(evidence_table.read(matching=trays_df))
        documents_table.upsert(documents_df.select("tray_id", "document"), batch_id)

    def get_result() -> DataFrame:
        return documents_table.read().selectExpr(
            "tray_id",
            "timestamp_micros(document.current.ts) AS ts",
            "document.current.mode",
            "document.current.scores",
            "document.camera.scores AS camera_scores",
            "to_json(document, map('ignoreNullFields', 'true')) AS document",
        )

    return Service(
        _union_feeds(results_df, readings_df), folder, process_batch, get_result
    )


def _union_feeds(results_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    camera_df = results_df.selectExpr(
        "tray_id", "ts", "struct(ts, result_id, probs) AS result"
    )
    sensors_df = readings_df.selectExpr("tray_id", "ts", _READING_STRUCT)
    return camera_df.unionByName(sensors_df, allowMissingColumns=True)


def _include_adjacent_hours(hours: Iterable[int], step: int) -> set[int]:
    return {hour + offset for hour in hours for offset in (0, step)}
