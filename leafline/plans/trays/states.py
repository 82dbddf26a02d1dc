"""Jobs that create, update and publish tray state documents."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import tray_states
from leafline.sources.tables import read_table
from leafline.sources.versioned import KeyedTable
from leafline.workspace import checkpoint, resolve_output_folder


def open_state_table(spark: SparkSession, data_dir: str, output: str) -> KeyedTable:
    """Open the ``tray_states`` table in ``output``, seeding it from ``data_dir`` if missing."""
    table = KeyedTable(spark, f"{output}/tray_states", ["tray_id"])
    if not table.exists():
        table.upsert(read_table(spark, data_dir, "tray_states"))
    return table


def bootstrap_tray_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a default state document for each known tray that lacks one.

    Inserts the new documents into the ``tray_states`` table. The job is idempotent.
    """
    table = open_state_table(spark, data_dir, resolve_output_folder(spark, output_dir))
    existing_states = table.read()
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("sensor_readings", "crop_selections")
    )
    known_trays = tray_states.get_distinct_trays(*feeds)
    new_states = checkpoint(
        tray_states.create_missing_states(existing_states, known_trays)
    )
    table.upsert(new_states)
    document_columns = "* EXCEPT (tray_id, updated_at)"
    return existing_states.selectExpr(
        "tray_id", "false AS created", document_columns
    ).union(new_states.selectExpr("tray_id", "true AS created", document_columns))


def merge_tray_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest readings and selections into the states without overwriting newer data.

    Upserts the changed documents into the ``tray_states`` table.
    """
    table = open_state_table(spark, data_dir, resolve_output_folder(spark, output_dir))
    readings = read_table(spark, data_dir, "sensor_readings")
    selections = read_table(spark, data_dir, "crop_selections")
    merged = checkpoint(
        tray_states.merge_latest_into_states(table.read(), readings, selections)
    )
    table.upsert(merged.filter("action <> 'kept'").drop("action"))
    return merged.select(
        "tray_id", "action", "updated_at", "selected_crop", "sensors.*"
    )


def export_state_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each tray's state and latest sensor values as JSON for the dashboard.

    Writes ``tray_id`` and the nested ``document`` to ``state_documents`` as JSON Lines.
    """
    states = read_table(spark, data_dir, "tray_states")
    readings = read_table(spark, data_dir, "sensor_readings")
    documents = checkpoint(tray_states.build_dashboard_documents(states, readings))
    nested = documents.selectExpr("tray_id", "parse_json(document) AS document")
    nested.write.json(f"{resolve_output_folder(spark, output_dir)}/state_documents")
    return documents


def tray_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tray with its latest reading, selected crop and camera diagnosis."""
    feeds = ("sensor_readings", "crop_selections", "vision_results")
    return tray_states.build_snapshot(
        *(read_table(spark, data_dir, name) for name in feeds)
    )
