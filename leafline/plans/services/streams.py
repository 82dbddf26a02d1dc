"""Jobs that run each streaming service until all available input is processed.

Rerunning a job with the same ``output_dir`` processes only new files. To run a service
continuously, build it from ``leafline.streaming`` and call ``start``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import N_CLASSES
from leafline.functions.scores import argmax_class
from leafline.models.heads import LeafColourClassifier
from leafline.models.health import HealthNetwork
from leafline.operators.control import compute_setpoints_by_crop
from leafline.operators.points import Points
from leafline.operators.scaling import Scaler
from leafline.operators.tray_states import create_missing_states
from leafline.plans.clusters.inputs import IS_VALID_EMBEDDING, read_valid_embeddings
from leafline.plans.crops.modelling import get_initial_sample, train_and_evaluate
from leafline.plans.crops.preparation import load_crop_csv
from leafline.plans.trays.states import open_state_table
from leafline.sources.crop_samples import import_samples_csv
from leafline.sources.folders import Folder, build_once
from leafline.sources.tables import read_table, stream_table
from leafline.sources.versioned import VersionedTable
from leafline.streaming import clusters, control, diagnosis, selections, sensors
from leafline.workspace import resolve_output_folder


def stream_sensor_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Parse and validate incoming JSON lines and maintain each tray's current values."""
    lines = stream_table(spark, data_dir, "sensor_lines")
    return sensors.ingest_lines(
        lines, resolve_output_folder(spark, output_dir), lateness
    ).catch_up()


def stream_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each tray's latest reading; late-arriving rows never overwrite newer ones."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    return sensors.upsert_latest_readings(
        readings, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_stale_feed_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve a tray's last known values, flagged as stale, during a feed outage."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    return sensors.serve_cached_readings(
        readings, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_packet_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Monitor packet loss per node and flag links that miss the 0.5% target."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    output = resolve_output_folder(spark, output_dir)
    return sensors.track_packet_loss(readings, output, lateness).catch_up()


def control_loop_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
    advice_dir: str | None = None,
) -> DataFrame:
    """Run the controller on streaming readings against each tray's published set-points.

    If ``advice_dir`` (the output folder of ``crop_advice_service``) is given, state documents are
    read from there instead of from ``data_dir``.
    """
    readings = stream_table(spark, data_dir, "sensor_readings")
    read_states = partial(read_table, spark, data_dir, "tray_states")
    if advice_dir:
        read_states = open_state_table(spark, data_dir, advice_dir).read
    output = resolve_output_folder(spark, output_dir)
    return control.run_controller(readings, read_states, output, lateness).catch_up()


def stream_selection_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume selection polls and emit an event only when a tray's selected crop changes."""
    polls = stream_table(spark, data_dir, "crop_selections")
    return selections.track_changes(
        polls, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_setpoint_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Enrich incoming selections from the ``setpoints`` lookup table, created on the first run."""
    output = resolve_output_folder(spark, output_dir)
    setpoints = VersionedTable(spark, f"{output}/setpoints")
    if not setpoints.exists():
        setpoints.replace(
            compute_setpoints_by_crop(read_table(spark, data_dir, "crop_samples"))
        )
    polls = stream_table(spark, data_dir, "crop_selections")
    return selections.enrich_with_setpoints(
        polls, setpoints.read(), output, lateness
    ).catch_up()


def crop_advice_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples_csv: str | None = None,
) -> DataFrame:
    """Publish suggested growing conditions to ``tray_states`` whenever a selection changes.

    The first run trains, evaluates and saves the crop model from ``samples_csv`` (by default an
    export of the stored samples) and precomputes the suggested conditions for every crop.
    """
    output = resolve_output_folder(spark, output_dir)
    adviser = _build_adviser(spark, data_dir, output, samples_csv)
    polls = stream_table(spark, data_dir, "crop_selections")
    return selections.publish_advice(polls, adviser, output).catch_up()


def closed_loop_control(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples_csv: str | None = None,
) -> DataFrame:
    """Publish advice like ``crop_advice_service`` and use it as set-points after each change.

    Returns the controller state per tray, condition and period between selection changes.
    """
    output = resolve_output_folder(spark, output_dir)
    return control.close_the_loop(
        stream_table(spark, data_dir, "crop_selections"),
        stream_table(spark, data_dir, "sensor_readings"),
        _build_adviser(spark, data_dir, output, samples_csv),
        read_table(spark, data_dir, "tray_states"),
        output,
    ).catch_up()


def stream_diagnosis_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Diagnose each tray once per 30-second window, using only sensors during camera outages."""
    results = stream_table(spark, data_dir, "vision_results")
    readings = stream_table(spark, data_dir, "sensor_readings")
    output = resolve_output_folder(spark, output_dir)
    return diagnosis.diagnose_cycles(results, readings, output, lateness).catch_up()


def live_diagnosis_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Diagnose live frames: colour-correct, segment, classify and fuse with the tray's readings.

    ``model_path`` points to a saved health network. If omitted, the first run trains and saves a
    ``classifier`` on the inspector-labelled frames.
    """
    output = resolve_output_folder(spark, output_dir)

    def train(folder: str) -> None:
        LeafColourClassifier.fit(read_table(spark, data_dir, "camera_frames")).save(
            spark, folder
        )

    if model_path:
        model = HealthNetwork.load(spark, model_path)
    else:
        model = LeafColourClassifier.load(
            spark, build_once(spark, f"{output}/classifier", train)
        )
    frames = stream_table(spark, data_dir, "camera_frames")
    readings = stream_table(spark, data_dir, "sensor_readings")
    return diagnosis.diagnose_frames(
        frames, readings, model.score_frames, output
    ).catch_up()


def publish_diagnosis_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each tray's latest diagnosis as JSON, using only sensors during camera outages."""
    results = stream_table(spark, data_dir, "vision_results")
    readings = stream_table(spark, data_dir, "sensor_readings")
    service = diagnosis.publish_diagnoses(
        results, readings, resolve_output_folder(spark, output_dir)
    )
    class_id_expr = f"{argmax_class('scores')} AS class_id"
    columns = ("tray_id", "ts", "mode", class_id_expr, "camera_scores", "document")
    return service.catch_up().selectExpr(*columns)


def stream_minibatch_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = N_CLASSES,
) -> DataFrame:
    """Update cluster centres incrementally per mini-batch, without retaining all embeddings.

    The scaler is fitted once, on the first run with embeddings, and saved as ``scaler.npz``.
    """
    output = resolve_output_folder(spark, output_dir)
    folder = Folder.at(spark, output)
    if folder.exists("scaler.npz"):
        scaler = Scaler(**folder.read_arrays("scaler.npz"))
    else:
        scaler = Scaler.fit(read_valid_embeddings(spark, data_dir))
        if scaler.count:
            folder.write_arrays("scaler.npz", vars(scaler))
    embeddings = (
        stream_table(spark, data_dir, "leaf_embeddings")
        .select("embedding")
        .filter(IS_VALID_EMBEDDING)
    )
    return clusters.learn_centres(
        Points(embeddings).mapped(scaler), output, n_clusters
    ).catch_up()


def _build_adviser(
    spark: SparkSession, data_dir: str, output: str, samples_csv: str | None
) -> selections.Adviser:
    states = open_state_table(spark, data_dir, output)
    states.upsert(
        create_missing_states(
            states.read(), read_table(spark, data_dir, "crop_selections")
        )
    )

    def train(folder: str) -> None:
        if samples_csv:
            samples = import_samples_csv(spark, samples_csv)
        else:
            samples = load_crop_csv(spark, data_dir, folder)
        model, _ = train_and_evaluate(samples, folder)
        model.suggest(get_initial_sample(samples)).write.parquet(f"{folder}/conditions")

    training_dir = build_once(spark, f"{output}/training", train)
    return selections.Adviser(
        spark.read.parquet(f"{training_dir}/conditions"), states, output
    )
