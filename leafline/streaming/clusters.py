"""Incremental k-means clustering of streaming embeddings."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from leafline.domain import N_CLASSES, SEED
from leafline.functions.centres import (
    Sketch,
    merge_sketches,
    cost,
    run_lloyd,
    init_centres,
)
from leafline.operators.kmeans import N_STARTS, apply_to_sketch
from leafline.operators.points import Points
from leafline.operators.small_tables import create_local_table
from leafline.sources.folders import Folder
from leafline.streaming.service import Service

# Holds the sketch's points and weights, and the cluster centres.
_State = dict[str, np.ndarray]

# Reinitialising changes the cluster IDs, so new centres are used only if their cost is below this
# fraction of the current centres' cost.
_REASSIGNMENT_THRESHOLD = 0.99


def learn_centres(
    points: Points, folder: str, k: int = N_CLASSES, seed: int = SEED
) -> Service:
    """Update ``k`` cluster centres on each micro-batch and save them under ``centres``.

    Updating only the centres would bias them towards the first batch. Instead, each batch is read
    once and merged into a small weighted sketch of all points so far, which is used to fit them.
    """
    spark = points.rows.sparkSession
    state_folder = Folder.at(spark, f"{folder}/centres")
    latest_file = max(
        (name for name, _ in state_folder.entries() if name.endswith(".npz")),
        default=None,
    )
    state: _State = state_folder.read_arrays(latest_file) if latest_file else {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state and state["batch_id"] >= batch_id:
            return
        if new_state := apply_to_sketch(
            points.over(batch_df), k, seed, partial(_update_state, state, k, seed)
        ):
            state_folder.write_arrays(
                f"batch-{batch_id:012d}.npz", {"batch_id": batch_id, **new_state}
            )
            state.update(new_state, batch_id=batch_id)

    def get_result() -> DataFrame:
        rows = []
        if state and len(state["centres"]) == k:
            n_images = int(state["weights"].sum())
            rows = [
                (cluster_id, centre, n_images)
                for cluster_id, centre in enumerate(state["centres"])
            ]
        return create_local_table(
            spark, "cluster_id int, centre array<double>, n_images long", rows
        )

    return Service(points.rows, folder, process_batch, get_result)


def _update_state(state: _State, k: int, seed: int, sketch: Sketch) -> _State:
    """Return the new state after merging a batch's sketch and refitting the centres."""
    if state:
        sketch = merge_sketches([(state["points"], state["weights"]), sketch], k, seed)
    centres = min(init_centres(sketch, k, N_STARTS, seed), key=partial(cost, sketch))
    if state:
        warm_start_centres, _ = run_lloyd(sketch, state["centres"])
        is_within_threshold = _REASSIGNMENT_THRESHOLD * cost(
            sketch, warm_start_centres
        ) <= cost(sketch, centres)
        if is_within_threshold and len(warm_start_centres) >= len(centres):
            centres = warm_start_centres
    return {"points": sketch[0], "weights": sketch[1], "centres": centres}
