"""Synthetic test data for a small farm in which nearly every row is an edge case.

Rows are skewed towards one tray, timestamps tie and fall on window boundaries, values lie at and
outside their valid limits, and the feeds contain duplicate and out-of-order rows.
"""

import random
from math import inf, nan

import numpy as np

from leafline.domain import (
    GROWING_CONDITIONS,
    CROP_NUMERIC_FEATURES,
    GROWING_LIMITS,
    VALID_RANGES,
)
from tests.support import at

TRAYS = (1, 1, 1, 1, 2, 2, 3)
SECONDS = (
    -3600,
    -90,
    -60,
    -0.000001,
    0,
    0,
    29.999999,
    30,
    60,
    60.000001,
    150.000001,
    241,
    3599,
    3600,
)
CROP_TEXTS = (
    "rice",
    "rice",
    "rice",
    "maize",
    "maize",
    "Rice",
    "rice ",
    " ",
    "",
    None,
    "kale",
    "jute",
)
PAYLOADS = (
    '{"temperature":21.5,"ph":14,"N":0,"lux":0,"water_level":4096}',
    ' {"ph":"7","P":1.2e1,"K":[7],"n":5,"humidity":true,"relay":{"temperature":1}}\t',
    '{"temperature":-127,"pH":6,"note":"a \\"quoted\\" word"}',
    '{"ph":6}{"ph":7}',
    '{"ph":6},{"ph":7}',
    '{"ph":6',
    "{}",
    "[]",
    "417",
    "null",
    "booting",
    "",
    None,
)


def all_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "sensor_readings": _make_feed(rng, "reading_id", 120, _make_reading),
        "sensor_lines": _make_feed(
            rng, "line_id", 60, lambda rng: {"payload": rng.choice(PAYLOADS)}
        ),
        "vision_results": _make_feed(
            rng, "result_id", 70, lambda rng: {"probs": _make_class_scores(rng, 0.25)}
        ),
        "crop_selections": _make_feed(
            rng, "poll_id", 70, lambda rng: {"selected_crop": rng.choice(CROP_TEXTS)}
        ),
        "camera_frames": _make_feed(rng, "frame_id", 30, _make_frame),
        "tray_states": _states(),
        "crop_samples": [_make_sample(rng, sample_id) for sample_id in range(60)],
        "leaf_files": _make_files(),
        "leaf_embeddings": _make_embeddings(),
        "cluster_assignments": _make_assignments(),
        "eval_scores": [_make_score_row(rng, score_id) for score_id in range(200)],
        "training_log": _log(rng),
    }


def _make_feed(rng, id_column, num_rows, make_fields) -> list[dict]:
    rows = [
        {
            id_column: row_id,
            "tray_id": rng.choice(TRAYS),
            "ts": at(rng.choice(SECONDS)),
            **make_fields(rng),
        }
        for row_id in range(num_rows)
    ]
    rows.append({id_column: num_rows, "tray_id": 100 + len(id_column), "ts": at(5)})
    rows += rng.sample(rows, 6) + rows[:1] * 20
    rng.shuffle(rows)
    return [{**row, "received_at": at(3629)} for row in rows]


def _make_reading(rng) -> dict:
    def sample_value(name):
        low, high = VALID_RANGES[name]
        invalid_values = (None, nan, inf, -inf, -127, low - 0.1, high + 0.1)
        return rng.choice(
            (
                *invalid_values,
                low,
                high,
                *GROWING_LIMITS.get(name, ()),
                *[rng.uniform(low, high)] * 6,
            )
        )

    link_fields = {
        "node_id": rng.choice((1, 2)),
        "boot_no": rng.choice((0, 0, 1, None)),
        "seq": rng.choice((None, -1, 0, 63, 64, 2**31 - 1, rng.randrange(200))),
    }
    return link_fields | {name: sample_value(name) for name in VALID_RANGES}


def _make_class_scores(rng, step) -> list | None:
    scores = [step * rng.randrange(4) for _ in range(7)]
    invalid_scores = [
        None,
        [],
        scores[:6],
        [*scores, 0],
        *([invalid, *scores[1:]] for invalid in (None, nan, inf, -inf)),
    ]
    return rng.choice(invalid_scores) if rng.random() < 0.25 else scores


def _make_frame(rng) -> dict:
    height, width = rng.choice(((1, 1), (3, 4), (18, 22), (18, 22)))
    noise = np.random.default_rng(rng.randrange(1000)).integers(
        0, 256, (height, width, 3)
    )
    leaf = np.full((height, width, 3), (150, 60, 160))
    leaf[2:16, :15] = (50, 110, 70)
    leaf[8:9, 2:3] = leaf[:1, -1:] = (150, 60, 160)
    image = rng.choice(
        (noise, noise * (1, 0, 1), noise * 0, noise * 0 + 255, leaf, leaf + noise // 16)
    )
    frame = {
        "height": height,
        "width": width,
        "pixels": image.astype(np.uint8).tobytes(),
    }
    faults = (
        {"pixels": None},
        {"pixels": b"\0"},
        {"height": None},
        {"height": 0, "pixels": b""},
    )
    fault = rng.choice(faults) if rng.random() < 0.2 else {}
    return frame | fault | {"health_class": rng.choice((None, 0, 2, 9))}


def _states() -> list[dict]:
    valid_conditions = dict.fromkeys(GROWING_CONDITIONS, 20.5)
    partial_conditions = valid_conditions | {"ph": None, "n": nan, "k": inf}

    def make_ai_output(crop, conditions):
        return {"predicted_crop": crop, "suggested_conditions": conditions}

    return [
        {
            "tray_id": 1,
            "updated_at": at(0),
            "sensors": valid_conditions,
            "ai_output": make_ai_output("rice", partial_conditions),
        },
        {
            "tray_id": 2,
            "updated_at": at(3600),
            "sensors": partial_conditions,
            "ai_output": make_ai_output(" ", valid_conditions),
        },
        {
            "tray_id": 3,
            "selected_crop": 'lœss "b"',
            "ai_output": make_ai_output("", valid_conditions),
        },
        {
            "tray_id": 8,
            "available_crops": ["rice", None],
            "sensors": partial_conditions,
        },
        {
            "tray_id": 9,
            "available_crops": [],
            "ai_output": make_ai_output(None, {"n": nan}),
        },
        {"tray_id": 10},
    ]


def _make_sample(rng, sample_id) -> dict:
    numeric_features = {
        name: rng.choice(
            (None, nan, inf, 0.0, -0.0, 6.5, 6.5, 900, rng.uniform(0, 200))
        )
        for name in CROP_NUMERIC_FEATURES
    }
    label = rng.choice(("rice", "rice", "maize", "Rice", "jute", "", None))
    return numeric_features | {
        "sample_id": sample_id,
        "label": label,
        "soil_type": rng.choice(
            ("loam", "loam ", "Loam", 'mix "b", wet', "lœss\r\n", "😀", "￮", "", None)
        ),
        "water_source_type": ("well", "rain", None)[sample_id % 3],
        "growth_stage": rng.choice(("", None)),
        "ph": nan if label == "jute" else numeric_features["ph"],
        "rainfall": rng.choice((None, nan)),
        "sunlight": 9.5,
    }


def _make_files() -> list[dict]:
    paths = (
        "unlabeled/a.png",
        "unlabeled/_B.JPG",
        'unlabeled/c, "50%+" é.Jpeg',
        "unlabeled/.png",
        "unlabeled/png",
        "unlabeled/notes.txt",
        "unlabeled/old/a.png",
        "Unlabeled/a.png",
        "dataset/train/pH/a.png",
        "dataset/train/Water/deep/er/a.jpg",
        "dataset/val/Water/a.png",
        "dataset/val/a.png",
        "dataset/val//a.png",
        "dataset/Test/pH/a.png",
        "dataset/test/é/a.PNG",
    )
    return [
        {"path": path, "modified_at": at(0), "content": path.encode()[15:]}
        for path in paths
    ]


def _make_embeddings() -> list[dict]:
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3, 576))[np.arange(40) % 3] + rng.normal(size=(40, 576))
    vectors[:, 0], vectors[30:] = 0.1, vectors[0]
    vectors = vectors.tolist()
    vectors += [
        None,
        vectors[0][:9],
        *([invalid, *vectors[0][1:]] for invalid in (None, nan, -inf)),
    ]
    views = [*rng.normal(size=(9, 128)).tolist(), [0] * 128, None, [nan] * 128, [1]]
    return [
        {
            "image_path": f"captures/{index}.png",
            "embedding": vector,
            "batch_id": (0, 0, 1, None, 100 + index)[index % 5],
            "view_a": views[index % len(views)],
            "view_b": views[index % 10],
        }
        for index, vector in enumerate(vectors)
    ]


def _make_assignments() -> list[dict]:
    pairs = [(f"captures/{index}.png", index % 3) for index in range(4, 45)]
    pairs += [
        ("captures/0.png", None),
        ("captures/1.png", 7),
        ("captures/5.png", -1),
        *pairs[:3],
    ]
    pairs += [(file["path"], 2) for file in _make_files()] + [
        ("unlabeled/a.png", 9),
        ("", None),
    ]
    return [
        {"image_path": path, "cluster_id": cluster_id} for path, cluster_id in pairs
    ]


def _make_score_row(rng, score_id) -> dict:
    return {
        "score_id": score_id,
        "run_id": rng.choice((1, 1, 1, 2, 2, 3)) if score_id else 99,
        "split": rng.choice(("train", "val", "test", "test", "Test")),
        "batch_no": rng.randrange(3),
        "label": rng.choice((None, -1, 7, 0, 0, 0, 1, 1, 2, 6)) if score_id else None,
        "cls_logits": _make_class_scores(rng, 1.5),
        "fused_logits": _make_class_scores(rng, rng.choice((0.1, 2000))),
        "intensity": rng.choice((None, nan, 0.1, 0.5, 0.9, 0.9)),
    }


def _log(rng) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "model": "Crop" if run_id == 3 else "health",
            "epoch": epoch,
            "phase": phase,
            "batch_no": batch_no,
            "logged_at": at(0),
            "loss": rng.choice((None, nan, inf, 0.5, 1.25)),
            "correct": {1: epoch, 2: 0}.get(run_id, rng.choice((None, 0, 4, 4, 7))),
            "total": 60 if run_id == 1 else rng.choice((None, 0, 8, 8, 8)),
        }
        for run_id in range(1, 14)
        for epoch in (
            range(55) if run_id == 1 else rng.sample(range(56), rng.choice((2, 12)))
        )
        for phase, batch_no in (
            ("train", 0),
            ("train", 1),
            ("val", 0),
            ("val", 1),
            ("Val", 0),
        )
    ]
    return rows + rng.sample(rows, 40)
