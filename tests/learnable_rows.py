"""A small farm dataset with easily learnable patterns and some edge-case rows.

All data is synthetic. Each crop is separable by one growing condition, and each health class has
its own leaf colour and its own region of the embedding space.
"""

from math import nan

import numpy as np

from leafline.domain import CLASS_FOLDERS, GROWING_CONDITIONS, CROPS, GROWING_LIMITS
from tests import odd_rows
from tests.brute_force import encode_png
from tests.support import at

N_CROPS = 2 * len(GROWING_CONDITIONS)
# RGB leaf colour for each health class.
LEAF_COLOURS = (
    (30, 140, 40),
    (80, 150, 120),
    (200, 210, 60),
    (150, 30, 70),
    (150, 140, 20),
    (20, 70, 20),
    (150, 230, 140),
)


def make_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(11)
    tables = odd_rows.all_tables()
    unlabelled_frames = [
        {**frame, "health_class": None} for frame in tables["camera_frames"]
    ]
    embeddings = _make_embeddings(rng)
    return tables | {
        "crop_samples": _make_samples(rng),
        "sensor_readings": tables["sensor_readings"] + _make_readings(rng),
        "camera_frames": unlabelled_frames + _make_frames(rng),
        "leaf_files": _make_files(rng),
        "leaf_embeddings": embeddings,
        "cluster_assignments": _make_assignments(embeddings),
    }


def _make_conditions(rng, crop_index: int) -> dict[str, float]:
    fractions = rng.normal(0.5, 0.04, len(GROWING_CONDITIONS))
    fractions[crop_index // 2] += 0.35 if crop_index % 2 else -0.35
    limits = GROWING_LIMITS.items()
    return {
        name: low + frac * (high - low)
        for (name, (low, high)), frac in zip(limits, fractions)
    }


def _make_samples(rng) -> list[dict]:
    samples = [
        {
            "sample_id": i,
            "label": CROPS[i % N_CROPS],
            "soil_type": rng.choice(["loam", "Loam ", 'mix "b",\nwet', ""]),
            "growth_stage": rng.choice(["seedling", "fruiting"]),
            "sunlight": rng.uniform(6, 12),
            **_make_conditions(rng, i % N_CROPS),
        }
        for i in range(30 * N_CROPS)
    ]
    edge_cases = (
        {"label": None},
        {"label": ""},
        {"ph": nan},
        {"n": None},
        {"k": 1500},
        {"soil_type": "é"},
    )
    for sample, overrides in zip(samples, edge_cases):
        sample.update(overrides)
    return samples


def _make_readings(rng) -> list[dict]:
    return [
        {
            "reading_id": 1000 + i,
            "tray_id": 20,
            "ts": at(10 * i),
            **_make_conditions(rng, i % N_CROPS),
        }
        for i in range(100)
    ]


def _make_leaf_image(rng, health_class: int) -> np.ndarray:
    """Draw a disc in the health class's colour on a grey background."""
    rows, columns = np.indices((rng.integers(26, 34), 30)) - rng.integers(
        12, 16, (2, 1, 1)
    )
    leaf_mask = (rows**2 + columns**2 < 70)[..., None]
    image = np.where(leaf_mask, LEAF_COLOURS[health_class], rng.integers(110, 130))
    return (image + rng.integers(0, 8, image.shape)).astype(np.uint8)


def _make_frames(rng) -> list[dict]:
    images = [_make_leaf_image(rng, i % 7)[..., ::-1] for i in range(35)]
    return [
        {
            "frame_id": 1000 + i,
            "tray_id": 1 + i % 4,
            "ts": at(7 * i),
            "height": image.shape[0],
            "width": image.shape[1],
            "pixels": image.tobytes(),
            "health_class": i % 7,
        }
        for i, image in enumerate(images)
    ]


def _make_files(rng) -> list[dict]:
    contents = {
        f"unlabeled/{i}.png": encode_png(_make_leaf_image(rng, i % 7))
        for i in range(84)
    }
    for split, count in (("train", 16), ("val", 4), ("test", 4)):
        for health_class, name in enumerate(CLASS_FOLDERS):
            for i in range(count):
                file = f"{i}.png" if i else 'retake/_a, "50%" é.JPG'
                contents[f"dataset/{split}/{name}/{file}"] = encode_png(
                    _make_leaf_image(rng, health_class)
                )
    valid_png = contents["unlabeled/0.png"]
    tiny_png = encode_png(np.zeros((1, 3, 1), int), kind=0)
    edge_cases = {
        "empty.png": b"",
        "cut.png": valid_png[:-20],
        "notes.txt": valid_png,
        "speck.png": tiny_png,
    }
    for folder in ("unlabeled", "dataset/train/Healthy", "dataset/Test/Healthy"):
        contents |= {
            f"{folder}/{name}": content for name, content in edge_cases.items()
        }
    return [{"path": path, "content": content} for path, content in contents.items()]


def _make_embeddings(rng) -> list[dict]:
    vectors = rng.normal(size=(7, 576))[np.arange(175) % 7] + rng.normal(
        size=(175, 576)
    )
    vectors[:, 0], vectors[168:] = 0.5, vectors[:7]
    rows = [
        {
            "image_path": f"unlabeled/{i}.png",
            "embedding": vector,
            "health_class": i % 7,
            "tray_id": (20, 20, 1, None)[i % 4],
            "ts": at(5 * i) if i % 9 else None,
        }
        for i, vector in enumerate(vectors.tolist())
    ]
    edge_cases = (
        {"embedding": None},
        {"embedding": [1]},
        {"embedding": [nan] * 576},
        {"health_class": 7},
    )
    for row, overrides in zip(rows[10:], edge_cases):
        row.update(overrides)
    return rows


def _make_assignments(embeddings: list[dict]) -> list[dict]:
    """Assign images to clusters, with every thirteenth misassigned and some in two or none."""
    rows = [
        {"image_path": row["image_path"], "cluster_id": (i + (i % 13 == 0)) % 7}
        for i, row in enumerate(embeddings)
    ]
    return [
        *rows[2:],
        rows[2],
        rows[3] | {"cluster_id": 7},
        rows[0] | {"cluster_id": None},
    ]
