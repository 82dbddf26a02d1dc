"""Tests for image decoding, batching, augmentation and network training."""

import hashlib
from collections import Counter
from statistics import fmean
from unittest import mock

import numpy as np
import pytest

from leafline.models.encoder import Encoder
from leafline.models.health import HealthNetwork
from leafline.models.training import Trainer, init_training_state, get_weights
from leafline.plans.images import files, networks, steps
from leafline.session import overridden
from leafline.sources.file_trees import read_files
from leafline.sources.folders import Folder
from leafline.sources.images import decode_files
from leafline.sources.tables import read_table
from tests import brute_force
from tests.brute_force import encode_png
from tests.support import collect_by_key, collect_rows, read_stored_rows, write_tables

RGB_IMAGE = np.random.default_rng(0).integers(0, 256, (3, 5, 3), dtype=np.uint8)


def write_leaf_files_table(tmp_path, contents: dict[str, bytes]) -> str:
    rows = [{"path": path, "content": content} for path, content in contents.items()]
    return write_tables(tmp_path / "farm", leaf_files=rows)


def to_jpeg(spark, png: bytes) -> bytes:
    jvm = spark.sparkContext._jvm
    image_io = jvm.javax.imageio.ImageIO
    output_stream = jvm.java.io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(jvm.java.io.ByteArrayInputStream(png)), "jpg", output_stream
    )
    return bytes(output_stream.toByteArray())


def build_channel_mean_model() -> bytes:
    """Build an ONNX model with one GlobalAveragePool node by encoding its protobuf fields."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_float_tensor(name: bytes) -> bytes:
        return encode_field(1, name) + encode_field(2, encode_field(1, b"\x08\x01"))

    node = (
        encode_field(1, b"x")
        + encode_field(2, b"y")
        + encode_field(4, b"GlobalAveragePool")
    )
    graph_io = encode_field(11, encode_float_tensor(b"x")) + encode_field(
        12, encode_float_tensor(b"y")
    )
    return (
        b"\x08\x08"
        + encode_field(7, encode_field(1, node) + encode_field(2, b"g") + graph_io)
        + encode_field(8, b"\x10\x0d")
    )


def accuracy(rows, split: str) -> float:
    return fmean(
        row["true_class"] == row["predicted_class"]
        for row in rows
        if row["split"] == split
    )


def test_decoding_writes_pixels_and_quarantines_corrupt_files(spark, tmp_path):
    png = encode_png(RGB_IMAGE)
    # The corrupt files are synthetic test data.
    corrupt_files = {
        "cut.png": png[:-1],
        "empty.jpeg": b"",
        "text.PNG": b"upload failed",
    }
    data_dir = write_leaf_files_table(
        tmp_path, {"a/leaf.JPG": png, "leaf.txt": png, **corrupt_files}
    )
    result = collect_by_key(files.decode_images(spark, data_dir, str(tmp_path)), "path")

    digest = hashlib.md5(RGB_IMAGE[..., ::-1].tobytes()).hexdigest()
    assert list(result.pop("a/leaf.JPG").values()) == ["a/leaf.JPG", "ok", 3, 5, digest]
    for path in corrupt_files:
        assert list(result[path].values()) == [path, "undecodable", None, None, None]
    assert (
        collect_by_key(spark.read.parquet(f"{tmp_path}/undecodable"), "path").keys()
        == result.keys()
    )
    pixels_df = spark.read.parquet(f"{tmp_path}/pixels").select(
        "row", "column", "red", "green", "blue"
    )
    assert sorted(map(tuple, pixels_df.collect())) == [
        (*coords, *RGB_IMAGE[coords]) for coords in np.ndindex(3, 5)
    ]


def test_jpeg_is_decoded_regardless_of_file_extension(spark, tmp_path):
    colour_jpeg = to_jpeg(spark, encode_png(np.full((9, 12, 3), (200, 120, 30))))
    grey_jpeg = to_jpeg(spark, encode_png(np.full((4, 4, 1), 90), kind=0))
    thumbnail = b"\xff\xe1" + (len(grey_jpeg) + 2).to_bytes(2) + grey_jpeg
    jpeg_with_thumbnail = colour_jpeg[:20] + thumbnail + colour_jpeg[20:]
    # The last two files are intentionally corrupt.
    contents = {
        "a.jpg": colour_jpeg,
        "copy.png": jpeg_with_thumbnail + b"video \xff\xda trailer",
        "grey.jpeg": grey_jpeg,
        "really_png.jpg": encode_png(RGB_IMAGE),
        "cut.jpg": jpeg_with_thumbnail[:-4],
        "noise.jpg": b"\xff\xd8\xff\xda\x00\xff\xd9",
    }
    result = collect_by_key(
        files.decode_jpeg_images(
            spark, write_leaf_files_table(tmp_path, contents), str(tmp_path)
        ),
        "path",
    )
    assert [result[path]["status"] for path in contents] == ["ok"] * 4 + [
        "undecodable"
    ] * 2
    assert result["really_png.jpg"]["format"] == "png"

    images = collect_by_key(spark.read.parquet(f"{tmp_path}/images"), "path")
    assert images["a.jpg"]["pixels"] == images["copy.png"]["pixels"]
    assert (images["a.jpg"]["height"], images["a.jpg"]["width"]) == (9, 12)
    assert np.allclose(list(images["a.jpg"]["pixels"]), [30, 120, 200] * 108, atol=3)
    assert np.allclose(list(images["grey.jpeg"]["pixels"]), [90] * 48, atol=2)

    files_df = read_table(spark, f"{tmp_path}/farm", "leaf_files")
    crops = collect_by_key(decode_files(files_df, lambda image: image[:1, :2]), "path")
    assert [crops[path]["width"] for path in contents] == [2] * 4 + [None] * 2


def test_training_batches_are_full_contiguous_and_shuffled(spark, training_farm):
    rows = list(
        collect_by_key(files.training_batches(spark, training_farm), "path").values()
    )
    batched = sorted(
        (row for row in rows if row["slot"] is not None),
        key=lambda row: (row["batch_no"], row["slot"]),
    )
    assert [(row["batch_no"], row["slot"]) for row in batched] == list(
        np.ndindex(len(rows) // 8, 8)
    )
    assert all(
        row["path"].startswith(f"dataset/train/{row['class_name']}/") for row in rows
    )
    assert (
        fmean(a["class_name"] == b["class_name"] for a, b in zip(batched, batched[1:]))
        < 0.3
    )


def test_augmentation_produces_three_distinct_deterministic_views_per_image(
    spark, tmp_path
):
    data_dir = write_leaf_files_table(
        tmp_path,
        {"a.png": encode_png(RGB_IMAGE), "b.png": encode_png(RGB_IMAGE), "c.png": b""},
    )
    first, second = (
        collect_by_key(
            files.augment_image_views(spark, data_dir, side=16), "pixels_md5"
        )
        for _ in range(2)
    )
    assert first == second
    view_counts = Counter((row["path"], row["height"]) for row in first.values())
    assert view_counts == {("a.png", 16): 3, ("b.png", 16): 3}


def test_sharded_epoch_trains_on_every_row_exactly_once(spark):
    def objective(weights, batch, rng):
        return batch["id"][0].as_py(), {
            name: np.ones(1, np.float32) for name in weights
        }

    trainer = Trainer(spark.range(100), "id", 100, objective, 1, max_shard_rows=15)
    initial_state = init_training_state(
        {"free": np.zeros(1, np.float32), "fixed": np.ones(1, np.float32)}
    )
    state, mean_loss = trainer.epoch(
        initial_state, 1, learning_rate=0.01, frozen=["fixed"]
    )
    weights = get_weights(state)
    assert mean_loss == 49.5
    assert weights["free"] < -0.2 and weights["fixed"] == pytest.approx(1, abs=1e-6)


def test_loss_curve_is_independent_of_partition_count(spark, learnable_farm, tmp_path):
    files_df = files.read_unlabelled_files(spark, learnable_farm)
    images_df = steps.decode_and_quarantine(files_df, Encoder.prepare, str(tmp_path))
    curves = []
    for n_partitions in (1, 4, 200):
        with overridden(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            _, curve_df = Encoder.pretrain(
                images_df.repartition(n_partitions), epochs=2
            )
        curves.append([row.mean_loss for row in curve_df.collect()])
    assert curves[0] == curves[1] == curves[2]


def test_jpeg_files_in_a_folder_are_read_in_place(spark, tmp_path):
    jpeg = to_jpeg(spark, encode_png(np.full((9, 12, 3), (200, 120, 30))))
    root = tmp_path / "photos [1] 5%"
    staging_dir = tmp_path / "shared"
    names = ["a.jpg", "deep/50%+ é#?.JPEG", "_DSC1.JPG", "misnamed.png"]
    for name in names:
        Folder.at(spark, str(root)).write(name, jpeg)
    with mock.patch(
        "leafline.sources.images.new_folder", return_value=str(staging_dir)
    ):
        decoded = collect_by_key(
            decode_files(read_files(spark, str(root)), root=str(root)), "path"
        )
    assert {name: row["width"] for name, row in decoded.items()} == dict.fromkeys(
        names, 12
    )
    assert len(list(staging_dir.glob("*/*.jpg"))) == 2


def test_image_exceeding_max_pixels_is_reported_as_too_large(spark, tmp_path):
    data_dir = write_leaf_files_table(tmp_path, {"a.png": encode_png(RGB_IMAGE)})
    assert (
        files.decode_images(spark, data_dir, max_pixels=14).first().status
        == "too large"
    )


def test_pretraining_beats_random_baseline(spark, large_farm, tmp_path):
    curve = collect_by_key(
        networks.contrastive_pretraining(spark, large_farm, str(tmp_path)), "epoch"
    )
    assert sorted(curve) == [1, 2, 3, 4, 5]
    assert curve[5]["mean_loss"] < min(curve[1]["mean_loss"], 2.5)
    assert Encoder.load(spark, f"{tmp_path}/encoder").weights.keys() == {
        "patch",
        "mix",
        "embed",
    }


def test_pretraining_quarantines_corrupt_files_and_reduces_loss(
    spark, learnable_farm, tmp_path
):
    curve = collect_rows(
        networks.contrastive_pretraining(
            spark, learnable_farm, str(tmp_path), epochs=10
        )
    )
    assert {row["n_images"] for row in curve} == {85}
    assert curve[-1]["mean_loss"] < curve[0]["mean_loss"]
    undecodable = collect_by_key(spark.read.parquet(f"{tmp_path}/undecodable"), "path")
    assert undecodable.keys() == {"empty.png", "cut.png"}


def test_pseudo_labelling_exports_images_to_seven_cluster_folders(
    spark, training_farm, tmp_path
):
    contents = {
        row["path"]: row["content"]
        for row in read_stored_rows(training_farm, "leaf_files")
    }
    contents |= {
        "unlabeled/_twin.png": encode_png(RGB_IMAGE),
        "unlabeled/twin.png": encode_png(RGB_IMAGE),
    }
    output_dir = tmp_path / "output"
    result = collect_by_key(
        networks.pseudo_label_images(
            spark, write_leaf_files_table(tmp_path, contents), str(output_dir)
        ),
        "image_path",
    )

    vectors = np.array([row["embedding"] for row in result.values()])
    cluster_ids = np.array([row["cluster_id"] for row in result.values()])
    assert set(cluster_ids) == set(range(7)) and set(vectors.std(axis=0).round(6)) <= {
        0,
        1,
    }
    distances = brute_force.compute_distances(
        vectors, [vectors[cluster_ids == j].mean(axis=0) for j in range(7)]
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.97
    assert (
        result["unlabeled/_twin.png"]["embedding"]
        == result["unlabeled/twin.png"]["embedding"]
    )
    for path, row in result.items():
        exported_file = output_dir / f"cluster_{row['cluster_id']}" / row["file_name"]
        assert exported_file.read_bytes() == contents[path]
    assert spark.read.csv(
        f"{output_dir}/cluster_assignments", header=True
    ).count() == len(result)


def test_health_classifier_saves_and_uses_best_checkpoint(
    spark, training_farm, tmp_path
):
    result = collect_rows(
        networks.train_health_classifier(spark, training_farm, str(tmp_path))
    )

    def read_output_csv(name):
        return collect_rows(
            spark.read.csv(f"{tmp_path}/{name}", header=True, inferSchema=True)
        )

    curve = read_output_csv("training_curve")
    best_epoch = max(curve, key=lambda epoch: epoch["val_accuracy"])
    saved_epochs = sorted(
        int(file.stem.split("-")[1]) for file in tmp_path.glob("model/*.npz")
    )
    assert len(curve) == 20 and saved_epochs[-1] == best_epoch["epoch"]
    assert saved_epochs == [epoch["epoch"] for epoch in curve if epoch["saved"]]
    assert accuracy(result, "val") == pytest.approx(best_epoch["val_accuracy"])
    assert accuracy(result, "test") >= 0.75

    report = {row["item"]: row for row in read_output_csv("class_report")}
    assert report["accuracy"]["f1"] == pytest.approx(accuracy(result, "test"))
    assert (
        len(read_output_csv("confusion_matrix"))
        == len(read_output_csv("class_accuracy"))
        == 7
    )

    contents = {
        row["path"]: row["content"]
        for row in read_stored_rows(training_farm, "leaf_files")
    }
    (tmp_path / "new").mkdir()
    (tmp_path / "new/leaf.png").write_bytes(contents[result[0]["path"]])
    (tmp_path / "new/empty.png").touch()
    predictions = collect_by_key(
        networks.diagnose_images(spark, f"{tmp_path}/model", f"{tmp_path}/new"), "path"
    )
    assert predictions["leaf.png"]["confidence"] == result[0]["confidence"]
    assert predictions["empty.png"]["predicted_class"] is None


def test_pretrained_encoder_produces_embeddings_and_is_fine_tuned_in_two_stages(
    spark, training_farm, tmp_path
):
    embedding_rows = collect_rows(
        networks.extract_network_embeddings(spark, training_farm, f"{tmp_path}/first")
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    assert vectors.shape[1] == 576 and np.isfinite(vectors).all()

    encoder_path = f"{tmp_path}/first/encoder"
    result_df = networks.finetune_image_network(
        spark, training_farm, f"{tmp_path}/tuned", encoder_path
    )
    assert accuracy(collect_rows(result_df), "test") >= 0.75
    pretrained = Encoder.load(spark, encoder_path).weights["patch"]
    assert np.allclose(
        np.load(tmp_path / "tuned/model/epoch-00001.npz")["patch"], pretrained
    )
    assert not np.allclose(
        HealthNetwork.load(spark, f"{tmp_path}/tuned/model").weights["patch"],
        pretrained,
    )


def test_onnx_network_receives_normalised_rgb_input(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(build_channel_mean_model())
    data_dir = write_leaf_files_table(
        tmp_path, {"unlabeled/red.png": encode_png(np.full((2, 2, 3), (255, 0, 0)))}
    )
    (row,) = collect_rows(
        networks.extract_network_embeddings(
            spark, data_dir, encoder_path=f"{tmp_path}/network.onnx"
        )
    )
    assert row["embedding"] == pytest.approx(
        [0.515 / 0.229, -0.456 / 0.224, -0.406 / 0.225], rel=1e-3
    )
