"""Decode image files, detecting the format from the content rather than the extension."""

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafline.functions.png import MAX_PIXELS, SIGNATURE, decode_png
from leafline.operators.batches import arrow_schema, limit_arrow_batch_size
from leafline.operators.images import ImageTransform, transform
from leafline.sources.folders import Folder
from leafline.workspace import checkpoint, new_folder

_JPEG_START = b"\xff\xd8\xff"
_JPEG_SCAN = b"\xff\xda"
_JPEG_END = b"\xff\xd9"
# Small files can decode to large images, so batches are limited by decoded size.
_BYTES_PER_BATCH = 8 << 20
_DECODED_SCHEMA = (
    "path string, format string, height int, width int, pixels binary, problem string, "
    "jpeg_file string, in_place boolean"
)
_JPEG_GLOB = "*.[jJ][pP]{,[eE]}[gG]"
# Spark's file sources skip names that begin with an underscore or a dot, and reject colons.
_READABLE_IN_PLACE = re.compile(r"(?![._]|.*/[._]|.*:).*\.jpe?g", re.IGNORECASE)


def decode_files(
    files: DataFrame,
    prepare: ImageTransform | None = None,
    root: str | None = None,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Decode ``content`` once, checkpoint to shared storage and return one row per ``path``.

    Valid images have ``height``, ``width`` and ``pixels`` (row-major BGR). Other files have a
    ``problem`` instead, such as 'too large' for a PNG exceeding ``max_pixels``.

    JPEGs are decoded by Spark's image source, which only reads files. If the paths are under
    ``root``, they are read in place. Content that exists only in a column, and files whose names
    that source skips, are written to a staging folder first.

    ``prepare`` transforms each image before it is stored, e.g. downscaling it to reduce cost.
    """
    spark = files.sparkSession
    staging_dir = new_folder(spark, "jpeg")
    decode = partial(
        _decode, Folder.at(spark, staging_dir), bool(root), prepare, max_pixels
    )
    decode_batches = partial(_decode_batches, decode, arrow_schema(_DECODED_SCHEMA))
    with limit_arrow_batch_size(spark):
        decoded = checkpoint(
            files.select("path", "content").mapInArrow(decode_batches, _DECODED_SCHEMA)
        )
    result = decoded.filter("jpeg_file IS NULL").drop("jpeg_file", "in_place")
    for (in_place,) in decoded.select("in_place").dropna().distinct().collect():
        jpegs = _read_jpegs(spark, root if in_place else staging_dir)
        if prepare:
            jpegs = transform(jpegs, ["jpeg_file", "problem"], prepare)
        pending = decoded.filter(col("in_place") == in_place).select(
            "path", "format", "jpeg_file"
        )
        # Force a sort-merge join: Spark underestimates the listing's size and would broadcast it.
        joined = pending.hint("merge").join(jpegs, "jpeg_file")
        result = result.unionByName(checkpoint(joined.drop("jpeg_file")))
    return result


def quarantine_undecodable(decoded: DataFrame, path: str) -> DataFrame:
    """Write decoding failures to a quarantine table and return the valid images."""
    decoded.filter("problem IS NOT NULL").select("path", "problem").write.parquet(path)
    return decoded.filter("problem IS NULL").select("path", "height", "width", "pixels")


def _decode_batches(
    decode: Callable[[str, bytes], dict],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buffered_bytes = [], 0
        for path, content in zip(batch["path"], batch["content"]):
            decoded = decode(path.as_py(), content.as_py() or b"")
            rows.append({"path": path.as_py(), **decoded})
            buffered_bytes += len(decoded.get("pixels", b""))
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _decode(
    handover: Folder,
    is_file: bool,
    prepare: ImageTransform | None,
    max_pixels: int,
    path: str,
    content: bytes,
) -> dict:
    if content.startswith(_JPEG_START):
        # The JVM decoder would silently fill in the missing part of a truncated JPEG.
        if not _has_end_marker(content):
            return {"format": "jpeg", "problem": "cut off"}
        if is_file and _READABLE_IN_PLACE.fullmatch(path):
            return {"format": "jpeg", "jpeg_file": path, "in_place": True}
        digest = hashlib.sha256(path.encode()).hexdigest()
        staged_name = f"{digest[:2]}/{digest}.jpg"
        handover.write(staged_name, content)
        return {"format": "jpeg", "jpeg_file": staged_name, "in_place": False}
    try:
        image = decode_png(content, max_pixels)
    except ValueError as error:
        return {
            "format": "png" if content.startswith(SIGNATURE) else None,
            "problem": str(error),
        }
    image = prepare(image) if prepare else image
    height, width, _ = image.shape
    return {
        "format": "png",
        "height": height,
        "width": width,
        "pixels": image.tobytes(),
    }


def _has_end_marker(jpeg: bytes) -> bool:
    """Check for an end marker after the scan data, ignoring those of embedded thumbnails."""
    offset = 2
    while offset < len(jpeg) and not jpeg.startswith(_JPEG_SCAN, offset):
        is_padding = jpeg.startswith(b"\xff\xff", offset)
        offset += 1 if is_padding else 2 + int.from_bytes(jpeg[offset + 2 : offset + 4])
    return jpeg.find(_JPEG_END, offset) >= 0


def _read_jpegs(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=_JPEG_GLOB)
    images = reader.format("image").load(re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", folder))
    path = "url_decode(replace(parse_url(origin, 'PATH'), '+', '%2B'))"
    grey_to_bgr = "unhex(regexp_replace(hex(data), '..', '$0$0$0'))"
    return images.select(col("image.*")).selectExpr(
        f"substr({path}, {len(Folder.at(spark, folder).root) + 2}) AS jpeg_file",
        "if(nChannels IN (1, 3), height, NULL) AS height",
        "if(nChannels IN (1, 3), width, NULL) AS width",
        f"CASE nChannels WHEN 3 THEN data WHEN 1 THEN {grey_to_bgr} END AS pixels",
        "if(nChannels IN (1, 3), NULL, 'damaged pixel data') AS problem",
    )
