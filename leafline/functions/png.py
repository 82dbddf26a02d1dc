"""PNG decoder for binary columns, which Spark's image data source can't read."""

import struct
import zlib
from collections import defaultdict

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

_GREY = 0
_COLOUR = 2
_PALETTE = 3
_GREY_ALPHA = 4
_COLOUR_ALPHA = 6
_SAMPLES_PER_PIXEL = {
    _GREY: 1,
    _COLOUR: 3,
    _PALETTE: 1,
    _GREY_ALPHA: 2,
    _COLOUR_ALPHA: 4,
}
# Predictor weights (left, up), scaled by 2, for the None, Sub, Up and Average filters.
_FILTER_WEIGHTS = np.array([(0, 0), (2, 0), (0, 2), (1, 1), (0, 0)], np.int16)
_PAETH = 4

# Scan passes as (first row, first column, row step, column step): non-interlaced and Adam7.
_NON_INTERLACED = ((0, 0, 1, 1),)
_ADAM7 = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)

# Guard against decompression bombs: a tiny file could otherwise exhaust an executor's memory.
MAX_PIXELS = 1 << 28
TOO_LARGE = "too large"


def decode_png(content: bytes, max_pixels: int = MAX_PIXELS) -> np.ndarray:
    """Decode a PNG to a (height, width, 3) BGR array. Raise ValueError if invalid or too large.

    Greyscale and palette images are expanded, alpha is dropped and colour profiles are ignored.
    """
    chunks = _read_chunks(content)
    if len(chunks[b"IHDR"]) != 13:
        raise ValueError("no image header")
    width, height, depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if colour_type not in _SAMPLES_PER_PIXEL or depth not in (1, 2, 4, 8, 16):
        raise ValueError("unknown pixel format")
    if not width * height:
        raise ValueError("impossible image size")
    if width * height > max_pixels:
        raise ValueError(TOO_LARGE)

    samples = np.empty((height, width, _SAMPLES_PER_PIXEL[colour_type]), dtype=np.uint8)
    scanlines = _inflate(
        chunks[b"IDAT"], at_most=2 * samples.size + len(_ADAM7) * height
    )
    for top, left, row_step, column_step in _ADAM7 if interlaced else _NON_INTERLACED:
        subimage = samples[top::row_step, left::column_step]
        if subimage.size:
            scanlines = _decode_pass(subimage, scanlines, depth)
    return _to_bgr(samples, colour_type, depth, chunks[b"PLTE"])


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    """Return the concatenated chunk data, keyed by chunk type."""
    if not content.startswith(SIGNATURE):
        raise ValueError("not an image")
    chunks = defaultdict(bytearray)
    start = len(SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(content[start : start + 4])
        if end + 4 > len(content):
            raise ValueError("cut off")
        chunk = content[start + 4 : end]
        checksum = int.from_bytes(content[end : end + 4])
        is_critical = chunk[:1].isupper()
        if is_critical and zlib.crc32(chunk) != checksum:
            raise ValueError("wrong checksum")
        chunks[chunk[:4]] += chunk[4:]
        start = end + 4
    return chunks


def _inflate(compressed: bytearray, at_most: int) -> np.ndarray:
    try:
        return np.frombuffer(
            zlib.decompressobj().decompress(compressed, at_most), dtype=np.uint8
        )
    except zlib.error as error:
        raise ValueError("damaged pixel data") from error


def _decode_pass(subimage: np.ndarray, scanlines: np.ndarray, depth: int) -> np.ndarray:
    """Decode one scan pass into ``subimage`` in place and return the remaining scanlines."""
    height, width, n_channels = subimage.shape
    n_bytes = height * (1 + (width * n_channels * depth + 7) // 8)
    if len(scanlines) < n_bytes:
        raise ValueError("too little pixel data")
    values = _unfilter(
        scanlines[:n_bytes].reshape(height, -1), max(1, n_channels * depth // 8)
    )
    if depth == 16:
        values = values[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(values, axis=1).reshape(height, -1, depth)
        values = np.packbits(bits, axis=2)[:, : width * n_channels, 0] >> (8 - depth)
    subimage[...] = values.reshape(subimage.shape)
    return scanlines[n_bytes:]


def _unfilter(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse the PNG filter specified by each scanline's first byte.

    A pixel depends only on those to its left and above, so each anti-diagonal is vectorised.
    """
    filter_types = scanlines[:, 0]
    if filter_types.max() > _PAETH:
        raise ValueError("unknown filter")
    if not filter_types.any():
        return scanlines[:, 1:]
    planes = scanlines[:, 1:].reshape(-1, bytes_per_pixel).T.copy()
    height = len(scanlines)
    width = planes.shape[1] // len(scanlines)
    left_weights, up_weights = _FILTER_WEIGHTS[filter_types].T
    is_paeth = filter_types == _PAETH
    any_paeth = is_paeth.any()
    all_paeth = is_paeth.all()
    # Buffers for the previous two diagonals, indexed by row, with one leading row of zero padding.
    prev, prev2 = np.zeros((2, bytes_per_pixel, height + 1), np.int16)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        rows = slice(top, bottom)
        padded_rows = slice(top + 1, bottom + 1)
        left, up = prev[:, padded_rows], prev[:, rows]
        predictor = (
            0 if all_paeth else (left_weights[rows] * left + up_weights[rows] * up) >> 1
        )
        if any_paeth:
            predictor = predictor + is_paeth[rows] * _paeth(left, up, prev2[:, rows])
        pixels = planes[:, diagonal + top * (width - 1) :: max(width - 1, 1)][
            :, : bottom - top
        ]
        pixels[...] = prev2[:, padded_rows] = (pixels + predictor) & 255
        prev, prev2 = prev2, prev
    return planes.T.reshape(height, -1)


def _paeth(left: np.ndarray, up: np.ndarray, up_left: np.ndarray) -> np.ndarray:
    """Return the Paeth predictor: the neighbour nearest to ``left + up - up_left``."""
    left_diff, up_diff = left - up_left, up - up_left
    dist_left = np.abs(up_diff)
    dist_up = np.abs(left_diff)
    dist_diag = np.abs(left_diff + up_diff)
    delta = up_diff * (dist_up <= dist_diag)
    return (
        up_left
        + delta
        + (left_diff - delta) * (dist_left <= np.minimum(dist_up, dist_diag))
    )


def _to_bgr(
    samples: np.ndarray, colour_type: int, depth: int, palette: bytearray
) -> np.ndarray:
    if colour_type == _PALETTE:
        colours = np.frombuffer(palette, dtype=np.uint8).reshape(-1, 3)
        if samples.max() >= len(colours):
            raise ValueError("colour missing from the palette")
        return colours[samples[..., 0], ::-1]
    if colour_type in (_GREY, _GREY_ALPHA):
        scale = 255 // (2 ** min(depth, 8) - 1)
        return np.repeat(samples[..., :1] * scale, 3, axis=2)
    return samples[..., 2::-1]
