"""Character, repetition and hashed bag-of-words features for the quality classifier."""

import operator
import string
import zlib
from collections import Counter
from itertools import islice

import numpy as np

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n\r",
    "controls": bytes([*range(9), 11, 12, *range(14, 32), 127]),
    "punctuation": string.punctuation.encode(),
    **{char: char.encode() for char in string.punctuation},
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(byte_class)) for byte_class in _BYTE_CLASSES.values()],
    float,
)
_LONG_WORD_BYTES = 40

# Feature order: surface features first, then one feature per word hash bucket.
SURFACE_FEATURES = (
    *_BYTE_CLASSES,
    "stutter",
    "top_word",
    "repeated_lines",
    "word_length",
    "wordless",
)
WORD_BUCKETS = 1024
N_FEATURES = len(SURFACE_FEATURES) + WORD_BUCKETS


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the feature vector for a full UTF-8 text, with values between 0 and 1.

    Features are square roots of ratios, which amplifies the signal when only part of a text is
    low quality. Leading and trailing whitespace is ignored.
    """
    text = text.strip()
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    n_words = max(len(words), 1)
    word_counts = Counter(words)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    structure_ratios = (
        sum(map(operator.eq, words, islice(words, 1, None))) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        min(len(text) / n_words / _LONG_WORD_BYTES, 1.0),
        not words,
    )
    buckets = (
        np.fromiter(map(zlib.crc32, word_counts), int, len(word_counts)) % WORD_BUCKETS
    )
    bucket_counts = np.bincount(
        buckets, np.fromiter(word_counts.values(), int, len(word_counts)), WORD_BUCKETS
    )
    ratios = [
        _BYTE_CLASS_MASKS @ byte_counts / max(len(text), 1),
        structure_ratios,
        bucket_counts / n_words,
    ]
    return np.sqrt(np.concatenate(ratios, dtype=np.float32))
