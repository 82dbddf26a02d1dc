"""A wavelet matrix (Claude and Navarro, 2012): a token sequence as bit-planes with rank and select.

Tokens are assigned codes by descending frequency, so a sequence needs only as many planes as its
own alphabet requires, and the leading planes are sparse and compress well. Plane 0 holds the most
significant bit of every code. Each subsequent plane holds the next bit, after a stable sort by the
previous bit.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
# Full passes over a sequence run in chunks that fit in the CPU cache.
_STEP = 1 << 16


class BitPlane:
    """A packed bit vector with a rank directory counting the ones before each 512-bit block."""

    def __init__(self, packed: np.ndarray, length: int) -> None:
        self._packed = packed
        self._blocks = packed.view("<u8").reshape(-1, len(_WORD_STARTS))
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.n_zeros = length - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return self._packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(offset[:, None] - _WORD_STARTS, 0, 64).astype(
            np.uint64
        )
        popcounts = np.bitwise_count(
            self._blocks[block] << (np.uint64(64) - prefix_lengths)
        )
        return self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with zero-based ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        bits = np.unpackbits(
            self._blocks[unique_blocks].view(np.uint8), axis=1, bitorder="little"
        )
        match_rows, offsets = np.nonzero(bits == bit)
        return (
            block * _BLOCK_BITS
            + offsets[np.searchsorted(match_rows, inverse) + ranks - block_ranks[block]]
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map ``positions`` with the given bits to their positions in the next plane."""
        ones_before = self.rank(positions)
        return np.where(bits, self.n_zeros + ones_before, positions - ones_before)


@dataclass(frozen=True)
class WaveletMatrix:
    """``alphabet`` maps codes to tokens, and ``packed`` has one row of bytes per plane."""

    alphabet: np.ndarray
    packed: np.ndarray
    length: int

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Index a non-empty sequence of token ids."""
        chunks = [slice(start, start + _STEP) for start in range(0, len(tokens), _STEP)]
        n_ids = int(tokens.max()) + 1
        counts = sum(np.bincount(tokens[chunk], minlength=n_ids) for chunk in chunks)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(n_ids, np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes = np.concatenate([token_to_code.take(tokens[chunk]) for chunk in chunks])

        depth = (len(alphabet) - 1).bit_length()
        n_blocks = len(tokens) // _BLOCK_BITS + 1
        packed = np.zeros((depth, n_blocks * _BLOCK_BITS // 8), np.uint8)
        for plane, shift in zip(packed, reversed(range(depth)), strict=True):
            zeros, ones = [], []
            for chunk in chunks:
                bits = codes[chunk] & (1 << shift) != 0
                packed_chunk = np.packbits(bits, bitorder="little")
                plane[chunk.start // 8 :][: len(packed_chunk)] = packed_chunk
                zeros.append(codes[chunk].compress(~bits))
                ones.append(codes[chunk].compress(bits))
            np.concatenate(zeros + ones, out=codes)
        return cls(alphabet.astype(np.uint32), packed, len(tokens))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``."""
        codes = np.zeros(len(positions), int)
        for plane in self._planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), int)
        leaf_positions = self._bottom(token, np.concatenate([[0], positions]))
        return leaf_positions[1:] - leaf_positions[0]

    def count(self, token: int) -> int:
        """Count all occurrences of ``token``."""
        return int(self.rank(token, np.array([self.length]))[0])

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token`` with zero-based ``ranks``."""
        positions = self._bottom(token, np.array([0])) + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting the sorts from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        parent_codes = np.empty_like(codes)
        for shift, packed in enumerate(self.packed[::-1]):
            zeros, ones = np.split(
                codes, [self.length - int(np.bitwise_count(packed).sum())]
            )
            ones |= 1 << shift
            for start in range(0, self.length, _STEP):
                chunk = parent_codes[start : start + _STEP]
                packed_chunk = packed[start // 8 : (start + _STEP) // 8]
                bits = np.unpackbits(
                    packed_chunk, count=len(chunk), bitorder="little"
                ).view(bool)
                zero_indices = np.flatnonzero(~bits)
                one_indices = np.flatnonzero(bits)
                chunk[zero_indices], chunk[one_indices] = (
                    zeros[: len(zero_indices)],
                    ones[: len(one_indices)],
                )
                zeros = zeros[len(zero_indices) :]
                ones = ones[len(one_indices) :]
            codes, parent_codes = parent_codes, codes
        return self.alphabet[codes]

    @cached_property
    def _planes(self) -> list[BitPlane]:
        return [BitPlane(row, self.length) for row in self.packed]

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.flatnonzero(self.alphabet == token)[0])
        max_shift = len(self.packed) - 1
        return [
            (plane, code >> (max_shift - level) & 1)
            for level, plane in enumerate(self._planes)
        ]

    def _bottom(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.descend(positions, bit)
        return positions
