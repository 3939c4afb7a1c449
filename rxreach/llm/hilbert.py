"""Shifted Hilbert curves over random projections of a vector space."""

from dataclasses import dataclass

import numpy as np

AXES = 12
KEY_BITS = 60
# Cell boundaries are shifted by up to this fraction of the data so that no two curves share the same boundaries.
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, AIP Conf. Proc. 707, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it by XORing each bit with the previous output bit.
            keys = keys << 1 | ((keys ^ (axis >> level)) & 1)
    return keys


@dataclass(frozen=True)
class Curve:
    directions: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Fit a curve over random orthogonal directions, centred and scaled using the sample."""
        dimensions = sample.shape[1]
        directions = np.linalg.qr(rng.normal(size=(dimensions, min(AXES, dimensions))))[
            0
        ]
        projected = sample @ directions
        centre = np.median(projected, axis=0)
        spread = np.median(np.abs(projected - centre), axis=0)
        return cls(
            directions,
            centre,
            np.where(spread > 0, spread, 1.0),
            rng.uniform(0, MAX_SHIFT, len(centre)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        # Use arctan to map unbounded values to a roughly uniform distribution on the unit interval.
        scaled = (
            0.5
            + np.arctan(
                np.nan_to_num((vectors @ self.directions - self.centre) / self.spread)
            )
            / np.pi
        )
        bits = min(KEY_BITS // len(self.centre), 30)
        return hilbert_keys(
            ((scaled + self.shift) / (1 + MAX_SHIFT) * 2**bits).astype(np.int64), bits
        )
