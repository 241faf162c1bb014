"""Learn binary codes for vectors by iterative quantisation (ITQ).

The method is from Gong and Lazebnik, "Iterative Quantization" (2011): centre the vectors, project
them onto their principal axes, and rotate them to minimise the quantisation error. One rotation
gives at most one bit per dimension, so longer codes concatenate several rotations.

The number of hash tables needed depends on the data, so it is tuned empirically: sample vectors
are rotated to form pairs exactly at the cosine similarity threshold, and tables are added until
the target recall is reached on those pairs. A rotation performs best on its own training data, so
half of the sample is used for fitting and the other half is held out to measure recall.
"""

from dataclasses import dataclass
from math import ceil, log2, sqrt

import numpy as np

_VECTORS_PER_BUCKET = 128
_LEAST_KEY_BITS, _LEAST_CODE_BITS = 4, 128
# Codes are replicated to every table, so only this prefix is sent, regardless of the table count.
COMPARED_BITS = 256
_MAX_AXES, _MAX_TABLES = 128, 96
_ROTATION_STEPS = 20
_PROBES = 4000
# Subtracting the full mean from nearly parallel vectors would exaggerate the angles between them.
_MAX_CENTROID_NORM = 0.8


@dataclass(frozen=True)
class BinaryIndex:
    """Encodes vectors as binary codes, keyed by their first `tables` substrings of `key_bits` bits.

    Two codes that share a key are a candidate pair if the Hamming distance over their first
    `COMPARED_BITS` bits is at most `radius`.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of booleans."""
        return (l2_normalize(vectors) - self.centre) @ self.projection > 0

    def compared(self, bits: np.ndarray) -> np.ndarray:
        """Pack the code prefix used for Hamming distances into bytes, padded to 64-bit words."""
        prefix = bits[:, :COMPARED_BITS]
        return np.packbits(np.pad(prefix, [(0, 0), (0, -prefix.shape[1] % 64)]), axis=1)

    def buckets(self, bits: np.ndarray) -> np.ndarray:
        """Return each code's bucket ID in each table. IDs are unique across tables."""
        return _compute_bucket_keys(bits, self.key_bits, self.tables) + (
            np.arange(self.tables) << self.key_bits
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows of any magnitude to unit L2 norm, leaving zero rows unchanged."""
    scaled = scale_to_unit_range(vectors)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def scale_to_unit_range(vectors: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def fit_binary_index(
    sample: np.ndarray, vector_count: int, threshold: float, target_recall: float
) -> BinaryIndex:
    """Fit an index that reaches `target_recall` on pairs at the similarity threshold.

    Key length grows with the logarithm of `vector_count`, so a typical bucket stays small.
    """
    rng = np.random.default_rng(0)
    points = l2_normalize(sample)
    centre = points.mean(axis=0)
    centre /= max(np.linalg.norm(centre) / _MAX_CENTROID_NORM, 1)
    centred = points[: ceil(len(points) / 2)] - centre
    held_out = points[len(points) // 2 :]
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]
    probes = [
        side - centre for side in _sample_threshold_pairs(held_out, threshold, rng)
    ]

    key_bits = max(ceil(log2(vector_count / _VECTORS_PER_BUCKET)), _LEAST_KEY_BITS)
    projection = np.zeros((len(centre), 0))
    num_tables = 2
    while True:
        while projection.shape[1] < max(num_tables * key_bits, _LEAST_CODE_BITS):
            projection = np.hstack(
                [projection, axes @ _fit_rotation(centred @ axes, rng)]
            )
            bit_flips = (probes[0] @ projection > 0) != (probes[1] @ projection > 0)
        if (_compute_bucket_keys(bit_flips, key_bits, num_tables) == 0).any(
            axis=1
        ).mean() >= target_recall:
            prefix_flips = bit_flips[:, :COMPARED_BITS]
            radius = int(prefix_flips.sum(axis=1).max()) + prefix_flips.shape[1] // 32
            return BinaryIndex(centre, projection, key_bits, num_tables, radius)
        if num_tables < _MAX_TABLES:
            num_tables += 1
        else:
            key_bits -= 1


def _compute_bucket_keys(
    bits: np.ndarray, key_bits: int, num_tables: int
) -> np.ndarray:
    substrings = bits[:, : num_tables * key_bits].reshape(
        len(bits), num_tables, key_bits
    )
    return substrings @ (1 << np.arange(key_bits))


def _fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1.0, points @ rotation))
        rotation = u @ vt
    return rotation


def _sample_threshold_pairs(
    points: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with cosine similarity `threshold` by rotating one point towards another."""
    anchors, targets = points[rng.integers(len(points), size=(2, _PROBES))]
    targets = targets + 1e-3 * rng.standard_normal(targets.shape)
    orthogonal = l2_normalize(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, threshold * anchors + sqrt(1 - threshold**2) * orthogonal
