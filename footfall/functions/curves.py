"""Z-order sort keys that preserve spatial locality regardless of point density and scale.

A key is a floating-point encoding of a point: its orthant, the exponent of its largest coordinate,
and the interleaved bits of all coordinates from that exponent down. It therefore has roughly double
precision anywhere in space, and is independent of other rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.arrays import to_matrix

# Points with more dimensions than this are projected first.
MAX_CURVE_AXES = 8
_BITS = 52


def curve_sort_key(column: str, dim: int, curve: int = 0) -> Column:
    """Return a point's binary sort key. Curve 0 is axis-aligned; others are rotated to move the discontinuities."""
    rng, basis = np.random.default_rng(curve), np.eye(dim)
    if curve or dim > MAX_CURVE_AXES:
        basis = (
            np.linalg.qr(rng.normal(size=(dim, min(dim, MAX_CURVE_AXES))))[0]
            * rng.uniform(0.5, 1)
            / dim
        )

    @F.arrow_udf("binary")
    def compute_keys(coords: pa.Array) -> pa.Array:
        return _encode_curve_keys(to_matrix(coords, dim) @ basis)

    return compute_keys(column)


def is_within_curve_range(
    points: np.ndarray, radii: np.ndarray, endpoints: np.ndarray
) -> np.ndarray:
    """Check whether the ball around each point is guaranteed to sort between two ``endpoints`` on curve 0.

    Within an orthant, keys never decrease as a coordinate moves away from 0, so checking two corners suffices.
    This does not hold for projected points or for balls that touch another orthant, which return false.
    """
    if points.shape[1] > MAX_CURVE_AXES:
        return np.zeros(len(points), bool)
    in_one_orthant = np.abs(points).min(axis=1) > radii
    offsets = np.sign(points) * np.where(in_one_orthant, radii, 0)[:, None]
    lower_key, upper_key = _encode_curve_keys(endpoints)
    in_range = pc.and_(
        pc.greater(_encode_curve_keys(points - offsets), lower_key),
        pc.less(_encode_curve_keys(points + offsets), upper_key),
    )
    return in_one_orthant & in_range.to_numpy(zero_copy_only=False)


def _encode_curve_keys(points: np.ndarray) -> pa.Array:
    exponents = np.frexp(np.maximum(np.abs(points).max(axis=1, keepdims=True), 1e-300))[
        1
    ]
    quantized = np.ascontiguousarray(np.ldexp(np.abs(points), _BITS - exponents), ">u8")
    bits = np.unpackbits(quantized.view(np.uint8)).reshape(*quantized.shape, 64)[
        :, :, -_BITS:
    ]
    packed = np.hstack(
        [
            np.packbits(points < 0, axis=1),
            (exponents + 1024).astype(">u2").view(np.uint8),
            np.packbits(bits.transpose(0, 2, 1).reshape(len(quantized), -1), axis=1),
        ]
    )
    buffers = [None, pa.py_buffer(np.ascontiguousarray(packed))]
    return pa.Array.from_buffers(pa.binary(packed.shape[1]), len(packed), buffers).cast(
        pa.binary()
    )
