"""NumPy equivalents of the distance expressions, for bounded blocks of rows inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Distance matrices are computed in chunks of this many entries so that each fits in the CPU cache.
_BLOCK_ENTRIES = 1 << 15
# NumPy loops efficiently only over rows at least this long.
_SHORT_ROW_THRESHOLD = 128


def to_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of coordinate lists to a matrix with one row per point."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asfortranarray(
        column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    )


def with_columns(table: pa.Table, **columns) -> pa.Table:
    """Add or replace columns of an Arrow table. A scalar is repeated on every row."""
    new_columns = {
        name: np.full(table.num_rows, values) if np.isscalar(values) else values
        for name, values in columns.items()
    }
    return pa.table({**dict(zip(table.column_names, table.columns)), **new_columns})


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffered, n_buffered_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered_rows += batch.num_rows
        while n_buffered_rows >= batch_size:
            table = pa.Table.from_batches(buffered)
            yield table.slice(0, batch_size)
            buffered = table.slice(batch_size).to_batches()
            n_buffered_rows = n_buffered_rows - batch_size
    if n_buffered_rows:
        yield pa.Table.from_batches(buffered)


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices that split a matrix into chunks that fit in the CPU cache."""
    step = max(1, _BLOCK_ENTRIES // max(1, n_columns))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between ``left`` and ``right``, summing in coordinate order."""
    if len(right) < min(len(left), _SHORT_ROW_THRESHOLD):
        return squared_distances(right, left).T
    total = np.zeros((len(left), len(right)))
    right = np.asfortranarray(right)
    with np.errstate(over="ignore"):
        for rows in row_slices(len(left), len(right)):
            term = np.empty_like(total[rows])
            for axis in range(left.shape[1]):
                np.subtract(left[rows, axis, None], right[:, axis], out=term)
                total[rows] += np.multiply(term, term, out=term)
    return total


def distance_matrix(points: np.ndarray) -> np.ndarray:
    """Return the pairwise distance matrix of a block, computing the upper triangle and mirroring it."""
    matrix = np.empty((len(points), len(points)))
    for start in range(0, len(points), _SHORT_ROW_THRESHOLD):
        chunk = np.sqrt(
            squared_distances(
                points[start : start + _SHORT_ROW_THRESHOLD], points[start:]
            )
        )
        matrix[start : start + _SHORT_ROW_THRESHOLD, start:] = chunk
        matrix[start:, start : start + _SHORT_ROW_THRESHOLD] = chunk.T
    return matrix


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the squared norm of each row, summing in coordinate order."""
    with np.errstate(over="ignore"):
        return sum(column * column for column in vectors.T)


def min_squared_box_distance(
    low: np.ndarray, high: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the minimum squared distance between boxes and points. A single box or point is broadcast."""
    return squared_norms(np.maximum(np.maximum(low - points, points - high), 0))


def max_squared_box_distance(
    low: np.ndarray, high: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the maximum squared distance between boxes and points. A single box or point is broadcast."""
    return squared_norms(np.maximum(high - points, points - low))
