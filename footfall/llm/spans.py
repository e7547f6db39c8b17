"""Convert a mask of removed positions into per-document lists of spans."""

import numpy as np
import pyarrow as pa

from footfall.llm.texts import run_start_mask

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def removed_spans(removed_mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each document's maximal runs of removed positions as document-relative ``[start, end)`` spans."""
    bounds = np.union1d(np.flatnonzero(run_start_mask(removed_mask)), offsets)
    is_removed = removed_mask[bounds[:-1]]
    starts = bounds[:-1][is_removed]
    ends = bounds[1:][is_removed]
    doc_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - doc_starts), pa.array(ends - doc_starts)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )
