"""Embedding vectors of Arrow batches as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each length of vector in the column, in double precision. Null and
    empty vectors and those that hold null or non-finite numbers are left out."""
    column = column.cast(pa.large_list(pa.float64()))
    values = column.values.fill_null(np.nan).to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    lengths = np.diff(offsets)
    faults = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
    whole = column.is_valid().to_numpy(zero_copy_only=False) & (faults[offsets[1:]] == faults[offsets[:-1]])
    for length in np.unique(lengths[whole & (lengths > 0)]):
        rows = np.flatnonzero(whole & (lengths == length))
        yield rows, values[offsets[rows][:, None] + np.arange(length)]
