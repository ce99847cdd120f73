"""Arrow columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column as rows of doubles, and which of them are usable.

    A vector is usable if it has a component and all of them are finite numbers; other rows are
    zero.  Shorter vectors end in zeros.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.zeros((len(sizes), int(sizes.max(initial=0))))
    found[np.arange(found.shape[1]) < sizes[:, None]] = values
    usable = (sizes > 0) & np.isfinite(found).all(axis=1)
    found[~usable] = 0
    return found, usable
