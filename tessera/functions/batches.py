"""Arrow batches cut into pieces of few bytes, for steps that copy what they read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 * 1024 * 1024


def pieces(batches: Iterable[pa.RecordBatch], column: str, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows in order, in batches whose values of ``column`` stay within ``piece_bytes`` or are a single one.

    Framing, checksums and decoding hold several copies of their input, so a
    task's memory follows the size of a piece, not that of a batch.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype="int64")
        begun = 0
        while begun < batch.num_rows:
            before = ends[begun - 1] if begun else 0
            end = max(begun + 1, int(np.searchsorted(ends, before + piece_bytes, side="right")))
            yield batch.slice(begun, end - begun)
            begun = end
