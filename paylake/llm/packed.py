"""Looking up the totals of very many hashes across all tasks, packed as arrays.

Each slice of the corpus sends its sorted distinct hashes in a few arrays, one for each
range of hash values that it has any in, so the rows sent are never more than the hashes.
One task for each range adds them up and answers every slice.
A slice sends a hash once however often it holds it, so frequent values make no hot task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def parts_for(slices: int, least: int = 8) -> int:
    """How many hash ranges to use: a power of two that grows with the corpus."""
    return 1 << max(slices // 8, least).bit_length()


def cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each range begins and ends in ascending ``hashes``."""
    bounds = np.arange(1, parts, dtype=np.uint64) << np.uint64(64 - (parts.bit_length() - 1))
    return np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])


def unpack(rows: list[bytes], kind: str) -> np.ndarray:
    """The arrays of several rows, one after the other."""
    return np.frombuffer(b"".join(rows), kind)


def filled(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The rows with anything in one of their binary columns."""
    sizes = [pc.binary_length(column).to_numpy() for column in rows.columns if pa.types.is_binary(column.type)]
    return rows.filter(pa.array(np.sum(sizes, axis=0) > 0))
