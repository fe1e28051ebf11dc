"""Moving between Arrow batches and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def configure_malloc() -> None:
    """Let a task that makes many short-lived arrays reuse their pages, instead of faulting in new ones for each.

    The C library returns free memory to the system once it exceeds twice the largest block released so far.
    """
    np.empty(30 << 20, np.uint8)


def to_vector(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def to_ragged(
    batch: pa.RecordBatch | pa.Table, name: str
) -> tuple[np.ndarray, np.ndarray]:
    """All elements of an array column, and the length of each row's array."""
    column = batch.column(name)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.flatten().to_numpy(zero_copy_only=False),
        column.value_lengths().fill_null(0).to_numpy(),
    )


def to_matrix(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """A column of equally long arrays, one row each."""
    values, lengths = to_ragged(batch, name)
    return values.reshape(len(lengths), lengths.max(initial=0))


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """The inverse of :func:`matrix`, or with ``lengths`` of :func:`ragged`."""
    if lengths is None:
        lengths = np.full(len(values), np.prod(values.shape[1:]))
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values.ravel()
    )


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of arrays with these lengths, the array that holds it and its position there."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - (np.cumsum(lengths) - lengths)[owner]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before in any column."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return opens


def runs(*columns: np.ndarray) -> Iterator[slice]:
    """The stretches of consecutive rows that are equal in all columns."""
    edges = [*np.flatnonzero(run_start_mask(*columns)), len(columns[0])]
    return map(slice, edges, edges[1:])


def split_batches_by_elements(
    batches: Iterator[pa.RecordBatch], name: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces that hold about ``budget`` elements of the array column ``name``."""
    for batch in batches:
        for piece in runs(np.cumsum(to_ragged(batch, name)[1]) // budget):
            yield batch[piece]
