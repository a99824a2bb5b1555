"""Conversions between Arrow batches and NumPy arrays for vectorised processing of rows and series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def iter_series_blocks(
    list_array: pa.Array, *, pad: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row indices in the batch, matrix with one series per row)``, skipping null and empty lists.

    Series are bucketed by length. With ``pad``, series of similar length share a block and are right-padded with NaN.
    """
    lengths = list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    values = np.append(list_array.flatten().to_numpy(zero_copy_only=False), np.nan)
    starts = np.cumsum(lengths) - lengths
    buckets = np.frexp(lengths)[1] if pad else lengths
    for bucket in np.unique(buckets[lengths > 0]):
        indices = np.flatnonzero(buckets == bucket)
        offsets = np.arange(lengths[indices].max())
        yield indices, values[
            np.where(
                offsets < lengths[indices, None], starts[indices, None] + offsets, -1
            )
        ]


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row. Rows containing NaN become null."""
    num_rows, num_cols = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * num_cols, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel()), mask=pa.array(np.isnan(matrix).any(axis=1))
    )


def columns_to_matrix(
    batch: pa.Table | pa.RecordBatch, columns: Sequence[str], dtype: np.dtype | type
) -> np.ndarray:
    """Stack the given columns as the rows of a matrix. The columns must not contain nulls."""
    return np.array([batch[name].to_numpy() for name in columns], dtype).reshape(
        len(columns), batch.num_rows
    )


def factorize_column(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a column as ``(distinct values, indices)``. Encoding is hash-based, so values are unsorted."""
    encoded = pa.array(np.ascontiguousarray(column)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def enable_memory_reuse() -> None:
    """Make the worker reuse memory for temporary arrays instead of requesting new pages from the OS each time.

    glibc malloc retains up to twice the size of the largest block freed so far, for blocks of up to 32 MiB.
    """
    np.empty(31 << 20, np.uint8)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)
