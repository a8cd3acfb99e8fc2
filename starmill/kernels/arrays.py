"""Conversions between Arrow and NumPy, and index arithmetic on contiguous groups."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowData = pa.Table | pa.RecordBatch


def column(data: ArrowData, name: str) -> np.ndarray:
    return data.column(name).to_numpy(zero_copy_only=False)


def flatten_list_column(data: ArrowData, name: str) -> np.ndarray:
    """Flatten a list column into a 1-D array in row order."""
    return pc.list_flatten(data.column(name)).to_numpy(zero_copy_only=False)


def list_lengths(data: ArrowData, name: str) -> np.ndarray:
    return pc.list_value_length(data.column(name)).to_numpy().astype(np.int64)


def to_matrix(data: ArrowData, name: str, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    return (
        flatten_list_column(data, name).astype(np.float64).reshape(data.num_rows, width)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each group's start offset, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_list_array(lengths: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), names=list(fields)), lengths
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one binary value, avoiding per-element storage and shuffle overhead."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def deserialize_arrays(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[list[np.ndarray]]:
    """Yield the arrays in each row of a binary column written by ``serialize_arrays``."""
    for batch in batches:
        for value in batch.column(name):
            stream = io.BytesIO(value.as_py())
            size = value.as_buffer().size
            arrays = []
            while stream.tell() < size:
                arrays.append(np.load(stream))
            yield arrays


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices costing about ``budget``; a single element may exceed it."""
    if len(costs):
        splits = np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // budget)) + 1
        yield from (
            slice(*bounds) for bounds in pairwise([0, *splits.tolist(), len(costs)])
        )


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's index in ``sorted_values`` and a mask of the targets found."""
    if not len(sorted_values):
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def factorize_column(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's sorted distinct values and each row's index into them."""
    encoded = table.column(name).combine_chunks().dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, inverse[encoded.indices.to_numpy()]


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the integer ``keys``, yielding each key and its batch slices."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([column(batch, key) for key in keys])
            splits = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *splits.tolist(), batch.num_rows]):
                yield tuple(key_values[start].tolist()), batch[start:end]

    for key, group in groupby(iter_chunks(), lambda item: item[0]):
        yield key, (chunk for _, chunk in group)


def collect_lists_by_key(
    table: pa.Table, keys: list[str], lists: list[str]
) -> Iterator[dict]:
    """Group by ``keys`` and collect each column in ``lists`` into one list per group."""
    groups = table.group_by(keys, use_threads=False).aggregate(
        [(name, "list") for name in lists]
    )
    yield {key: groups[key] for key in keys} | {
        name: groups[f"{name}_list"] for name in lists
    }


def grouped_by_batch(
    batches: Iterable[pa.RecordBatch], keys: list[str], lists: list[str]
) -> Iterator[dict]:
    for batch in batches:
        yield from collect_lists_by_key(pa.table(batch), keys, lists)


def each_shard(
    batches: Iterable[pa.RecordBatch], work: Callable, **settings
) -> Iterator[dict]:
    """Apply ``work(table, **settings)`` to each run of consecutive rows with the same ``shard``."""
    for _, chunks in iter_key_groups(batches, "shard"):
        yield from work(pa.Table.from_batches(list(chunks)), **settings)
