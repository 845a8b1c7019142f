"""Work on Arrow batches of bounded size inside tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_SLICE_SIZE = 1 << 20

BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(rows: DataFrame, step: BatchTransform, schema: str) -> DataFrame:
    """``mapInArrow``, with workers that also look for this package where the application found it."""
    environment = rows.sparkSession.sparkContext.environment
    package_parent = str(Path(__file__).resolve().parents[2])
    folders = [
        folder
        for folder in environment.get("PYTHONPATH", "").split(os.pathsep)
        if folder
    ]
    if package_parent not in folders:
        environment["PYTHONPATH"] = os.pathsep.join([*folders, package_parent])
    return rows.mapInArrow(step, schema)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Just ``doc_id`` and ``text``, in the types that the batch steps expect."""
    return documents.selectExpr("bigint(doc_id)", "string(text)")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes or list items of ``column``. No row is cut."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_of_row = (
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        )
        starts = np.flatnonzero(np.diff(slice_of_row, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum(np.insert(lengths, 0, 0)), pa.int32()), values
    )


def to_little_endian_bytes(ids: pa.ListArray, id_bytes: int = 4) -> pa.BinaryArray:
    """Each list of token ids as unsigned little-endian integers of ``id_bytes`` bytes."""
    offsets = ids.offsets.to_numpy()
    return build_binary_array(
        (offsets - offsets[0]) * id_bytes,
        ids.flatten().to_numpy().astype(f"<u{id_bytes}"),
    )


def build_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` between each two ``bounds``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``binaries_of``, for strings or binaries without nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return bounds - bounds[0], np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
