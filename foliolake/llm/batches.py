"""Apply vectorised functions to a column in size-bounded Arrow slices, with array helpers."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliolake.schemas import Schema, to_ddl

# Intermediate arrays are dozens of times the text size, so slices are much smaller than batches.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096
# Several copies of each batch are held off-heap, outside Spark's memory accounting.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def with_arrow_columns(
    df: DataFrame,
    input_col: str,
    batch_fn: BatchFunction,
    new_columns: Schema,
    keep_input: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``new_columns`` by applying ``batch_fn`` to slices of ``input_col``, without a shuffle.

    Other columns pass through unless replaced by a new column of the same name. Spark cannot prune
    columns through Python, so select the required ones first. Values are never split: a value
    larger than ``slice_bytes`` produces an oversized slice. Sets a small Arrow batch size on the
    session if none is configured.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        df.sparkSession.conf.set(*_ARROW_BATCH_BYTES_CONF)
    in_cols = [name.lower() for name in df.columns]
    in_idx = in_cols.index(input_col.lower())
    dropped = {name.lower() for name in new_columns} | (
        set() if keep_input else {in_cols[in_idx]}
    )
    passthrough = [i for i, name in enumerate(in_cols) if name not in dropped]
    new_fields = StructType.fromDDL(to_ddl(new_columns))
    schema = StructType([*(df.schema[i] for i in passthrough), *new_fields])
    names = schema.names
    types = to_arrow_schema(new_fields).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, in_idx, slice_bytes):
                results = zip(batch_fn(chunk[in_idx]), types, strict=True)
                arrays = [
                    *(chunk[i] for i in passthrough),
                    *(_to_arrow_array(*r) for r in results),
                ]
                yield pa.record_batch(arrays, names=names)

    # Use positional column names, since Spark would parse a dot in a name as a nested field.
    return df.toDF(*(f"_{i}" for i in range(len(in_cols)))).mapInArrow(
        process_batches, schema
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` as a zero-copy binary array. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _split_batch(
    batch: pa.RecordBatch, col_idx: int, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    n_rows = batch.num_rows
    if n_rows > SLICE_ROWS or n_rows > 1 and batch[col_idx].nbytes > slice_bytes:
        yield from _split_batch(batch[: n_rows // 2], col_idx, slice_bytes)
        yield from _split_batch(batch[n_rows // 2 :], col_idx, slice_bytes)
    elif n_rows:
        yield batch


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
