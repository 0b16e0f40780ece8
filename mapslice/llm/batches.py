"""Utilities for processing a task's Arrow batches in bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from mapslice.kernels.arrays import offsets

CHUNK_BYTES = 2 << 20
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def use_small_batches(spark: SparkSession) -> None:
    """Configure batch sizes for rows that hold whole documents, without overriding existing session settings."""
    for name, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    bounds = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_text_rows(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices whose combined text is small enough to split into words in memory."""
    return chunk_by_size(
        sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns),
        CHUNK_BYTES,
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column using :func:`chunk_text_rows`."""
    for batch in batches:
        for chunk in chunk_text_rows(batch["text"]):
            yield batch[chunk]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF over text columns, called on chunks of rows with nulls as empty strings."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(pa.StructArray.flatten, batches):
            for chunk in chunk_text_rows(*columns):
                yield func(*(texts[chunk].fill_null("") for texts in columns))

    return lambda *columns: arrow_udf(apply_in_chunks, return_type)(struct(*columns))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by an integer ``key`` so no group is split, yielding each batch with its group slices.

    The caller must ensure that each group fits in memory.
    """
    buffered: list[pa.RecordBatch] = []

    def concat_with_group_slices(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[slice]]:
        combined = pa.concat_batches(parts)
        keys = combined[key].to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        return combined, [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]

    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield concat_with_group_slices([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield concat_with_group_slices(buffered)


def gather_lists(lists: pa.Array, indices: pa.Array, counts: np.ndarray) -> pa.Array:
    """Take ``lists`` at ``indices`` and concatenate them per segment, where ``counts`` gives the segment lengths."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.take(offsets(counts)), selected.values
    )


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with lengths ``counts``. Empty segments sum to 0."""
    return np.diff(offsets(values)[offsets(counts)])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the zero-copy inverse of :func:`to_utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
