"""Helpers for processing Arrow batches of text with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from flowmart.llm.columns import whole_text

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size() -> None:
    """Limit Arrow batches to 8 MiB, unless the session already configures a size.

    Each batch is copied several times off-heap on the round trip to Python. At Spark's default
    size, these copies would use hundreds of megabytes per task for full texts.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, 8 << 20)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null texts, and their start offsets plus the final end offset."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield slices that split a batch into chunks of whole texts. A text over `max_bytes` gets its own chunk."""
    _, offsets = utf8_buffers(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[..., pa.Array],
    result_type: DataType | str,
    *texts: Column | str,
    max_bytes: int,
    max_rows: int = 10_000,
) -> Column:
    """Apply `func` to text columns as an Arrow UDF, splitting each batch by `chunk_slices` of the first column."""

    def apply(*batch: pa.Array) -> pa.Array:
        slices = chunk_slices(batch[0], max_bytes, max_rows)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in batch)) for row_slice in slices]
        )

    set_default_arrow_batch_size()
    return arrow_udf(apply, result_type)(*map(whole_text, texts))
