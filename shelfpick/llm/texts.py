"""Shared text utilities: the word pattern, size-bounded batching and byte buffer conversions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid output column name collisions. Null texts become empty strings."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch at the first row where the total `text` size reaches `n_bytes`."""
    pending, remaining_bytes = [], n_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        first, consumed_bytes = 0, 0
        while (
            last := np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)
        ) < len(end_offsets):
            yield pa.concat_batches([*pending, batch[first : last + 1]])
            pending = []
            remaining_bytes = n_bytes
            first = last + 1
            consumed_bytes = end_offsets[last]
        if first < len(end_offsets):
            pending.append(pa.concat_batches([batch[first:]]))
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if pending:
        yield pa.concat_batches(pending)
    # The Python worker is reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, including the end offset. Assumes no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
