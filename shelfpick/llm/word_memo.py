"""Word-level token caching, which avoids re-tokenizing frequent words at every occurrence."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfpick.llm.texts import from_byte_buffer, to_byte_buffer

# Texts are only split next to these characters, so added tokens must not contain any of them.
SPLIT_CHARS = " \n.,;:!?"

_WORDS_PER_BATCH = 1024


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where texts can be split without changing the output of a byte-level tokenizer.

    Splits occur after runs of visible characters, on both sides of a single line feed, and between a
    lowercase ASCII letter and a punctuation mark. Only ASCII and U+00C0 to U+07FF can be recognized as
    visible. Other words are left unsplit, which is slower but produces the same tokens.
    """
    ascii_visible = (data > 0x20) & (data < 0x7F)
    two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    line_feed = data == 0x0A
    punctuation = np.logical_or.reduce(
        [data[1:] == byte for byte in SPLIT_CHARS.strip().encode()]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == 0x20) | line_feed[2:]) & (
        ascii_visible[1:-1] | two_byte_lead[:-2]
    )
    is_boundary[1:-1] |= (
        is_boundary[:-2] & line_feed[:-1] & (ascii_visible[1:] | two_byte_lead[1:])
    )
    is_boundary[1:-1] |= punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordTokenCache:
    """Encodes texts with a byte-level BPE tokenizer and caches the token ids of up to `capacity` words."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 500_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._packed_ids: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        packed_ids, byte_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        token_offsets = byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(token_offsets, pa.int32()), packed_ids.view(np.int32)
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._packed_ids) > self._capacity:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._packed_ids) - self._capacity * 3 // 4):
                self._packed_ids.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._packed_ids.get, words))
        cache_misses = (index for index, ids in enumerate(packed_ids) if ids is None)
        while batch := list(islice(cache_misses, _WORDS_PER_BATCH)):
            for index, ids in zip(
                batch, self._encode_words([words[index].decode() for index in batch])
            ):
                packed_ids[index] = self._packed_ids[words[index]] = array(
                    "i", ids
                ).tobytes()
        return pa.array(packed_ids, pa.large_binary())


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], object], tokenizer: str
) -> Callable[[], object]:
    """Return a getter that lazily calls `build(tokenizer)` and shares the result across a Python worker's tasks."""
    broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def get_or_build():
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["tokenizer"])
        return broadcast.value["built"]

    return get_or_build
