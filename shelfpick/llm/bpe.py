"""Byte-level BPE encoding and decoding. The encoder uses a priority queue of merges over a linked list of symbols."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from shelfpick.functions.arrays import flatten_lists, list_lengths
from shelfpick.llm.texts import (
    from_byte_buffer,
    select_id_and_text,
    to_byte_buffer,
    rebatch_by_bytes,
)
from shelfpick.llm.word_memo import SPLIT_CHARS, WordTokenCache, cache_per_worker

# The byte-level pre-tokenization regex. Merges never cross pre-token boundaries.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MERGED_SENTINEL = -1

BATCH_BYTES = 1 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON file on the driver. Raises `ValueError` unless it is plain byte-level BPE."""
    content = Path(path).read_text(encoding="utf-8")
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(SPLIT_CHARS) & set(token["content"])
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return content


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onward, in order."""
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped_bytes = sorted(set(range(0x100)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }


class BytePairCodec:
    """Byte-level BPE encoder and decoder built from the contents of a tokenizer JSON file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocabulary = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._byte_ids = [
            vocabulary[character]
            for character in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_token_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = regex.compile(f"({added_token_pattern or '(?!)'})").split
        self._find_pieces = regex.compile(_PRETOKENIZE_PATTERN).findall
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._strings = pa.array(
            [id_to_bytes.get(index, b"") for index in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize `text`, deferring to `tokenizers` for newer Unicode characters, which regex engines classify differently."""
        if text.isprintable() or "Cn" not in map(unicodedata.category, text):
            return self._find_pieces(text)
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]

    def _merge(self, pre_token: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, until no merge applies. Runs in O(n log n).

        A merge overwrites the left symbol and unlinks the right one. Stale queue entries are deleted lazily:
        they are skipped when popped because their pair no longer matches.
        """
        get_rank = self._ranks.get
        merges = self._merges
        byte_ids = self._byte_ids
        symbols = [byte_ids[byte] for byte in pre_token]
        queue = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(queue)
        # A single trailing sentinel terminates both ends of the list, since it is also at index -1.
        symbols.append(_MERGED_SENTINEL)
        prev_pos = list(range(-1, len(pre_token)))
        next_pos = list(range(1, len(pre_token) + 2))
        while queue:
            rank, pos = heappop(queue)
            left, right, merged = merges[rank]
            if symbols[pos] != left or symbols[right_pos := next_pos[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _MERGED_SENTINEL
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor] = pos
            if (rank := get_rank((symbols[prev_pos[pos]], merged))) is not None:
                heappush(queue, (rank, prev_pos[pos]))
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]

    def encode(self, text: str) -> list[int]:
        """Encode `text` as token ids. Added tokens in the text map to their own ids; no special tokens are inserted."""
        ids = []
        for part in self._split_at_added(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for pre_token in self._pieces(part):
                    ids += self._merge(pre_token.encode())
        return ids

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to a string. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        ids = flatten_lists(id_lists)
        unknown_id = len(self._strings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, offsets = to_byte_buffer(self._strings.take(lookup_ids))
        texts = from_byte_buffer(
            data, offsets[np.concatenate(([0], np.cumsum(list_lengths(id_lists))))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _build_codec_and_cache(content: str) -> tuple[BytePairCodec, WordTokenCache]:
    codec = BytePairCodec(content)
    return codec, WordTokenCache(lambda words: map(codec.encode, words))


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document into `doc_id` and `ids`, adding the round-trip `decoded` text if `with_decoded` is set.

    Runs as a single map stage with one output row per input row, including duplicates and rows with a null id.
    Null or empty text gives an empty array. Nothing is truncated or padded, and other columns are ignored.
    """
    get_codec_and_cache = cache_per_worker(
        docs.sparkSession, _build_codec_and_cache, read_tokenizer(tokenizer_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            codec, token_cache = get_codec_and_cache()
            encoded = {
                "doc_id": batch["doc_id"],
                "ids": token_cache.encode(batch["text"]),
            }
            yield pa.record_batch(
                encoded | {"decoded": codec.decode(encoded["ids"])}
                if with_decoded
                else encoded
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`, including added tokens. Null or empty `ids` give an empty string."""
    get_codec = cache_per_worker(
        encoded_docs.sparkSession, BytePairCodec, read_tokenizer(tokenizer_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    return encoded_docs.selectExpr("CAST(doc_id AS bigint)", "ids").mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )
