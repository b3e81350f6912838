"""Binary token files for training: one concatenated id array per file, with Elias-Fano document boundaries.

File layout (little-endian):

    header       40 bytes, see `_HEADER_FORMAT`
    ids          uint16, or uint32 if the vocabulary requires it; can be memory-mapped
    boundaries   Elias-Fano: each document's start offset in the ids, plus the final end offset
    doc ids      Elias-Fano: each document id minus the file's first document id
    a line feed

Each task writes one range partition of the documents as one or more files. `_index.json` stores the
global token offset of each partition, and each file's header stores its offset within the partition.
File names are assigned by Spark's text writer, so they end in `.txt`.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfpick.llm import elias_fano
from shelfpick.llm.bpe import BATCH_BYTES, read_tokenizer
from shelfpick.llm.texts import from_byte_buffer, select_id_and_text, rebatch_by_bytes
from shelfpick.llm.word_memo import WordTokenCache, cache_per_worker
from shelfpick.sources.files import publishing, read_text, write_text

_MAGIC = b"TOKENEF1"
# Magic, bytes per token id, partition id, token offset within the partition, token count, first document id.
_HEADER_FORMAT = "<8sIIQQq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_FILENAME = "_index.json"
_DOCS_PER_BATCH = 512
_WORD_CACHE_SIZE = 650_000


class TokenFile:
    """Random-access reader for the documents in a token file, given as bytes or a memory map."""

    def __init__(self, content):
        content = memoryview(content)
        header = struct.unpack_from(_HEADER_FORMAT, content)
        (
            magic,
            id_bytes,
            self.range_no,
            self.start_in_range,
            n_ids,
            self._first_doc_id,
        ) = header
        if magic != _MAGIC:
            raise ValueError("not a token file")
        self.ids = np.frombuffer(content, f"<u{id_bytes}", n_ids, _HEADER_BYTES)
        footer = content[_HEADER_BYTES + self.ids.nbytes :]
        self.boundaries = elias_fano.EliasFano(footer)
        self._doc_ids = elias_fano.EliasFano(footer[self.boundaries.n_bytes :])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index`."""
        start, end = self.boundaries.values(index, index + 2)
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        """Return the document ids, with nulls last."""
        non_null_ids = pa.array(
            self._doc_ids.values().view(np.int64) + np.int64(self._first_doc_id)
        )
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(len(self) - len(non_null_ids), pa.int64())]
        )


def _serialize_token_file(
    range_no: int, start: int, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray
) -> bytes:
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, ids.itemsize, range_no, start, len(ids), first_doc_id
    )
    boundaries = elias_fano.encode(np.concatenate(([0], np.cumsum(lengths))))
    return b"".join(
        (
            header,
            ids.data,
            boundaries,
            elias_fano.encode((doc_ids - first_doc_id).view(np.uint64)),
        )
    )


def _build_tokenizer_cache(content: str) -> WordTokenCache:
    # Disable tokenizer parallelism by default, since each task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return WordTokenCache(encode_words, _WORD_CACHE_SIZE)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    ids_per_file: int = 8 << 20,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the ids in ascending `doc_id` order.

    The output directory `path` is published atomically and must not already exist. Files roll over at a
    document boundary after about `ids_per_file` ids. The texts are shuffled once, before tokenization.

    A null or empty text is encoded as just `end_id`. Null `doc_id`s sort last. Rows with duplicate ids
    are all written, ordered by text hash. Empty input produces no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    id_dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    get_cache = cache_per_worker(spark, _build_tokenizer_cache, tokenizer_json)

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        token_lists = get_cache().encode(batch["text"])
        offsets = token_lists.offsets.to_numpy()
        ids = np.insert(
            token_lists.values.to_numpy().astype(id_dtype), offsets[1:], end_id
        )
        return batch["doc_id"].drop_null().to_numpy(), np.diff(offsets) + 1, ids

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_iter = rebatch_by_bytes(batches, min(BATCH_BYTES, ids_per_file))
        start = 0
        end = 0
        pending = []
        next_batch = next(batch_iter, None)
        while (batch := next_batch) is not None:
            next_batch = next(batch_iter, None)
            range_no = batch["range_no"][0].as_py()
            pending.append(encode_batch(batch))
            end += len(pending[-1][-1])
            if next_batch is None or end - start >= ids_per_file:
                content = _serialize_token_file(
                    range_no, start, *map(np.concatenate, zip(*pending))
                )
                start, pending = end, []
                row = {
                    "range_no": range_no,
                    "end": end,
                    "last": next_batch is None,
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist([row])

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = sorted_docs.withColumn("range_no", F.spark_partition_id()).mapInArrow(
        serialize_partition, "range_no bigint, end bigint, last boolean, content binary"
    )
    observation = Observation()
    files = files.observe(
        observation,
        F.collect_set(F.when(F.col("last"), F.array("range_no", "end"))).alias("sizes"),
    )
    with publishing(spark, path) as staging_path:
        # The text writer passes bytes through unchanged, so binary files get Spark's file systems and safe retries.
        writer = files.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.mode("append").text(staging_path, compression="none")
        sizes = dict(sorted(observation.get["sizes"]))
        write_text(
            spark,
            f"{staging_path}/{_INDEX_FILENAME}",
            json.dumps(dict(zip(sizes, accumulate(sizes.values(), initial=0)))),
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `packed_ids`.

    Token ids are packed as little-endian uint32, regardless of their width on disk.
    """
    partition_offsets = json.loads(read_text(spark, f"{path}/{_INDEX_FILENAME}"))

    def parse_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            TokenFile(content.as_buffer())
            for batch in batches
            for content in batch["content"]
        ):
            doc_ids = file.doc_ids()
            file_offset = partition_offsets[str(file.range_no)] + file.start_in_range
            for start in range(0, len(file), _DOCS_PER_BATCH):
                stop = min(start + _DOCS_PER_BATCH, len(file))
                bounds = file.boundaries.values(start, stop + 1).view(np.int64)
                ids = file.ids[bounds[0] : bounds[-1]].astype("<u4")
                packed_ids = from_byte_buffer(ids, 4 * (bounds - bounds[0])).cast(
                    pa.binary()
                )
                yield pa.record_batch(
                    [
                        doc_ids[start:stop],
                        file_offset + bounds[:-1],
                        np.diff(bounds),
                        packed_ids,
                    ],
                    ["doc_id", "start", "n_tokens", "packed_ids"],
                )

    contents = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("content")
    )
    return contents.mapInArrow(
        parse_documents,
        "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary",
    )
