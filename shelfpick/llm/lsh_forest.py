"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), using sorting instead of tries.

Each tree sorts all sets by a label of eight MinHashes: four in `root` and four in `branch`. A set's
*region* is the shortest label prefix, no shorter than the root, shared by at most `region_size` sets,
so the depth adapts to local density. Sets with Jaccard similarity 0.75 share a root in at least one of
the 32 trees with probability 1 - 5e-6.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import from_matrix, run_start_offsets, hash_ids

SIGNATURE_SCHEMA = (
    "root array<bigint>, branch array<int>, low_bits bigint, high_bits bigint"
)

_BIT_COLS = ("low_bits", "high_bits")
_N_TREES = 32
_N_LEVELS = 4
_PERMUTATIONS = hash_ids(np.arange(2 * _N_TREES * _N_LEVELS), 2).astype(
    np.uint32
) | np.uint32(1)
_SHINGLES_PER_BATCH = 256
_BATCHES_PER_CHUNK = 30
# One extra bit per branch MinHash is used to estimate similarity. Pairs whose estimate is more than
# _MAX_STD_DEVIATIONS standard deviations below the threshold are pruned.
_SIGNATURE_BITS = _N_TREES * _N_LEVELS
_MAX_STD_DEVIATIONS = 5.5


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    odd_hashes = (shingles >> 32).astype(np.uint32) | np.uint32(1)
    minima = np.full_like(_PERMUTATIONS, 0xFFFFFFFF)
    for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
        np.minimum(
            minima,
            (odd_hashes[start : start + _SHINGLES_PER_BATCH, None] * _PERMUTATIONS).min(
                axis=0
            ),
            out=minima,
        )
    return minima >> 1


def compute_signatures(shingle_sets: list[np.ndarray]) -> dict[str, pa.Array]:
    """Compute the `SIGNATURE_SCHEMA` columns. Labels use each MinHash's low bits, as the high bits are mostly zero."""
    root_hashes, branch_hashes = np.hsplit(
        np.stack(list(map(_min_hashes, shingle_sets))), 2
    )
    bits = np.packbits(branch_hashes >> 8 & 1, axis=1).view(np.int64)
    return {
        "root": from_matrix(root_hashes.astype(np.uint16).view(np.int64)),
        "branch": from_matrix(branch_hashes.astype(np.uint8).view(np.int32)),
        "low_bits": pa.array(bits[:, 0]),
        "high_bits": pa.array(bits[:, 1]),
    }


def _find_regions(
    entries: dict[str, np.ndarray], region_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted entry, count the later entries in its region and flag whether its root bucket is oversized."""
    tree = entries["tree"]
    root = entries["root"]
    branch = entries["branch"].view(np.uint32).astype(np.int64)
    same_root = (tree[1:] == tree[:-1]) & (root[1:] == root[:-1])
    index = np.arange(len(root))
    # If even the full label's bucket is oversized, pair each entry with the next one only.
    n_following = np.append(same_root, False).astype(np.int64)
    for level in reversed(range(_N_LEVELS + 1)):
        same_prefix = same_root & (
            (branch[1:] ^ branch[:-1]) >> 8 * (_N_LEVELS - level) == 0
        )
        bucket_ids = np.concatenate(([0], np.cumsum(~same_prefix)))
        bucket_sizes = np.bincount(bucket_ids)
        is_oversized = bucket_sizes[bucket_ids] > region_size
        n_following = np.where(
            is_oversized, n_following, np.cumsum(bucket_sizes)[bucket_ids] - index - 1
        )
    # Also flag the first and last root buckets, which may extend beyond this chunk.
    return n_following, is_oversized | (bucket_ids == 0) | (
        bucket_ids == bucket_ids[-1]
    )


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], min_percent: int, region_size: int
) -> Iterator[pa.RecordBatch]:
    p_mismatch = (1 - min_percent / 100) / 2
    max_distance = _SIGNATURE_BITS * p_mismatch + _MAX_STD_DEVIATIONS * math.sqrt(
        _SIGNATURE_BITS * p_mismatch * (1 - p_mismatch)
    )
    for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
        entries = {name: chunk[name].to_numpy() for name in chunk.column_names}
        n_following, is_oversized = _find_regions(entries, region_size)
        left_idx = np.repeat(np.arange(len(chunk)), n_following)
        pairs = np.stack(
            (
                left_idx,
                left_idx
                + 1
                + np.arange(len(left_idx))
                - run_start_offsets(n_following)[left_idx],
            )
        )
        distance = sum(
            np.bitwise_count(np.bitwise_xor(*entries[name].view(np.uint64)[pairs]))
            for name in _BIT_COLS
        )
        sizes = entries["n_shingles"][pairs]
        is_candidate = (distance <= max_distance) & (
            100 * sizes.min(axis=0) >= min_percent * sizes.max(axis=0)
        )
        nodes = entries["node"][pairs[:, is_candidate]]
        flagged_nodes = np.unique(entries["node"][is_oversized])
        candidates = [
            nodes.max(axis=0),
            nodes.min(axis=0),
            distance[is_candidate].astype(np.int32),
            is_oversized[left_idx[is_candidate]],
        ]
        self_pairs = [
            flagged_nodes,
            flagged_nodes,
            np.zeros(len(flagged_nodes), np.int32),
            np.ones(len(flagged_nodes), bool),
        ]
        for columns in (candidates, self_pairs):
            yield pa.record_batch(columns, ["node", "partner", "distance", "crowded"])


def find_lsh_neighbours(
    sketches: DataFrame, min_percent: int, region_size: int
) -> DataFrame:
    """Pair each `node` with every smaller candidate `partner` in its regions, along with their estimated `distance`.

    `sketches` must have `node`, `n_shingles` and the signature columns. Root buckets with more than
    `region_size` sets use deeper regions and miss some pairs. Their rows are flagged as `crowded`, and each
    of their sets is also emitted as a self-pair. Entries are range-partitioned, so oversized buckets are
    split across partitions.
    """
    labels = F.posexplode(F.arrays_zip("root", "branch")).alias("tree", "label")
    entries = (
        sketches.select("node", "n_shingles", *_BIT_COLS, labels)
        .select("*", "label.*")
        .drop("label")
    )
    sort_keys = ["root", "tree", "branch", "node"]
    return (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _generate_candidate_pairs,
                min_percent=min_percent,
                region_size=region_size,
            ),
            "node bigint, partner bigint, distance int, crowded boolean",
        )
    )
