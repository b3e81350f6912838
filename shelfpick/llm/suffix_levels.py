"""An incremental suffix array index for duplicate detection, using the logarithmic method (Bentley and Saxe, 1980)."""

from __future__ import annotations

import numpy as np

_SUFFIXES_PER_BATCH = 1 << 15


class LeveledSuffixIndex:
    """Indexes the suffixes of a buffer in batches, sorted by their first `prefix_length` bytes.

    `levels[k]` is None or the suffix array of 2 ** k batches. A suffix therefore takes part in a
    logarithmic number of merges, and a new batch is scanned against a logarithmic number of arrays.
    """

    def __init__(self, data: np.ndarray, prefix_length: int):
        self._strings = np.ndarray(
            max(0, len(data) - prefix_length + 1), f"S{prefix_length}", data, strides=1
        )
        self.levels: list[np.ndarray | None] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch of ascending positions and return those that duplicate an earlier string in the batch or index."""
        suffixes = positions[np.argsort(self._strings[positions], kind="stable")]
        strings = self._strings[suffixes]
        is_duplicate = np.concatenate(([False], strings[1:] == strings[:-1]))
        for level in self.levels:
            if level is not None:
                is_duplicate |= self._merge_scan(suffixes, level)[1]
        self._carry(suffixes[~is_duplicate])
        return suffixes[is_duplicate]

    def _carry(self, suffixes: np.ndarray) -> None:
        """Insert `suffixes`, merging occupied levels into the first empty one like a carry in a binary counter."""
        for level_idx, level in enumerate(self.levels):
            if level is None:
                self.levels[level_idx] = suffixes
                return
            suffixes, self.levels[level_idx] = (
                np.insert(level, self._merge_scan(suffixes, level)[0], suffixes),
                None,
            )
        self.levels.append(suffixes)

    def _merge_scan(
        self, suffixes: np.ndarray, level: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan two suffix arrays, returning each suffix's insertion index in `level` and whether it has a match there."""
        ranks = np.full(len(suffixes), len(level))
        matched = np.zeros(len(suffixes), bool)
        suffix_pos = level_pos = 0
        while suffix_pos < len(suffixes) and level_pos < len(level):
            suffix_keys = self._strings[
                suffixes[suffix_pos : suffix_pos + _SUFFIXES_PER_BATCH]
            ]
            level_keys = self._strings[
                level[level_pos : level_pos + _SUFFIXES_PER_BATCH]
            ]
            probe_keys = suffix_keys[
                : np.searchsorted(suffix_keys, level_keys[-1:], "right")[0]
            ]
            insert_idx = np.searchsorted(level_keys, probe_keys)
            out_slice = slice(suffix_pos, suffix_pos + len(probe_keys))
            ranks[out_slice], matched[out_slice] = (
                level_pos + insert_idx,
                level_keys[insert_idx] == probe_keys,
            )
            suffix_pos = out_slice.stop
            level_pos = level_pos + (
                insert_idx[-1]
                if len(probe_keys) == len(suffix_keys)
                else len(level_keys)
            )
        return ranks, matched
