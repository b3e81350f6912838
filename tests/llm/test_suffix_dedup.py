import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfpick.llm.plans import read_corpus_table, repeated_string_report
from shelfpick.llm.suffix_dedup import remove_repeated_strings
from shelfpick.llm.suffix_levels import LeveledSuffixIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_test_df,
    generate_text,
    sha256,
    generate_words,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(rows, min_bytes=100):
    """Return each document's ID, byte size, removed spans and retained bytes. Rows must be sorted by ID."""
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (substring := data[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(substring)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                retained,
            )
        )
    return results


def make_edge_case_corpus():
    rng = random.Random(5)
    page_words = generate_words(1, 200)
    passage = generate_text(2, 60)
    line = generate_text(3, 9)
    threshold_text = "".join(rng.choices("ABCDEFGH", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        threshold_text,
        threshold_text[:99],
        f"<{threshold_text[1:]}>",
        threshold_text[:50],
        threshold_text[50:],
        threshold_text * 3,
    ]
    texts += ["a" * 100, "a" * 5000, "la é " * 900, "\0" * 150, "\0" * 99 + "b"]
    texts += [
        replace_random_words(page_words, rng.randint(0, 9), rng) for _ in range(30)
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage[seed:]} {generate_text(-seed, 9)}"
        for seed in range(10, 50)
    ]
    texts += [
        f"{generate_text(seed % 70, 12)}\n{line}\n{generate_text(seed, 12)}"
        for seed in range(100, 300)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "limits", [{}, {"block_bytes": 5000, "shard_bytes": 4000, "batch_size": 64}]
)
def test_spans_match_brute_force(spark, limits, many_partitions):
    rows = make_edge_case_corpus()
    assert collect_sorted_rows(
        remove_repeated_strings(create_test_df(spark, rows), **limits)
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("length", [2, 13])
def test_removes_short_repeated_substrings_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (i - 30, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for i in range(60)
    ]
    result = remove_repeated_strings(
        create_test_df(spark, rows), min_bytes=length, block_bytes=999, batch_size=16
    )
    assert collect_sorted_rows(result) == brute_force_dedup(rows, length)


def test_handles_multi_block_text_duplicate_rows_and_null_ids(spark):
    long_text = (
        np.random.default_rng(0)
        .integers(97, 123, 2_300_000, np.uint8)
        .tobytes()
        .decode()
    )
    short_text = generate_text(1, 50)[:150].encode("ascii", "replace").decode()
    rows = [
        (None, long_text[:200]),
        (5, long_text + "-" + long_text[2_000_000:2_200_000]),
        (7, short_text),
        (7, short_text),
    ]
    result = remove_repeated_strings(create_test_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, *row.removed, len(row.kept)) for row in result
    ) == Counter(
        [
            (None, (0, 200), 0),
            (5, (2_300_001, 2_500_001), 2_300_001),
            (7, 150),
            (7, (0, 150), 0),
        ]
    )


def test_levels_merge_like_a_binary_counter_and_stay_sorted():
    data = np.random.default_rng(1).integers(0, 4, 130_009, np.uint8)
    substrings = [data[start : start + 10].tobytes() for start in range(130_000)]
    first_offsets = {
        substring: start for start, substring in reversed(list(enumerate(substrings)))
    }
    index = LeveledSuffixIndex(data, 10)
    for n_batches, batch in enumerate(np.arange(130_000).reshape(13, -1), 1):
        assert sorted(index.add(batch)) == [
            start for start in batch if first_offsets[substrings[start]] < start
        ]
        assert (
            sum(
                2**height
                for height, level in enumerate(index.levels)
                if level is not None
            )
            == n_batches
        )
    top_level_substrings = [substrings[start] for start in index.levels[-1]]
    assert top_level_substrings == sorted(set(substrings[:80_000]))


def test_empty_input(spark):
    assert remove_repeated_strings(create_test_df(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (i, size, size - len(retained), len(spans), sha256(retained))
        for i, size, spans, retained in brute_force_dedup(rows)
    ]
    assert collect_sorted_rows(repeated_string_report(spark, sample_dir)) == expected
