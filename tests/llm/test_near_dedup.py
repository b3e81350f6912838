import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from shelfpick.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from shelfpick.llm.plans import near_duplicate_report
from shelfpick.llm.plans_sql import NEAR_DUPLICATE_GROUPS_SQL
from shelfpick.llm.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_test_df,
    generate_text,
    find_connected_components,
    generate_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_dedup(texts):
    shingles_by_doc = list(map(shingles, texts))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingles_by_doc), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
    ]
    component_ids = find_connected_components(range(len(shingles_by_doc)), edges)
    return [
        (i, len(doc_shingles), component_ids[i], component_ids[i] == i)
        for i, doc_shingles in enumerate(shingles_by_doc)
    ]


def make_edge_case_corpus():
    """Generate pairs at the Jaccard threshold, a long chain, variants of an omitted page, and boilerplate-heavy texts."""
    rng = random.Random(1)
    chain_words = generate_words(1, 400)
    page_words = generate_words(2, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["the same five words again and again"] * 50,
    ]
    for seed in range(100, 140):
        words = generate_words(seed, 44)
        texts += [" ".join(words), " ".join(words[: 34 - seed % 2])]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    texts += [
        replace_random_words(page_words, rng.randint(1, 3), rng) for _ in range(450)
    ]
    texts += [
        f"{generate_text(3, 40)} {generate_text(1000 + seed, rng.randint(3, 25))}"
        for seed in range(200)
    ]
    rng.shuffle(texts)
    return texts


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e",
        "a b c d e f",
        "a " * 50,
        "\va\fb É é c d e ",
    ]
    assert list(map(len, shingle_sets(pa.array(texts), 5))) == [
        len(shingles(text)) for text in texts
    ]


def test_groups_match_brute_force(spark, at_both_scales, many_partitions):
    texts = make_edge_case_corpus()
    assert collect_sorted_rows(
        find_near_duplicates(create_test_df(spark, enumerate(texts)))
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("region_size", [1, 10_000])
def test_forest_only_and_exact_only_search_match_brute_force(spark, region_size):
    texts = make_edge_case_corpus()[:400]
    assert collect_sorted_rows(
        find_near_duplicates(
            create_test_df(spark, enumerate(texts)), region_size=region_size
        )
    ) == brute_force_dedup(texts)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = generate_text(5, 100_000)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (9, "a b"),
        (9, "a b"),
        (None, "A  B"),
        (None, "alone"),
        (1, None),
    ]
    rows.append((2, long_text[: len(long_text) // 2] + generate_text(6, 50_000)))
    docs = create_test_df(spark, rows)
    expected = [
        (row[0], component_id, row[0] == component_id)
        for row, component_id in zip(rows, (3, 3, 9, 9, 9, None, 1, 2))
    ]
    assert Counter(
        collect_sorted_rows(
            find_near_duplicates(docs), "doc_id", "component_id", "kept"
        )
    ) == Counter(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated, "doc_id", "text")) == Counter(
        rows[1:]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_test_df(spark, [])).collect() == []


def test_plan_matches_sql(spark, larger_sample_dir):
    assert_matches_sql(
        near_duplicate_report(spark, larger_sample_dir),
        NEAR_DUPLICATE_GROUPS_SQL,
        larger_sample_dir,
    )
