from collections import Counter

from pyspark.sql import functions as F

from shelfpick.llm.bloom import build_maybe_duplicate_condition
from shelfpick.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shelfpick.llm.plans import exact_duplicate_report
from shelfpick.llm.plans_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, sha256
from tests.support import assert_matches_sql, collect_sorted_rows

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            LONG_TEXT + ".",
            LONG_TEXT,
            *["hot"] * 300,
            *map(str, range(300)),
        ]
    ),
    (3, "one"),
    (None, "one two three"),
    (None, "only without an id"),
]


def expected_retained_id(text):
    return max(
        (
            i
            for i, other_text in ROWS
            if (other_text or "") == (text or "") and i is not None
        ),
        default=None,
    )


def test_assigns_duplicate_group_to_every_row(spark, at_both_scales):
    group_sizes = Counter(text or "" for _, text in ROWS)
    expected = [
        (
            i,
            expected_retained_id(text),
            group_sizes[text or ""],
            i == expected_retained_id(text),
            sha256(text or ""),
        )
        for i, text in ROWS
    ]
    assert Counter(
        collect_sorted_rows(find_exact_duplicates(create_test_df(spark, ROWS)))
    ) == Counter(expected)


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs = create_test_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated, "doc_id", "text")) == Counter(
        {row for row in ROWS if row[0] == expected_retained_id(row[1])}
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(1_200_000).selectExpr("id", "if(id < 20000, id div 2, id) AS key")
    candidates = df.filter(build_maybe_duplicate_condition(df, F.col("key")))
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 2_000


def test_empty_input(spark):
    assert (
        find_exact_duplicates(create_test_df(spark, [])).collect()
        == drop_exact_duplicates(create_test_df(spark, [])).collect()
        == []
    )


def test_plan_matches_sql(spark, larger_sample_dir):
    assert_matches_sql(
        exact_duplicate_report(spark, larger_sample_dir),
        EXACT_DUPLICATE_GROUPS_SQL,
        larger_sample_dir,
    )
