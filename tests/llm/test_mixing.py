import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from shelfpick.llm.mixing import mix_sources, weights_by_name
from shelfpick.llm.plans import mix_report, read_corpus_table, build_standard_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text
from tests.support import physical_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"
_rng = random.Random(4)
_SOURCES = ["hot"] * 400 + ["Z", "", "é", "🙂", "\uffff", None] * 30 + ["tiny", "a"]
ROWS = [
    *(
        (i, generate_text(i, _rng.randint(1, 60)), source)
        for i, source in enumerate(_SOURCES)
    ),
    *((1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (2000, None, "without words"),
    (2001, generate_text(0, 9000), "one long text"),
    (None, "no id", "hot"),
]


def size(text):
    return len((text or "").encode().split())


def compute_expected_targets(rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += size(text)
    weights, targets = (
        dict(
            zip(
                sorted(source_sizes, key=lambda name: (name is None, name)),
                cycle((5, 2, 1)),
            )
        ),
        {},
    )
    while True:
        rate = (source_sizes.total() - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                name
                for name, weight in weights.items()
                if rate * weight > 3 * source_sizes[name]
            ]
        ):
            return source_sizes, targets | {
                name: rate * weight for name, weight in weights.items()
            }
        targets |= {name: 3 * source_sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def assert_meets_targets(rows, allocation):
    (source_sizes, targets), docs_by_id, allocations_by_source = (
        compute_expected_targets(rows),
        {row[0]: row for row in rows},
        defaultdict(list),
    )
    assert len(allocation) == len(rows)
    for doc_id, n_words, source_size, target, copies in allocation:
        _, text, source = docs_by_id[doc_id]
        assert (n_words, source_size, target) == (
            size(text),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert copies <= 3 and abs(copies - target / max(source_size, 1)) < 1
        allocations_by_source[source].append((n_words, copies))
    for source, source_allocation in allocations_by_source.items():
        assert (
            abs(
                sum(n_words * copies for n_words, copies in source_allocation)
                - targets[source]
            )
            <= max(source_allocation)[0] / 2 + 1e-6
        )


def collect_allocation(docs):
    return collect_sorted_rows(
        build_standard_mix(docs).allocation,
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "copies",
    )


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, at_both_scales
):
    allocation = collect_allocation(create_test_df(spark, ROWS, SCHEMA))
    assert_meets_targets(ROWS, allocation)
    assert (
        collect_allocation(create_test_df(spark, ROWS[::-1], SCHEMA).coalesce(1))
        == allocation
    )


def test_resampled_documents_preserve_all_columns(spark):
    docs = create_test_df(spark, ROWS + ROWS[:50], SCHEMA)
    mix = build_standard_mix(docs)
    expected = Counter()
    for doc, copies in mix.allocation.select("doc", "copies").collect():
        expected[tuple(doc)] += copies
    assert mix.documents().columns == docs.columns
    assert Counter(map(tuple, mix.documents().collect())) == +expected


def test_preference_multiplies_inclusion_odds(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'three short words' AS text", "'only' AS source"
    )
    mix = mix_sources(
        docs,
        weights_by_name({"only": 1}),
        share=0.5,
        preference=F.expr("if(doc_id % 2 = 0, 9, 1)"),
    )
    counts_by_parity = Counter(
        doc_id % 2 for (doc_id,) in mix.documents().select("doc_id").collect()
    )
    assert counts_by_parity.total() == 10_000
    assert counts_by_parity[0] == pytest.approx(7_500, abs=150)


def test_empty_input(spark):
    assert (
        build_standard_mix(create_test_df(spark, [], SCHEMA)).documents().collect()
        == []
    )


def test_plan_meets_targets_without_python_udfs(spark, larger_sample_dir):
    report = mix_report(spark, larger_sample_dir)
    rows = collect_sorted_rows(
        read_corpus_table(spark, larger_sample_dir, "documents"),
        "doc_id",
        "text",
        "source",
    )
    assert_meets_targets(
        rows, collect_sorted_rows(report.where("taken = size * copies").drop("taken"))
    )
    assert not re.search("Python|Arrow|Pandas|RDD", physical_plan(report))
