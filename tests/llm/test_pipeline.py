from collections import Counter

import pytest

import corpus_pipeline
from shelfpick.llm.plans import read_corpus_table
from shelfpick.sources.scratch import materialize
from tests.llm.corpus import create_test_df, generate_text
from tests.support import add_parquet_file, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"
CLEAN_DOCS = [
    (i, generate_text(i, 1 + 3 * i), ["a", "b", None][i % 3]) for i in range(90)
]
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(i, 20 + i).upper().replace(" ", "!! "), "a")
    for i in range(30)
]
EXACT_COPY = (200, *CLEAN_DOCS[50][1:])
NEAR_COPY = (201, CLEAN_DOCS[60][1] + " more", "b")
EDGE_CASE_DOCS = [
    (202, None, "a"),
    (203, "", "b"),
    (None, generate_text(-500, 40), "a"),
    CLEAN_DOCS[70],
]


@pytest.fixture
def data_dir(at):
    labels = [
        (row[0], int(row not in LOW_QUALITY_DOCS))
        for row in [*CLEAN_DOCS[::2], *LOW_QUALITY_DOCS[::2], *EDGE_CASE_DOCS[:2]]
    ]
    add_parquet_file(at("labels.parquet"), labels, "doc_id bigint, quality int")
    return at("")


def test_each_stage_transforms_previous_stage_output(spark, data_dir, ids_of):
    docs = create_test_df(
        spark,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, EXACT_COPY, NEAR_COPY, *EDGE_CASE_DOCS],
        SCHEMA,
    )
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir), name))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in output.collect()) for output in outputs
    )
    assert raw - filtered == Counter(row[0] for row in LOW_QUALITY_DOCS)
    assert filtered - exact_deduped == Counter([50, 70, 202])
    assert exact_deduped - near_deduped == Counter([201])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) in (2, 3)
    assert encoded == mixed
    texts_by_id = dict(collect_sorted_rows(outputs[-2], "doc_id", "text"))
    assert all(
        row.ids == ids_of(texts_by_id[row.doc_id]) for row in outputs[-1].collect()
    )


def test_empty_input(spark, data_dir, at):
    add_parquet_file(at("documents.parquet"), [], SCHEMA)
    corpus_pipeline.main([data_dir, at("encoded")], spark)
    assert spark.read.parquet(at("encoded")).collect() == []


def test_removes_low_quality_docs_and_duplicates_from_sample_data(spark, sample_dir):
    encoded = corpus_pipeline.run(spark, sample_dir)
    assert (
        encoded.join(read_corpus_table(spark, sample_dir, "labels"), "doc_id")
        .filter("quality = 0")
        .isEmpty()
    )
    n_docs, n_texts = encoded.selectExpr(
        "count(DISTINCT doc_id)", "count(DISTINCT decoded_sha256)"
    ).first()
    assert n_docs == n_texts > 50
