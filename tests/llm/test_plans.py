import pytest

from shelfpick.llm import plans
from tests.llm.corpus import sha256
from tests.support import add_parquet_file, collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
EXPECTED_RESULTS = {
    plans.near_duplicate_report: (0, 1, True),
    plans.token_file_report: (0, 1, 0x2144DF1C),
    plans.mix_report: (0, 0, 0.0, 0, 0),
    plans.repeated_string_report: (0, 0, 0, sha256("")),
    plans.embedding_duplicate_report: (0, 1, True),
    plans.url_verdicts: ("", "", None, "allow"),
    plans.exact_duplicate_report: (1, 1, True, sha256("")),
    plans.quality_scores: (False, pytest.approx(0.5), 1),
    plans.bpe_round_trip: (0, sha256(""), sha256("")),
}


@pytest.mark.parametrize("plan", EXPECTED_RESULTS, ids=lambda plan: plan.__name__)
def test_plan_handles_nulls_in_all_non_key_columns(spark, at, plan):
    for name, schema in SCHEMAS.items():
        add_parquet_file(at(f"{name}.parquet"), [(1, None, None)], schema)
    assert collect_sorted_rows(plan(spark, at(""))) == [(1, *EXPECTED_RESULTS[plan])]
