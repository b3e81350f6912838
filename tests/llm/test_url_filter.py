import random
import re
from collections import Counter

from shelfpick.llm.plans import URL_RULES, url_verdicts
from shelfpick.llm.plans_sql import URL_VERDICTS_SQL
from shelfpick.llm.url_filter import RULES_SCHEMA, apply_url_rules
from shelfpick.session import create_local_df
from tests.llm.corpus import create_test_df
from tests.support import assert_matches_sql, physical_plan, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string"


def run_url_filter(spark, pages, rules, **options):
    with_conflicting_columns = create_test_df(spark, pages, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS path", "3 AS rule", "4 AS row_no"
    )
    return collect_sorted_rows(
        apply_url_rules(
            with_conflicting_columns,
            create_local_df(spark, rules, RULES_SCHEMA),
            **options,
        )
    )


def test_edge_case_urls(spark):
    # The URLs are synthetic.
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        (
            "HTTP://Example.COM/en/A#b?c",
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://www.example.com/de/", "www.example.com", "/de/", "com/", "allow"),
        ("http://É.net/fr/\n?u=http://b.org", "É.net", "/fr/\n", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        (
            "http://net/es/" + "x" * 100_000,
            "net",
            "/es/" + "x" * 100_000,
            "net/es/",
            "block",
        ),
    ]
    pages = [(i, case[0]) for i, case in enumerate(cases)]
    assert sorted(run_url_filter(spark, pages, URL_RULES)) == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def test_nested_rules_with_host_skew_match_brute_force(spark, many_partitions):
    rng = random.Random(7)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(600)
    ]
    host_path_pairs = [
        *(generate_host_and_path() for _ in range(600)),
        *[("a.b", "/xy")] * 400,
        ("c", "/"),
    ]
    pages = [(i % 900 or None, *pair) for i, pair in enumerate(host_path_pairs)] * 2

    def compute_expected_verdict(host, path):
        matching_rules = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules)[:0:-1] if matching_rules else (None, "block")

    invalid_rules = [("block", None, "/"), (None, "c", "/"), ("maybe", "c", "/")]
    result = run_url_filter(
        spark,
        [(i, f"x://{host}{path}") for i, host, path in pages],
        rules + invalid_rules,
        default="block",
    )
    assert Counter(result) == Counter(
        (*page, *compute_expected_verdict(*page[1:])) for page in pages
    )


def test_handles_empty_input_empty_rules_and_null_rule_path(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, [(1, "x://a")], []) == [(1, "a", "", None, "allow")]
    assert run_url_filter(spark, [(1, "x://a")], [("block", "A", None)]) == [
        (1, "a", "", "a", "block")
    ]


def test_plan_matches_sql_without_python_udfs(spark, larger_sample_dir):
    verdicts = url_verdicts(spark, larger_sample_dir)
    assert_matches_sql(verdicts, URL_VERDICTS_SQL, larger_sample_dir)
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop", physical_plan(verdicts))
