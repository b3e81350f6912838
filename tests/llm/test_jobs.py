"""Test the corpus jobs through their CLI."""

from pathlib import Path

import pytest

from shelfpick import cli
from shelfpick.llm.__main__ import PARSER
from shelfpick.llm.token_files import read_token_files
from tests.llm.corpus import generate_text
from tests.support import add_parquet_file, collect_sorted_rows

TEXT = generate_text(1, 200)
DOCS = [(1, TEXT, "web"), (2, TEXT, "web"), (3, TEXT + " more", "books")]


@pytest.fixture
def run(spark, at):
    add_parquet_file(at("docs"), DOCS, "doc_id bigint, text string, source string")
    add_parquet_file(at("labels"), [(1, 1)], "doc_id bigint, quality int")
    add_parquet_file(
        at("vectors"),
        [(1, [1.0, 0.0]), (2, [1.0, 0.0])],
        "vec_id bigint, embedding array<float>",
    )
    # The pages and the chat turn are synthetic.
    add_parquet_file(
        at("pages"),
        [(1, "http://a.example/ads/1"), (2, "http://a.example/")],
        "page_id bigint, url string",
    )
    add_parquet_file(
        at("turns"),
        [(7, 0, "user", "hello")],
        "conv_id bigint, turn int, role string, text string",
    )
    Path(at("rules")).write_text("verdict,host,path\nblock,example,/ads/\n")
    Path(at("weights")).write_text('{"books": 1}')

    def run_job(command, *inputs):
        cli.main(
            [
                *command.split(),
                *(f"--{name}-path={at(name)}" for name in (*inputs, "output")),
            ],
            spark,
            PARSER,
        )
        return at("output")

    return run_job


@pytest.mark.parametrize(
    ("command", "inputs", "columns", "expected"),
    [
        (
            "filter-quality --min-score 0.4",
            ["docs", "labels"],
            ["doc_id"],
            [(1,), (2,), (3,)],
        ),
        (
            "judge-pages",
            ["pages", "rules"],
            ["page_id", "verdict"],
            [(1, "block"), (2, "allow")],
        ),
        ("dedup-exact", ["docs"], ["doc_id"], [(2,), (3,)]),
        ("dedup-near", ["docs"], ["doc_id"], [(1,)]),
        (
            "cut-repeats",
            ["docs"],
            ["doc_id", "kept"],
            [(1, TEXT.encode()), (2, b""), (3, b" more")],
        ),
        ("group-embeddings", ["vectors"], ["vec_id", "kept"], [(1, True), (2, False)]),
        ("mix --max-copies 2", ["docs", "weights"], ["doc_id"], [(3,), (3,)]),
        (
            "format-chats",
            ["turns"],
            ["conv_id", "valid", "complete"],
            [(7, True, False)],
        ),
    ],
)
def test_job_writes_expected_output(spark, run, command, inputs, columns, expected):
    assert (
        collect_sorted_rows(spark.read.parquet(run(command, *inputs)), *columns)
        == expected
    )


def test_encode_does_not_overwrite_existing_output(spark, run, tokenizer_path, ids_of):
    output_path = run(f"encode --tokenizer-path {tokenizer_path}", "docs")
    with pytest.raises(FileExistsError):
        run(f"encode --tokenizer-path {tokenizer_path}", "docs")
    assert dict(spark.read.parquet(output_path).collect()) == {
        doc_id: ids_of(text) for doc_id, text, _ in DOCS
    }


def test_write_tokens_produces_expected_token_counts(
    spark, run, tokenizer_path, ids_of
):
    result = read_token_files(
        spark, run(f"write-tokens --tokenizer-path {tokenizer_path}", "docs")
    )
    assert collect_sorted_rows(result, "doc_id", "n_tokens") == [
        (doc_id, len(ids_of(text)) + 1) for doc_id, text, _ in DOCS
    ]
