"""CLI tests, covering the pipeline from a raw export to served responses."""

import json
from datetime import datetime

import pytest

from shelfpick import cli
from shelfpick.sources.tables import REQUEST_MESSAGES_SCHEMA
from shelfpick.sources.versions import read_current_version
from shelfpick.streaming.serving import read_responses
from tests.support import add_parquet_file, add_text_file


@pytest.mark.parametrize(
    "command",
    [[], *([job.__name__.replace("_", "-")] for job in cli.JOBS)],
    ids=" ".join,
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert capsys.readouterr().out.startswith("usage: shelfpick")


def test_end_to_end_from_export_to_responses(spark, at, capsys):
    def run_cli(command, **paths):
        flags = [
            f"--{name.replace('_', '-')}={at(directory)}"
            for name, directory in paths.items()
        ]
        cli.main([*command.split(), *flags], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    ratings = {1: 5, 2: 3, 3: 1}
    interactions = [
        {"user_id": user, "book_id": book, "is_read": True, "rating": ratings[book]}
        for user in "ab"
        for book in ratings
    ]
    add_text_file(at("export"), map(json.dumps, interactions * 10))
    paths = {
        "export_path": "export",
        "id_map_path": "map",
        "quarantine_path": "quarantine",
    }
    run_cli("build-id-map", **paths)
    trials = run_cli(
        "tune-model --ranks 1 --max-iters 3 --reg-params 0.01 2",
        model_path="model",
        **paths,
    )
    assert [
        (trial["reg_param"], trial["cold_start"])
        for trial in trials
        if trial["is_best"]
    ] == [(0.01, "drop")]
    assert len({trial["mean_rmse"] for trial in trials}) == 2

    assert [
        row["book_id"]
        for row in run_cli("list-for-user --user 1 --n 2", model_path="model")
    ] == [1, 2]
    add_text_file(at("history"), ['{"book_id": 1, "rating": 5}'])
    run_cli(
        "score-history",
        history_path="history",
        model_path="model",
        output_path="scores",
    )
    assert (
        read_current_version(spark, at("scores")).orderBy("score").first().book_id == 3
    )
    add_parquet_file(
        at("requests"),
        [(0, b"k", b'{"userId":0,"history":[]}', datetime(2024, 1, 1))],
        REQUEST_MESSAGES_SCHEMA,
    )
    run_cli(
        "serve-requests --drain",
        source="requests",
        model_path="model",
        answers_path="answers",
        work_path="work",
    )
    assert read_responses(spark, at("answers")).first().book_ids == [1, 2, 3]


def test_write_plan_writes_table_and_rejects_unknown_plan(spark, awkward_dir, at):
    flags = ["--data-dir", awkward_dir, "--output-path", at("out")]
    cli.main(["write-plan", "--plan", "saved_model_check", *flags], spark)
    assert read_current_version(spark, at("out")).count() == 5
    with pytest.raises(ValueError, match="similar_books"):
        cli.main(["write-plan", "--plan", "unknown", *flags], spark)
