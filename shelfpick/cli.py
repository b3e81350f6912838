"""Command-line interface: one subcommand per job, with a flag for each of the job's parameters and settings."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfpick.jobs import (
    evaluation,
    id_maps,
    loading,
    maintenance,
    releases,
    selection,
    shelf_state,
    training,
)
from shelfpick.plans.catalogue import write_plan
from shelfpick.session import build_session
from shelfpick.streaming import connectors, monitors, retraining, serving, shelves
from shelfpick.streaming.batches import await_all

JOBS: tuple[Callable, ...] = (
    loading.load_export,
    loading.load_reviews,
    loading.decode_request_archive,
    loading.harvest_request_ratings,
    loading.build_training_ratings,
    loading.merge_review_ratings,
    loading.split_ratings,
    shelf_state.build_shelf_state,
    shelf_state.apply_export,
    id_maps.build_id_map,
    id_maps.extend_id_map,
    id_maps.rekey_model,
    training.train_model,
    training.tune_model,
    training.train_implicit_model,
    training.warm_start_model,
    evaluation.evaluate_holdout,
    evaluation.evaluate_last_days,
    evaluation.evaluate_extra_ratings,
    evaluation.compare_rankers,
    maintenance.refresh_users,
    maintenance.add_new_books,
    maintenance.promote_best_model,
    releases.release_increment,
    releases.export_model,
    releases.export_saved_models,
    selection.list_for_user,
    selection.score_history,
    selection.answer_requests,
    selection.rank_candidates,
    selection.export_all_lists,
    selection.run_whole_chain,
    serving.serve_requests,
    serving.publish_replies,
    serving.keep_latest_answers,
    serving.serve_from_registry,
    retraining.retrain_and_serve,
    retraining.retrain_on_log,
    retraining.serve_newest_release,
    shelves.keep_current_ratings,
    shelves.number_arriving_users,
    shelves.keep_foldin_vectors,
    monitors.count_requests,
    monitors.monitor_errors,
    connectors.publish_lines,
    connectors.drain_topic,
    connectors.mirror_topics,
    write_plan,
)

# Selects the rows to print for jobs whose result is a short report.
_REPORTS: dict[Callable, Callable[[DataFrame], DataFrame]] = {
    selection.list_for_user: lambda books: books.orderBy("place"),
    training.tune_model: lambda trials: trials,
    maintenance.promote_best_model: lambda models: models,
    evaluation.compare_rankers: lambda rankers: rankers.orderBy("cutoff", "ranker"),
    evaluation.evaluate_holdout: lambda ratings: ratings.select("rmse").limit(1),
    evaluation.evaluate_last_days: lambda ratings: ratings.select("rmse").limit(1),
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    options = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default, "help": "%(default)s"}
    )
    if annotation is bool:
        options["action"] = "store_true"
    else:
        options["type"] = (*get_args(annotation), annotation)[0]
        options["nargs"] = "+" if get_origin(annotation) is tuple else None
    parser.add_argument(f"--{name.replace('_', '-')}", **options)


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    program: str = "shelfpick",
    description: str = "Book candidate selection on Spark.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.partition("\n")[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for name, annotation in get_type_hints(parameter.annotation).items():
                    _add_flag(
                        subparser, name, annotation, getattr(parameter.default, name)
                    )
            else:
                _add_flag(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _resolve_argument(parameter: inspect.Parameter, flags: dict) -> object:
    if dataclasses.is_dataclass(parameter.default):
        return parameter.annotation(
            **{name: flags[name] for name in get_type_hints(parameter.annotation)}
        )
    return flags[parameter.name]


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Run one job to completion. A stream runs until it fails, is interrupted or, with `--drain`, has caught up."""
    parsed = vars((parser or build_parser()).parse_args(argv))
    flags = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in parsed.items()
    }
    job = flags["job"]
    job_kwargs = {
        parameter.name: _resolve_argument(parameter, flags)
        for parameter in _get_job_parameters(job)
    }
    result = job(spark or build_session(f"shelfpick {job.__name__}"), **job_kwargs)
    results = result if isinstance(result, tuple) else (result,)
    await_all(*(query for query in results if isinstance(query, StreamingQuery)))
    if job in _REPORTS:
        for row in (
            _REPORTS[job](result).selectExpr("to_json(struct(*))").toLocalIterator()
        ):
            print(row[0])
