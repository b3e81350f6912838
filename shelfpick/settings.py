"""Defaults and settings shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Names that the other services on the message bus expect.
REQUEST_TOPIC = "candidate-selection-requests"
REPLY_TOPIC = "candidate-selection"
LINES_TOPIC = "connect-test"
CONSUMER_GROUP = "candidate-selection-nodes"
MISSING_KEY = "NO_KEY"

LIST_LENGTH = 1000
SEED = 7

# How to handle a pair whose user or book has no factor vector: keep it unscored or drop it.
COLD_START_POLICIES = ("nan", "drop")


def validate_cold_start(policy: str) -> None:
    if policy not in COLD_START_POLICIES:
        raise ValueError(
            f"cold_start must be one of {COLD_START_POLICIES}, not {policy!r}"
        )


@dataclass(frozen=True)
class FieldNames:
    """Field names for exports, the stored id map and messages, plus the id map format (`csv` or `parquet`).

    Every job reads these from the session config as `spark.shelfpick.names.<setting>`.
    """

    export_user: str = "user_id"
    export_book: str = "book_id"
    export_read: str = "is_read"
    export_rating: str = "rating"
    export_time: str = "date_updated"
    map_user: str = "user_id"
    map_number: str = "hdfs_user_id"
    map_format: str = "csv"
    request_user: str = "userId"
    request_history: str = "history"
    entry_book: str = "id"
    entry_rating: str = "rating"

    def __post_init__(self) -> None:
        if self.map_format not in ("csv", "parquet"):
            raise ValueError(
                f"map_format must be csv or parquet, not {self.map_format!r}"
            )


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for fitting a factor model. `reg_param` is scaled by each vector's number of ratings."""

    rank: int = 10
    max_iter: int = 10
    reg_param: float = 1.0
    cold_start: str = "drop"
    seed: int = SEED

    def __post_init__(self) -> None:
        validate_cold_start(self.cold_start)
        if self.rank < 1 or self.max_iter < 1 or self.reg_param <= 0:
            raise ValueError("rank, max_iter and reg_param must be positive")


@dataclass(frozen=True)
class TuningGrid:
    """Hyperparameter grid for cross-validation. Every combination is evaluated."""

    ranks: tuple[int, ...] = (10, 15)
    max_iters: tuple[int, ...] = (5, 10)
    reg_params: tuple[float, ...] = (0.01, 0.1)
    cold_starts: tuple[str, ...] = COLD_START_POLICIES
    n_folds: int = 3
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_folds < 2 or not (
            self.ranks and self.max_iters and self.reg_params and self.cold_starts
        ):
            raise ValueError(
                "tuning needs at least two folds and one value of every setting"
            )
        for policy in self.cold_starts:
            FitSettings(
                min(self.ranks), min(self.max_iters), min(self.reg_params), policy
            )


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and micro-batch size settings for a streaming query.

    With `drain`, the query processes all available data and stops; otherwise it triggers every
    `interval`. A file source reads up to `max_files` files per batch, by default about one input split per
    core; a Kafka source reads up to `max_messages` messages. `starting_offsets` (`latest` or `earliest`)
    sets where a Kafka stream starts when it has no checkpoint.
    """

    drain: bool = False
    interval: str = "1 second"
    max_files: int | None = None
    max_messages: int = 1_000_000
    starting_offsets: str = "latest"
