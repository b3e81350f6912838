"""Tests that iterative jobs do not accumulate shuffle files."""

import time
from pathlib import Path

from shelfpick.session import short_lived_shuffles
from shelfpick.sources.scratch import materialize


def test_shuffle_files_are_deleted_after_materialization(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with short_lived_shuffles(spark):
        df = materialize(spark.range(1000).repartition(3), "numbers")
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)
    assert df.count() == 1000
