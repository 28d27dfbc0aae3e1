import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import generate_skewed_lines, write_tables
from tillroll.baskets import items, pairs, similarity
from tillroll.operators import skew
from tillroll.session import build_session, settings
from tillroll.storage import folders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Write line items with many nulls, ties, duplicates and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        generate_skewed_lines(1500, seed=1),
        generate_skewed_lines(120, seed=2),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force large-scale code paths on small data: many ranges, split keys and shuffle joins."""
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 7)
    monkeypatch.setattr(skew, "MAX_SPLIT_KEYS", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(skew, "TILE_ROWS", 6)
    monkeypatch.setattr(pairs, "BLOCK_CODES", 5)
    monkeypatch.setattr(items, "GIANT_BASKET_SIZE", 8)
    monkeypatch.setattr(similarity, "SPLIT_COST", 2)
    monkeypatch.setattr(similarity, "TILE_ROWS", 3)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails a job just before or after publishing its n-th commit."""
    original_publish = folders.publish_text

    @contextmanager
    def inject_commit_failure(number=1, published=False):
        commit_counter = itertools.count(1)

        def publish_or_fail(*args):
            should_fail = next(commit_counter) == number
            if published or not should_fail:
                original_publish(*args)
            if should_fail:
                raise OSError("made-up outage")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up outage"
        ):
            patch.setattr(folders, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
