import contextlib
import itertools

import pytest

from streamtally.session import get_session
from streamtally.sources.topics import FolderTopic
from tests import datasets
from tests.settings import SMALL_BATCH_CONF, SMALL_SLICE_CONF, changed


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override a Spark session config value for the duration of one test."""
    with contextlib.ExitStack() as stack:
        yield lambda key, value: stack.enter_context(changed(spark, {key: value}))


@pytest.fixture
def tiny_slices(spark):
    with changed(spark, SMALL_SLICE_CONF):
        yield


@pytest.fixture
def tiny_batches(spark):
    with changed(spark, SMALL_BATCH_CONF):
        yield


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def fail_once(monkeypatch):
    """Inject a failure into one call of a method, before or after the original method runs."""

    def inject_failure(target, method_name, on_call=1, afterwards=False):
        original_method = getattr(target, method_name)
        call_counter = itertools.count(1)

        def failing_method(*args, **kwargs):
            if next(call_counter) != on_call:
                return original_method(*args, **kwargs)
            if afterwards:
                original_method(*args, **kwargs)
            raise OSError("made-up failure")

        monkeypatch.setattr(target, method_name, failing_method)

    return inject_failure


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), 2, **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))
