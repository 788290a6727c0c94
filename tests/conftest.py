import os
from pathlib import Path

import pytest

from stayline.session import GROUP_LIMIT_KEY, build_session
from tests import awkward
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def plan(capsys, settings):
    """Capture a DataFrame's physical plan as text, or its final adaptive plan if it has been collected."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def group_limit(settings):
    """Lower the group limit so that small inputs exercise the hot-key code paths."""
    return lambda max_rows: settings({GROUP_LIMIT_KEY: str(max_rows)})


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample exports sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def negative_folder(tmp_path_factory):
    tables = {
        name: awkward.negate_ids(rows) for name, rows in awkward.tables(seed=2).items()
    }
    return write_exports(
        tmp_path_factory.mktemp("negative"), **tables | {"room_audit": []}
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")
