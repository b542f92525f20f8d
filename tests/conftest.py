from __future__ import annotations

import os

import pytest

from brandreel.operators import ranking, skew
from brandreel.runtime import build_session
from brandreel.sources.warehouse import Warehouse
from tests.builders import write_library
from tests.fakes import CallLog
from tests.odd_library import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("databases")),
            # Results must not depend on the time zone or locale, so use unusual values for both.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.extraJavaOptions": "-Duser.language=tr",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_library(
        tmp_path_factory.mktemp("odd") / "odd [tables] 100%",
        generate_edge_case_tables(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_library(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def calls(tmp_path):
    return CallLog(tmp_path / "calls")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(ranking, "FEW_ROWS", 4)
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 4)
