from __future__ import annotations

import os
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.sources.warehouse import Warehouse
from tests import awkward, rows, traffic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sources(tmp_path_factory) -> dict[str, str]:
    """Map each test dataset name to its directory of input tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "awkward": rows.write_source(
            tmp_path_factory.mktemp("awkward"), awkward.tables()
        ),
        "empty": rows.write_source(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse.create(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def outgrown_star(tmp_path, settings) -> str:
    """Write a minimal star schema whose dimensions all exceed the auto-broadcast threshold."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    return traffic.write_minimal_star_source(tmp_path / "source")


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(traffic.get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans
