"""Shared test fixtures, including the Spark session and data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from spokehouse.models.star_schema import rebuild_models
from spokehouse.session import start_session
from spokehouse.storage.warehouse import Update, Warehouse
from tests.builders import make_df, station, make_sample_raw_trips
from tests.odd_rows import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Tests run thousands of tiny jobs, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a data directory containing the small tables plus edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), small_dir)


@pytest.fixture(scope="session")
def ten_trips(spark):
    """Build all models from the ten manually verified sample trips."""
    names = ["Alpha St", "Beta Ave", "beta ave*", "Gamma Rd", "Delta Sq"]
    snapshot_df = make_df(
        spark,
        [station(f"g{i}", name) for i, name in enumerate(names, 1)],
        "raw_stations",
    )
    return rebuild_models(
        Warehouse(spark),
        make_df(spark, make_sample_raw_trips(), "raw_trips"),
        snapshot_df,
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so that small data is planned like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def written_frames(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet so that a test can inspect the query plans of a multi-step job."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture
def interrupted(monkeypatch):
    """Run a job with a failure injected just before or just after it publishes."""

    def run(job, after_publishing: bool = False) -> None:
        original_publish = Update.publish

        def failing_publish(update: Update) -> None:
            if after_publishing:
                original_publish(update)
            raise InterruptedError("cut off for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="cut off for the test"
        ):
            patch.setattr(Update, "publish", failing_publish)
            job()

    return run
