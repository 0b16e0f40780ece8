import os
import threading

import pytest
from pyspark.sql import DataFrameWriter

from mapslice.runtime import CHECKPOINT_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values for one test. They are unset on teardown."""
    overridden_keys = []

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def parquet_writes(monkeypatch, capsys, settings) -> list[tuple[list[str], str]]:
    """Capture the columns and query plan of every DataFrame written to Parquet, from any thread."""
    settings({"spark.sql.maxMetadataStringLength": 2000})
    writes = []
    lock = threading.Lock()
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args) -> None:
        with lock:
            writer._df.explain("formatted")
            writes.append((writer._df.columns, capsys.readouterr().out))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes
