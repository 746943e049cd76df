import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from candlewick.operators.hot_groups import MIN_GROUP_ROWS_KEY
from candlewick.plans.train import train_direction_model
from candlewick.queries.market_data import location
from candlewick.session import session_settings
from candlewick.sources.outputs import Version
from tests import market


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def eager_splitting(spark: SparkSession) -> Iterator[None]:
    """Treat any group with more than 1/12 of the rows as hot, even for small inputs."""
    settings = {MIN_GROUP_ROWS_KEY: "16", "spark.sql.shuffle.partitions": "12"}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rows_read(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[str], Accumulator]:
    """Return a function that starts counting rows read from a live table's full snapshots."""

    def track_reads(table_path: str) -> Accumulator:
        row_count = spark.sparkContext.accumulator(0)
        original_read = Version.read
        count_row = udf(
            lambda: row_count.add(1) or True, "boolean"
        ).asNondeterministic()

        def read_and_count(version: Version, name: str, *schema) -> DataFrame:
            df = original_read(version, name, *schema)
            return (
                df.filter(count_row())
                if table_path in version.folder and name == "rows"
                else df
            )

        monkeypatch.setattr(Version, "read", read_and_count)
        return row_count

    return track_reads


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small market data directory with every kind of data quality issue and one hot ticker."""
    return market.write_folder(
        tmp_path_factory.mktemp("odd-market"), **market.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def models(
    spark: SparkSession, odd_market: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """A directory containing a small random forest trained on the `odd_market` feature rows."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    train_direction_model(
        spark, location(odd_market, "feature_rows"), model_dir, market.SMALL_FOREST
    )
    return model_dir
