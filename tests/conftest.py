import os
from pathlib import Path

import pytest

from mixfacts import DataModel, Inputs, Rules
from mixfacts.session import create_session
from tests.tables import write_dirty_copy, write_inputs, write_random_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many short queries, so favor fast JIT compilation over peak performance.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, to exercise the plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def dirty_folder(data_dir, tmp_path_factory):
    return write_dirty_copy(data_dir / "sf0.001", tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def usual(spark, usual_folder):
    return DataModel(Inputs.from_folder(spark, usual_folder))


@pytest.fixture(scope="session")
def dirty(shuffling_spark, dirty_folder):
    return DataModel(Inputs.from_folder(shuffling_spark, dirty_folder))


@pytest.fixture(scope="session")
def drawn_folder(tmp_path_factory):
    return write_random_inputs(tmp_path_factory.mktemp("drawn"))


@pytest.fixture(scope="session")
def drawn(spark, drawn_folder):
    """Return a model of random inputs. Its budgets do not reconcile, so no year is validated."""
    return DataModel(Inputs.from_folder(spark, drawn_folder), Rules(gate_years=()))


@pytest.fixture(params=["usual", "dirty"])
def dataset(request):
    return request.param


@pytest.fixture
def model(request, dataset):
    """Return each dataset's model: standard data with broadcast joins, dirty with shuffle joins."""
    return request.getfixturevalue(dataset)


@pytest.fixture
def folder(request, dataset):
    """Return the input folder that `model` reads."""
    return request.getfixturevalue(f"{dataset}_folder")


@pytest.fixture
def model_of(spark, tmp_path_factory):
    """Return a factory that builds a model from rows given per table; other tables are empty."""

    def make_model(
        rules: Rules | None = None, output: str | None = None, **rows_by_table
    ) -> DataModel:
        input_folder = write_inputs(tmp_path_factory.mktemp("inputs"), rows_by_table)
        return DataModel(Inputs.from_folder(spark, input_folder), rules, output)

    return make_model
