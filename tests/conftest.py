"""Fixtures for a shared local SparkSession and the test datasets ("worlds") that jobs run against."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.helpers import rows_of
from tests.model.odd_tables import EdgeCaseTables, write_tables
from tests.model.world import World
from wayweave.session import CELL_EDGES, build_session
from wayweave.sources.store import Store

# Dataset name suffix: run the job with cells small enough to split the graph's largest connected component.
CUT = "+cut"


def pytest_addoption(parser):
    parser.addoption(
        "--worlds",
        default="made-up-1",
        help="comma-separated: made-up-<seed>, empty, or the name of a folder in TEST_DATA_DIR",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def pytest_generate_tests(metafunc):
    if "world" in metafunc.fixturenames:
        names = [
            *metafunc.config.getoption("worlds").split(","),
            *getattr(metafunc.module, "MORE_WORLDS", ()),
        ]
        marker = metafunc.definition.get_closest_marker("job")
        if marker and marker.kwargs["cut"]:
            names.append(names[0] + CUT)
        metafunc.parametrize("world", list(dict.fromkeys(names)), indirect=True)


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny plans, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        # Jobs must not depend on the session time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(
        "local[*]",
        conf | dict(item.split("=", 1) for item in pytestconfig.getoption("conf")),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Return a factory that creates an isolated session with the given library settings overridden."""

    def create_session(settings):
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting.key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def open_world(spark, tmp_path_factory):
    datasets = {}

    def prepare_dataset_dir(name):
        if name != "empty" and not name.startswith("made-up-"):
            return Path(os.environ["TEST_DATA_DIR"]) / name
        data_dir = tmp_path_factory.mktemp(name)
        write_tables(data_dir, {} if name == "empty" else EdgeCaseTables(name).tables())
        return data_dir

    def get_dataset(name):
        name = name.removesuffix(CUT)
        if name not in datasets:
            datasets[name] = World(prepare_dataset_dir(name))
        return datasets[name]

    return get_dataset


@pytest.fixture
def world(request, open_world):
    return open_world(request.param)


@pytest.fixture(scope="module")
def running_jobs(request, spark, open_world, tmp_path_factory):
    """Yield a job future per selected test in the module. Small jobs mostly wait, so they run concurrently."""

    def run_job(item, output_dir, run, cut):
        name = item.callspec.params["world"]
        session = spark.newSession()
        if name.endswith(CUT):
            session.conf.set(
                CELL_EDGES.key, max(2 * open_world(name).largest_island(cut) // 3, 1)
            )
            session.conf.set("spark.sql.shuffle.partitions", 2)
        options = {"output": output_dir} if "stored" in item.fixturenames else {}
        if options and not name.endswith(CUT):
            run(session, open_world(name).folder, **options)
        return rows_of(run(session, open_world(name).folder, **options)), output_dir

    items = [
        item
        for item in request.session.items
        if item.module is request.module and item.get_closest_marker("job")
    ]
    for item in items:
        open_world(item.callspec.params["world"])
    with ThreadPoolExecutor(7) as pool:
        futures = {}
        for item in items:
            output_dir = str(tmp_path_factory.mktemp("job"))
            futures[item] = pool.submit(
                run_job, item, output_dir, **item.get_closest_marker("job").kwargs
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def report(request, world, running_jobs):
    """Return the output rows of the test's job for the current dataset."""
    return running_jobs[request.node].result()[0]


@pytest.fixture
def stored(request, spark, world, running_jobs):
    """Return the job's output store. The job runs twice with the same ``output`` (once for ``CUT`` runs)."""
    return Store(spark, running_jobs[request.node].result()[1])
