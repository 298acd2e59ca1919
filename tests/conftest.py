import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from panelworks import settings
from panelworks.session import build_session
from tests.awkward import build_edge_case_tables, write_tables
from tests.runs import AWKWARD, CRAMPED, EMPTY, SUPPLIED, JobCase, Run

LOW_RESOURCE_LIMITS = {
    settings.TASK_ROWS: 40,
    settings.BROADCAST_BYTES: 0,
    settings.BLOCK_POINTS: 8,
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder of TEST_DATA_DIR to run on"
    )
    parser.addoption(
        "--cramped", action="store_true", help="run every job with the low limits"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Fail on accidental Cartesian products.
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("panelworks-tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session whose task and broadcast limits are exceeded by a few dozen rows."""
    session = spark.newSession()
    for setting, limit in LOW_RESOURCE_LIMITS.items():
        session.conf.set(setting.key, limit)
    return session


@pytest.fixture(scope="session")
def supplied_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, cramped, supplied_dir, awkward_dir, tmp_path_factory):
    """Run the selected tests' jobs concurrently; one job on small tables leaves most cores idle."""
    data_dirs = {
        SUPPLIED: supplied_dir,
        AWKWARD: awkward_dir,
        CRAMPED: awkward_dir,
        EMPTY: write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    force_low_limits = request.config.getoption("--cramped")
    out_root = tmp_path_factory.mktemp("outputs")

    def run_job(case: JobCase) -> Run:
        data_dir = data_dirs[case.dataset]
        out_dir = out_root / case.job.__name__ / case.dataset
        has_out_dir = "out_dir" in inspect.signature(case.job).parameters
        session = cramped if force_low_limits or case.dataset == CRAMPED else spark
        result = case.job(
            session, data_dir, **({"out_dir": str(out_dir)} if has_out_dir else {})
        )
        return Run(case, data_dir, out_dir, result.toArrow())

    specs = [
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(spec.params["run"] for spec in specs if "run" in spec.params)
    pool = ThreadPoolExecutor(max_workers=min(6, os.cpu_count()))
    yield {case: pool.submit(run_job, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> Run:
    return started_runs[request.param].result()
