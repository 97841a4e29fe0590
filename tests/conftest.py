import os
from itertools import takewhile

import pytest

from rankcast.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.rankcast.output.dir": str(tmp_path_factory.mktemp("output")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # The next three settings reduce startup overhead for the suite's thousands of small jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def executed_plans(spark):
    """Return a function that lists the physical plans of the queries the test has run so far."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    return lambda: [
        execution.physicalPlanDescription()
        for execution in takewhile(
            lambda execution: execution.executionId() > baseline_id,
            iter_executions_newest_first(),
        )
    ]
