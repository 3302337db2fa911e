"""Every job with a reference SQL statement must match its columns, types and rows."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from crewmart.cli import find_jobs
from crewmart.jobs.sql import STATEMENT_FILES
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    write_tables,
    written_plans,
)

UNSCALABLE_PLAN_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|InMemoryTableScan"

JOBS = {name: job for name, job in find_jobs().items() if name in STATEMENT_FILES}

# The edge-case dataset disables broadcast joins to exercise the large-table code paths, and uses
# a time zone with a fractional-hour UTC offset.
SPARK_CONF_BY_DATASET = {
    "sample": {},
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
    },
    "empty": {"spark.sql.shuffle.partitions": "1"},
}


@pytest.fixture(scope="module", params=list(SPARK_CONF_BY_DATASET))
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected jobs concurrently on one dataset, each in its own Spark session."""
    dataset = request.param
    if dataset == "sample":
        data_dir = sample_dir
    else:
        tables = generate_edge_case_tables() if dataset == "awkward" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(dataset), **tables)

    def validate_job(name: str) -> None:
        session = spark.newSession()
        for key, value in SPARK_CONF_BY_DATASET[dataset].items():
            session.conf.set(key, value)
        result_df = JOBS[name](session, data_dir)
        assert_matches_sql(result_df, name, data_dir)
        assert not re.search(UNSCALABLE_PLAN_PATTERN, get_query_plan(result_df))

    selected_tests = {item.name for item in request.session.items}
    job_names = [
        name
        for name in JOBS
        if f"test_job_matches_its_sql[{dataset}-{name}]" in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    with written_plans(pytest.MonkeyPatch) as writes:
        yield {name: pool.submit(validate_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)
    assert not [
        path for path, plan in writes if re.search(UNSCALABLE_PLAN_PATTERN, plan)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()
