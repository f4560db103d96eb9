"""Test that every job with a reference SQL query returns exactly the same result as that query.

Each job runs on generated sales data, on edge-case rows with cluster-style query plans, and on empty tables.
Jobs without a reference query are only smoke-tested on the last two datasets.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.jobs import discover_jobs
from tillhouse.plain_sql import load_sql
from tillhouse.plans.publishing import STANDARD_REPORTS

JOBS = discover_jobs()

SETTINGS = {
    "small_dir": {},
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "3",
    },
    "empty_dir": {"spark.sql.shuffle.partitions": "2"},
}


def get_reference_sql(name: str) -> str | None:
    try:
        return load_sql(JOBS[name].__module__.rpartition(".")[0], name)
    except FileNotFoundError:
        return None


CASES = [
    (name, data)
    for data in SETTINGS
    for name in JOBS
    if get_reference_sql(name) or data != "small_dir"
]


def check_job(spark, name: str, data: str, folder: str) -> None:
    session = spark.newSession()
    for key, value in SETTINGS[data].items():
        session.conf.set(key, value)
    result = JOBS[name](session, folder)
    reference_sql = get_reference_sql(name)
    if reference_sql:
        assert_matches_sql(
            result, reference_sql, folder, ordered=name in STANDARD_REPORTS
        )
    else:
        result.collect()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle on data this small."""
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(
            check_job, spark, name, data, request.getfixturevalue(data)
        )
        for name, data in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(checks, case):
    checks[case].result()
