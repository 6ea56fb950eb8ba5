"""Each report with independent SQL gives the same rows in Spark as its SQL gives in DuckDB."""

from __future__ import annotations

import pytest

from ridestar import jobs
from ridestar.plans.sql import load, load_all
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir

JOB_FOR = {
    "typed_rides": jobs.typed_rides_job,
    "typed_drivers": jobs.typed_drivers_job,
}


def job(name: str):
    return JOB_FOR.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", sorted(load_all()))
def test_report_matches_independent_sql(spark, report, scale):
    folder = data_dir(scale)
    expected = duckdb_result(folder, load(report))
    assert_same_rows(job(report)(spark, folder), expected)
