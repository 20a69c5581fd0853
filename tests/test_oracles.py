"""Every job that has a SQL statement of its result matches it on the test tables."""

import os

import pytest

from orderflow.plans import sql
from orderflow.plans.jobs import JOBS
from tests.compare import diff, duck

NAMES = [n for n in sql.names() if n in JOBS]


DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    result = JOBS[name](spark, path)
    assert diff(result, con, sql.load(name)) == ""
