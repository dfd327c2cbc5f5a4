"""Every job that has reference SQL returns the same rows as the SQL, at two scales."""

from __future__ import annotations

import pytest

from dockflow import jobs
from dockflow.oracles import oracle_queries
from tests.compare import assert_same

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["small_dir", "mid_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, scale):
    data_dir = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, data_dir, ORACLES[name])
