"""Every job with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from airshed.plans import jobs
from airshed.plans.oracle import ORACLE_SQL
from tests import compare

# Jobs whose result may legitimately differ from the SQL where the rules
# leave a choice among tied rows.
TIE_FREE_ONLY = {"outbreak_counts_by_state_year", "district_outbreak_hotspots"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return request.param, path, compare.duck_connection(path)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, tables, name):
    label, path, con = tables
    if label == "odd" and name in TIE_FREE_ONLY:
        pytest.skip("tied current records may be resolved differently")
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    want = con.execute(ORACLE_SQL[name]).fetchall()
    assert compare.diff(got, want) == []
