"""Reading window and running jobs equal reference SQL over the valid readings of the same tables."""

import os
import tempfile

import duckdb
import pytest

from keyflux.plans import batch
from keyflux.plans.reference_sql import OVER_READINGS
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_readings(spark, request):
    folder = data_dir(request.param)
    path = os.path.join(tempfile.mkdtemp(prefix="keyflux-readings-"), "readings")
    batch.readings(spark, folder).write.parquet(path)
    return folder, path


@pytest.mark.parametrize("name", sorted(OVER_READINGS))
def test_reading_job_matches_sql(spark, folder_and_readings, name):
    folder, path = folder_and_readings
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert_same(getattr(batch, name)(spark, folder), con.execute(OVER_READINGS[name]).fetchdf())
