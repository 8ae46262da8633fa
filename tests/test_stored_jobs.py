"""Jobs over stored tables against their reference SQL (DuckDB), at two scales and on odd rows."""

import os

import pytest

from roomledger.jobs import analytics, reference_sql, stored
from tests.compare import assert_same_rows

CASES = [name for name in dir(reference_sql) if name.isupper() and not name.endswith(("CTE", "CTES"))]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, tables):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    job = getattr(stored, name.lower(), None) or getattr(analytics, name.lower())
    assert_same_rows(job(spark, tables_dir), tables_dir, getattr(reference_sql, name))
