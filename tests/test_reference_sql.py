"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

Checked on the sf0.01 tables and on the odd tables (nulls, repeated rows,
repeated keys).
"""

import pytest

from costlens import jobs
from costlens.plans.reference import reference_sql, reference_sql_names

from .frames import assert_same_rows, duck

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = str(data_root / folder)
    job = getattr(jobs, name)
    actual = job(spark, path).toPandas()
    expected = duck(path).execute(reference_sql(name)).df()
    assert_same_rows(actual, expected, name)
