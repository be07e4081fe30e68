"""Check that each job with a reference SQL query returns the same schema and rows as the query."""

import pytest

from spokewise.plans import sql
from spokewise.plans.catalog import JOBS
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("name", sql.list_statement_names())
def test_job_matches_reference_sql(spark, data, name):
    expected = data.query(sql.statement(name))
    result = JOBS[name](spark, data.path).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result.to_pylist(), expected.to_pylist())
