"""Every query with reference SQL returns the reference's rows, on the regular and the odd tables."""

import pytest

from orderlake import jobs, reference_sql
from tests.compare import diff, duck_rows, duckdb_over, same_rows, spark_rows

NAMES = reference_sql.available()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_dir, name, tables):
    folder = f"{data_dir}/{tables}"
    ours = spark_rows(getattr(jobs, name)(spark, folder))
    reference = duck_rows(duckdb_over(folder), reference_sql.statement(name))
    assert same_rows(ours, reference), diff(ours, reference)
