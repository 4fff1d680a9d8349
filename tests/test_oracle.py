"""Every query with expected-result SQL matches it on the test tables."""

import os

import pytest

from fleetplan import estate_jobs, jobs

from .compare import diff, duckdb_rows, spark_rows

ORACLE_QUERIES = [
    (name, module)
    for module in (jobs, estate_jobs)
    for name in vars(module)
    if name.endswith("_SQL") and name.isupper() and callable(getattr(module, name[:-4].lower(), None))
]


@pytest.mark.parametrize("sql_name, module", ORACLE_QUERIES, ids=[name for name, _ in ORACLE_QUERIES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_expected_sql(spark, data_root, sql_name, module, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    query = getattr(module, sql_name[:-4].lower())
    cols, got = spark_rows(query(spark, data_dir))
    want = duckdb_rows(getattr(module, sql_name), data_dir, cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"spark-only {only_spark}\nsql-only {only_sql}"
