"""Tests that each job with a SQL definition returns the same rows as that SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsieve import Rules
from cardsieve.catalog import jobs
from cardsieve.definitions import definition, has_definition
from tests.support import assert_same_rows, connect_duckdb, expected, get_physical_plan

DEFINED_JOBS = {name: job for name, job in jobs().items() if has_definition(name)}

# Physical plan operators that compare every pair of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(
    spark, name, sample_data, awkward_data, empty_data, subtests
):
    def check_job(data_dir, sql, **job_kwargs):
        result_df = DEFINED_JOBS[name](spark, data_dir, **job_kwargs)
        assert_same_rows(result_df, connect_duckdb(data_dir).sql(sql).to_arrow_table())
        assert [
            operator
            for operator in UNSCALABLE_STEPS
            if operator in get_physical_plan(result_df)
        ] == []

    sql = definition(name)
    data_dirs = {"sample": sample_data, "awkward": awkward_data, "empty": empty_data}
    with ThreadPoolExecutor() as pool:
        futures = {
            case: pool.submit(check_job, data_dir, sql)
            for case, data_dir in data_dirs.items()
        }
        if "90000" in sql:
            low_threshold_rules = Rules(amount_threshold=45000)
            futures["other threshold"] = pool.submit(
                check_job,
                awkward_data,
                sql.replace("90000", "45000"),
                rules=low_threshold_rules,
            )

    for case, future in futures.items():
        with subtests.test(case=case):
            future.result()


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_sql_definition_returns_rows_on_edge_case_data(name, awkward_data):
    assert expected(name, awkward_data).num_rows > 0
