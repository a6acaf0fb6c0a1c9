"""Tests that jobs run on sample, edge-case and empty tables and match their reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from citeloom.jobs import JOBS
from tests.helpers import to_multiset, sql, get_reference_sql

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}

CASES = [("sample_dir", name) for name in JOBS if get_reference_sql(name)]
CASES += [(corpus, name) for corpus in ("odd_dir", "empty_dir") for name in JOBS]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected cases, run concurrently as one job leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        result = JOBS[name](spark, data_dir)
        return (
            result.dtypes,
            result.collect(),
            result._jdf.queryExecution().sparkPlan().toString(),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["corpus"], case["name"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["corpus"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("corpus", "name"), CASES)
def test_job_result(request, outcomes, corpus, name):
    dtypes, result, plan = outcomes[corpus, name].result()
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan
    if query := get_reference_sql(name):
        expected = sql(request.getfixturevalue(corpus), query)
        assert dtypes == [
            (column, _SQL_TYPES.get(str(sql_type), str(sql_type).lower()))
            for column, sql_type, *_ in expected.description
        ]
        assert to_multiset(result) == to_multiset(expected.fetchall())
