"""Test each named query against its SQL definition on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from batledger.catalog import QUERIES
from batledger.sql_definitions import has_sql_definition, load_sql_definition
from tests import awkward
from tests.support import assert_same_table, get_physical_plan, run_sql


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory):
    return {
        "realistic": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": awkward.write_datasets(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected cases concurrently, since one query on small data leaves most cores idle."""

    def run_query(name, dataset):
        result = QUERIES[name](spark, folders[dataset])
        return get_physical_plan(result), result.toArrow()

    selected = request.session.items
    cases = (item.callspec.params for item in selected if item.module is request.module)
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, dataset, outcomes, folders):
    plan, result = outcomes[name, dataset].result()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if has_sql_definition(name):
        assert_same_table(result, run_sql(load_sql_definition(name), folders[dataset]))
    else:
        assert (result.num_rows == 0) == (dataset == "empty")
    if dataset == "awkward":
        assert result.num_rows > 0
