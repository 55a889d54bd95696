"""Check that every retail query runs on an empty snapshot and returns the expected row count."""

import inspect
from importlib import import_module

import pytest

from cartload.plans import drills

PACKAGES = (
    "baskets changes estimates models plans quality reports streaming uploads".split()
)
QUERIES = [
    function
    for module in (
        *(import_module(f"cartload.{name}.queries") for name in PACKAGES),
        drills,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if "data_dir" in inspect.signature(function).parameters and not name.startswith("_")
]
EMPTY_INPUT_ROW_COUNTS = {
    "avg_basket_size": 1,
    "revenue_summary": 1,
    "department_revenue_rollup": 1,
    "column_profile": 19,
    "load_all": 3,
    "load_replay": 6,
    "load_by_dataset_name": 6,
    "enforce_stored_schema": 4,
}


@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
@pytest.mark.parametrize("query", QUERIES)
def test_query_on_empty_tables(result, query):
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
