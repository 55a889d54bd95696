"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from importlib import import_module
from pathlib import Path

import pytest

import cartload
from cartload.plain_sql import build_statement
from tests.support.frames import assert_rows

QUERIES_WITH_SQL = sorted(
    (package, path.stem)
    for package in (
        "baskets",
        "changes",
        "plans",
        "quality",
        "reports",
        "streaming",
        "uploads",
    )
    for path in Path(cartload.__file__).parent.glob(f"{package}/sql/*.sql")
    if path.stem != "load_rules"
)
RANKINGS = {
    "top_orders_for_date",
    "products_per_department",
    "top_products",
    "items_by_department",
    "reorder_rate_by_department",
    "rejects_by_reason",
}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            getattr(import_module(f"cartload.{package}.queries"), name),
            build_statement(package, name),
        )
        for package, name in QUERIES_WITH_SQL
    ],
    ids=[name for _, name in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(result, ask, query, sql):
    expected = ask(sql)
    assert expected, "the snapshot gives this query nothing to find"
    assert sorted(result.column_names) == sorted(expected[0])
    assert_rows(result, expected, ordered=query.__name__ in RANKINGS)
