"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps its statements in its ``sql`` folder. They favour obvious correctness over
performance, and the tests compare the output of the Spark jobs against them.
"""

from importlib.resources import files


def build_statement(package: str, name: str) -> str:
    """Build a SQL statement over a snapshot's tables, with the load rule CTEs in scope."""
    ctes = _read_sql("plans", "load_rules")
    body = _read_sql(package, name)
    return f"WITH\n{ctes}SELECT * FROM (\n{body})"


def _read_sql(package: str, name: str) -> str:
    return (
        files("cartload")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
