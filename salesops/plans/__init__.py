"""Jobs over a folder of Parquet tables: one function of (spark, data_dir) per query.

Each function reads the tables it needs with their declared schemas, removes replayed rows,
runs the operators and returns the result DataFrame without acting on it. Next to the code,
`<query>.sql` files state the same results as plain SQL over the raw tables; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


# Packages whose queries ship a `<query>.sql` file beside their code.
SQL_PACKAGES = ("salesops.plans", "salesops.streaming")


def _sql_files():
    for package in SQL_PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                yield p


def reference_sql(name: str) -> str:
    """The SQL statement of query `name` shipped beside its code."""
    for p in _sql_files():
        if p.name == f"{name}.sql":
            return p.read_text()
    raise LookupError(name)


def reference_sql_names() -> list[str]:
    """Queries whose result a SQL file states exactly (the file is named after the query).

    Files named `exact_*` hold exact values that an approximate query is checked against within
    its tolerance; they are not results of a query and are not listed here.
    """
    return sorted(p.name[:-4] for p in _sql_files() if not p.name.startswith("exact_"))
