"""Independent DuckDB SQL implementations of the queries, used as reference results in tests.

``<query>.sql`` is a single ``SELECT`` over the archive's tables. Its ``-- uses:`` directive lists
the files, here or in ``shared/``, that it reads as tables. ``a as b`` substitutes file ``a`` for
table ``b``.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def statement(query_name: str) -> str:
    """Build a query's SQL statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, alias: str) -> None:
        sql = _read_sql(name)
        for line in sql.splitlines():
            for dependency in (
                line.removeprefix(_USES_DIRECTIVE).split(",")
                if line.startswith(_USES_DIRECTIVE)
                else ()
            ):
                tokens = dependency.split()
                add_cte(tokens[0], tokens[-1])
        ctes.setdefault(alias, sql)

    add_cte(query_name, query_name)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {query_name}"


def _read_sql(name: str) -> str:
    sql_dir = resources.files(__name__)
    file = sql_dir / f"{name}.sql"
    return (file if file.is_file() else sql_dir / "shared" / f"{name}.sql").read_text(
        "utf-8"
    )
