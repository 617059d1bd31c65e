"""Independent DuckDB SQL reference implementations of some corpus queries, used in tests."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Read ``<name>.sql``, which contains a single ``SELECT`` over the ``documents`` table."""
    return (resources.files(__name__) / f"{name}.sql").read_text("utf-8")
