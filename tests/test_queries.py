"""Tests for the built-in queries on edge-case and empty archives."""

from __future__ import annotations

import inspect
import pkgutil
from importlib import import_module

import pytest

from tallyloom import queries
from tallyloom.queries import sql

QUERIES = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}
ORDERED_QUERIES = {
    "volume_by_type",
    "accounts_by_province",
    "flagged_vs_clean",
    "share_of_total",
}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(sql.list_sql_queries())))
@pytest.mark.parametrize("archive", ["awkward", "empty"])
def test_query_without_reference_sql_handles_edge_cases(request, spark, archive, name):
    rows = QUERIES[name](spark, request.getfixturevalue(archive)).collect()
    always_returns_rows = name in ("stream_live_latency", "audit_stream_tables")
    assert bool(rows) == (archive != "empty" or always_returns_rows)
