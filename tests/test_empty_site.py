"""Run every job against an empty site with no files or rows."""

import inspect

import pytest

from gaugelake.queries import inputs, loads, merges, models, series, store, streams
from tests.support.rows import collect_rows

SITES = ["empty"]
QUERIES = [
    function
    for module in (inputs, loads, merges, models, series, store, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_input(result, query):
    zero_standalone_file_counts = [("", False, 0, 0, 0, 0, 0)]
    assert collect_rows(result) == (
        zero_standalone_file_counts if query is inputs.ingest_counts else []
    )
