"""Helpers for reading tables and comparing rows."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from gaugelake.functions.times import month_columns
from gaugelake.sources.snapshot import STORED_SCHEMA


def with_query_result(query):
    """Parametrize a test so its ``result`` fixture holds the output of ``query`` for each site."""
    return pytest.mark.parametrize("query", [query])


def _to_arrow_table(data):
    return data.toArrow() if hasattr(data, "toArrow") else data


def collect_rows(data):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in _to_arrow_table(data).columns)))


def read_table_rows(site, name):
    return collect_rows(pq.read_table(Path(site, f"{name}.parquet")))


def run_sql(site, sql):
    with duckdb.connect() as connection:
        for name in ("staged_readings", "stored_readings"):
            connection.register(name, pq.read_table(Path(site, f"{name}.parquet")))
        return connection.sql(sql).to_arrow_table()


def make_readings_df(spark, rows):
    """Build a readings DataFrame from (time, item, value) or (time, item, value, source file, load timestamp) tuples."""
    padded_rows = [(*row, "a.csv", "2025-01-01T00:00:00")[:5] for row in rows]
    return make_df(spark, padded_rows, STORED_SCHEMA).select("*", *month_columns())


def make_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Return the column names of each shuffle exchange in a DataFrame's physical plan."""

    def iter_exchange_columns(node):
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())
        for index in range(node.children().size()):
            yield from iter_exchange_columns(node.children().apply(index))

    return list(
        iter_exchange_columns(df._jdf.queryExecution().executedPlan().initialPlan())
    )


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return actual == wanted


def assert_same_rows(actual, wanted):
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual, wanted = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, wanted)
    )
    for left, right in zip(actual, wanted):
        rows_match = left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
        assert (
            rows_match
        ), f"got {left}, wanted {right} ({len(actual)} and {len(wanted)} rows)"
    assert len(actual) == len(wanted), f"got {len(actual)} rows, wanted {len(wanted)}"


def assert_matches_sql(result, site, sql):
    actual = _to_arrow_table(result)
    wanted = run_sql(site, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, wanted)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, wanted {schemas[1]}"
    assert_same_rows(actual, wanted)
