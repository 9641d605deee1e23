"""Helpers for writing small test tables, comparing results and injecting failures."""

import io
import math
import re
import threading
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.definitions import render_sql
from starcast.sources import storage
from starcast.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "map<string,bigint>": pa.map_(pa.string(), pa.int64()),
}


def to_arrow_table(name, rows):
    """Build an Arrow table with the schema of table ``name``.

    Rows are dicts, or tuples in column order. Omitted columns are null.
    """
    ddl_tokens = [token.rstrip(",") for token in SCHEMAS[name].split()]
    schema = pa.schema(zip(ddl_tokens[::2], map(_ARROW_TYPES.get, ddl_tokens[1::2])))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **rows):
    """Write every source table as Parquet, empty unless rows are given, and return the directory."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def with_line_numbers(rows):
    """Prepend a 1-based ``line_no`` to each row."""
    return [(line_no, *row) for line_no, row in enumerate(rows, 1)]


def run_sql(data_dir, query):
    """Run a DuckDB query on the source tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(query))


def run_sql_definition(data_dir, name):
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    return run_sql(data_dir, render_sql(name))


def collect_rows(result):
    """Collect a DataFrame or an Arrow table into a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-10, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames, Arrow tables or lists of tuples are equal, ignoring row order.

    Rows are aligned by sorting on their non-float values; floats are compared within ``tolerance``.
    """

    def sort_rows(result):
        rows = result if isinstance(result, list) else collect_rows(result)
        return sorted(
            rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(result, data_dir, name):
    """Assert that a job's column names, types and rows match its SQL definition."""
    actual = result.toArrow()
    expected = run_sql_definition(data_dir, name)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def assert_scalable(*plans):
    """Assert that the physical plans avoid operations that scale poorly.

    Rejects cross and nested-loop joins, row-at-a-time Python UDFs, unpartitioned windows and
    scans of unused text columns.
    """
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
        )
        assert not re.search("ReadSchema: .*(review_text|tip_text|caption)", plan)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(monkeypatch, owner, name, when=lambda *args: True, after=False):
    """Patch ``owner.name`` to raise ``SimulatedJobFailure`` when ``when(*args)`` is true.

    If ``after`` is set, the original function runs before the failure is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args):
        if not when(*args):
            return original(*args)
        if after:
            original(*args)
        raise SimulatedJobFailure(f"stopped in {name}")

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        yield


@contextmanager
def stopping_at_commit(monkeypatch, change, after=False):
    """Inject a failure just before or after a table commits ``change``; expect the block to raise."""

    def is_target_commit(spark, path, document):
        return "/commits/" in path and document["change"].startswith(change)

    with stopping(monkeypatch, storage, "publish_json", is_target_commit, after):
        with pytest.raises(Exception, match="stopped in publish_json"):
            yield


@contextmanager
def losing_the_executor(spark, every_seconds=1.0):
    """Simulate executor loss in local mode by periodically dropping shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = java_context.sc().env()

    def drop_executor_state():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_state)
    thread.start()
    try:
        yield
        assert thread.is_alive()
    finally:
        stop_event.set()
        thread.join()
