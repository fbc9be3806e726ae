"""Shared test helpers, including order-insensitive row comparison with float tolerance."""

import math
import os
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from starcast.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

_ID = pa.string()
_RATING = [("user_id", _ID), ("business_id", _ID), ("stars", pa.float64())]
_LINE = [("file_name", _ID), ("line_no", pa.int64()), ("line_text", pa.string())]
_TIME = pa.timestamp("us")
_ARROW_FIELDS = {
    "train_ratings": _RATING,
    "target_pairs": _RATING,
    "stored_scores": [*_RATING[:2], ("predictor", _ID), ("score", pa.float64())],
    "user_profiles": [
        ("user_id", _ID),
        ("average_stars", pa.float64()),
        ("friends", pa.list_(_ID)),
        ("compliments", pa.map_(_ID, pa.int64())),
    ],
    "businesses": [
        *_RATING[1:],
        ("review_count", pa.int64()),
        ("is_open", pa.int32()),
        ("attributes", pa.map_(_ID, pa.string())),
    ],
    "checkins": [("business_id", _ID), ("slots", pa.map_(_ID, pa.int64()))],
    "rating_feed": [
        ("event_id", pa.int64()),
        *_RATING,
        ("rated_at", _TIME),
        ("arrived_at", _TIME),
    ],
}


def write_parquet(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of ``table_name``."""
    schema = pa.schema(_ARROW_FIELDS.get(table_name, _LINE))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalise_value, value))
    return value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _is_close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, converting arrays and structs to tuples."""
    return sorted(map(_normalise_value, df.toArrow().to_pylist()), key=_sort_key)


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(_normalise_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(query, folder):
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = os.path.join(folder, f"{table_name}.parquet")
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, folder):
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    expected = run_sql(query, folder)
    assert df.columns == expected.column_names
    assert_rows(df, expected.to_pylist())


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_operator_metric(df, operator, metric_name="numOutputRows"):
    """Execute a DataFrame and sum a metric over the plan nodes whose name contains ``operator``."""

    def sum_subtree(node):
        name = node.nodeName()
        metric = node.metrics().get(metric_name)
        value = metric.get().value() if operator in name and metric.isDefined() else 0
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df = df.select("*")
    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def capture_executed_plans():
    """Capture the physical plan of every Parquet write and ``toArrow`` call in the block."""
    plans = []

    def spy_on(owner, method, get_df):
        original = getattr(owner, method)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return original(self, *args, **kwargs)

        return patch.object(owner, method, wrapper)

    write_spy = spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    with write_spy, spy_on(DataFrame, "toArrow", lambda df: df):
        yield plans


@contextmanager
def inject_failure(owner, method):
    """Simulate a job crash by making ``owner.method`` raise, and assert that the block fails."""
    with patch.object(owner, method, side_effect=RuntimeError("stopped by the test")):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
