"""Helpers for building inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratafold import Table
from stratafold.sources.schemas import SCHEMAS, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(source, rows):
    """Build an Arrow table with a source table's schema from dicts. Missing columns are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[source].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_source_df(spark, source, rows):
    """Build a DataFrame with a source table's schema."""
    return spark.createDataFrame(
        make_arrow_table(source, rows), to_ddl(SCHEMAS[source])
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples, using Arrow to keep Python workers out of the plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_sources(folder, **tables):
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def rows_of(result):
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort rows as `rows_of` does: by non-float values first, with floats as tie-breakers."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(rows, key=sort_key)


def assert_matches_sql(result, sql, folder):
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""
    actual = result.toArrow()
    expected = pa.table(connect_duckdb(folder).sql(sql))
    assert _describe_fields(actual.schema) == _describe_fields(expected.schema)
    assert_same_rows(rows_of(actual), rows_of(expected))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of rows match in order, with a relative `tolerance` for floats."""
    for left, right in zip(actual, expected):
        is_match = left == right or all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert is_match, (left, right)
    assert len(actual) == len(expected), (len(actual), len(expected))


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_before_publishing(table_name, version):
    """Simulate a crash after the table's data is written but before `version` is published."""

    def publish_or_fail(table, *args, original_publish=Table._publish):
        if (table.spec.name, table.version + 1) == (table_name, version):
            raise SimulatedFailure
        original_publish(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "_publish", publish_or_fail)
        yield


def _is_close(left, right, tolerance):
    both_floats = isinstance(left, float) and isinstance(right, float)
    within_tolerance = both_floats and math.isclose(
        left, right, rel_tol=tolerance, abs_tol=1e-12
    )
    # NaN != NaN, so fall back to comparing reprs.
    return within_tolerance or left == right or repr(left) == repr(right)


def _describe_fields(fields):
    return [(field.name, _type_name(field.type)) for field in fields]


def _type_name(dtype):
    if pa.types.is_list(dtype):
        return [_type_name(dtype.value_type)]
    return _describe_fields(dtype) if pa.types.is_struct(dtype) else str(dtype)
