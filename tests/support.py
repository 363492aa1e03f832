"""Helpers for building input tables and comparing rows."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.sources.tables import SCHEMAS


def for_job(name):
    """Parametrize a test so that the `result` fixture runs the named job."""
    return pytest.mark.parametrize("job", [name])


class InputTables:
    """A directory containing all input tables in Parquet format."""

    def __init__(self, path: Path):
        self.path = path

    @classmethod
    def create(cls, path: Path, **rows_by_table):
        """Write all input tables under `path`. Tables not listed in `rows_by_table` are empty."""
        for name in SCHEMAS:
            write_rows(path / f"{name}.parquet", name, rows_by_table.get(name, []))
        return cls(path)

    @cache
    def __getitem__(self, name):
        return pq.read_table(self.path / f"{name}.parquet").to_pylist()

    def query(self, sql):
        with duckdb.connect(config={"threads": 2}) as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.path / name}.parquet'"
                )
            cursor = connection.execute(sql)
            column_names = [column[0] for column in cursor.description]
            return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def write_rows(path: Path, table_name, rows):
    """Write dict rows to one Parquet file using the table's schema. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or the name of an input table."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=repr,
    )


def pick(row, columns):
    return {name: row[name] for name in columns.split()}


def group_rows(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(pick(row, key_columns).values())].append(row)
    return groups


def deduplicate_rows(rows, key_columns):
    """Return the first row for each key, sorted by key."""
    return [group[0] for _, group in sorted(group_rows(rows, key_columns).items())]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance for rounding."""

    def sort_rows(rows):
        def sort_key(row):
            return sorted(
                (isinstance(value, float), name, repr(value))
                for name, value in row.items()
            )

        return sorted(rows, key=sort_key)

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
                or math.isnan(left)
                and math.isnan(right)
            )
        return left == right and type(left) is type(right)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        assert all(
            values_equal(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
