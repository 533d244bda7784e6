"""Test helpers for building small inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.plans.catalog import discover_jobs, load_sql_statement
from tillsight.sources import filesystem
from tillsight.sources.schemas import INPUT_SCHEMAS, to_ddl
from tillsight.sources.tables import create_small_table


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


@contextmanager
def failing_at(name, after_commit=False):
    """Inject and expect a failure just before or after an output under ``name`` is committed."""
    original_touch = filesystem.touch

    def touch_with_failure(spark, path):
        if f"/{name}/" not in path or after_commit:
            original_touch(spark, path)
        if f"/{name}/" in path:
            raise OSError("failure made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "touch", touch_with_failure)
        with pytest.raises(
            (OSError, StreamingQueryException), match="made up for the test"
        ):
            yield


def parse_timestamp(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_invoice_line(
    invoice_no,
    customer_id,
    invoice_date,
    stock_code="A",
    quantity=1,
    price="5",
    **overrides,
):
    """Build a raw invoice line. The ``received`` timestamp defaults to the invoice date."""
    return (
        invoice_no,
        stock_code,
        overrides.get("description", "mug"),
        quantity,
        parse_timestamp(invoice_date),
        None if price is None else Decimal(price),
        customer_id,
        overrides.get("country", "UK"),
        parse_timestamp(overrides.get("received", invoice_date)),
    )


def table(spark, name, records):
    """Create a multi-partition DataFrame with the schema of the named input table."""
    return create_small_table(spark, records, INPUT_SCHEMAS[name]).repartition(3)


def write_rows(path, name, records):
    """Write one Parquet file with an input table's schema. Requires an active SparkSession."""
    column_types = INPUT_SCHEMAS[name]
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(column_types)))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(column_types, r)) for r in records], schema),
        path,
    )


def write_tables(folder, **tables):
    for name, records in tables.items():
        write_rows(f"{folder}/{name}.parquet", name, records)
    return str(folder)


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls last."""
    records = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, records), key=lambda row: [(v is None, v) for v in row])


def count_scanned_rows(df):
    """Return the file scan's output row count. The plan must have one scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def run_jobs(spark, data_dir, names):
    """Run jobs concurrently. Each returned future holds the job's Arrow table or exception."""

    def run_job(name):
        return discover_jobs()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def run_sql(data_dir, name):
    """Run a job's SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for source in INPUT_SCHEMAS:
            path = Path(data_dir, f"{source}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {source} AS FROM '{path}'")
        return connection.sql(load_sql_statement(name)).to_arrow_table()


def _to_sorted_tuples(result):
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_sort_key
    )


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
