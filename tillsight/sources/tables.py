"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.errors import MissingInputError
from tillsight.sources import filesystem
from tillsight.sources.schemas import INPUT_SCHEMAS, to_ddl


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingInputError`` listing any required columns missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingInputError(
            f"Table '{table_name}' lacks the columns: {', '.join(missing)}."
        )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    The stored columns are validated first: an explicit schema would silently fill a missing column
    with nulls, and cleaning would then drop every row.
    """
    path = input_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"Input table '{name}' was not found at {path}.")
    schema = INPUT_SCHEMAS[name]
    require_columns(spark.read.parquet(path), schema, name)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as model parameters."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
