"""Check that corpus queries with a SQL equivalent return the same results as that SQL."""

import duckdb
import pytest

from tests.support import assert_tables_equal
from tillsight.llm import queries


@pytest.mark.parametrize(
    "name", ["archived_pages", "near_duplicate_groups", "top_inner_products"]
)
def test_query_matches_sql_on_sample_tables(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.read_sql_statement(name)).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, small_dir).toArrow(), expected)
