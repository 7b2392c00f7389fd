"""Tests that queries with a plain SQL equivalent return the same rows as that SQL run in DuckDB."""

import duckdb
import pytest

from hearthlake.llm import queries, statements
from tests.support.spark import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.words_without_repeats, statements.SUBSTRING_DEDUP_SQL),
    ],
    ids=["nearest_embeddings", "words_without_repeats"],
)
def test_query_matches_sql_on_sample_data(spark, portal_tables, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{portal_tables}/{table}.parquet'"
            )
        expected = conn.sql(sql)
        actual_df = query(spark, portal_tables)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
