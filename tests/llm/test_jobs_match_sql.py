"""Test that jobs expressible in SQL return the same rows as their DuckDB reference queries."""

import duckdb
import pytest

from quayside.llm import jobs, jobs_sql
from tests.comparison import assert_rows


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "repeated_lines", "quality_verdicts"]
)
def test_corpus_job_matches_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(jobs_sql, name.upper()))
        result_df = getattr(jobs, name)(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
