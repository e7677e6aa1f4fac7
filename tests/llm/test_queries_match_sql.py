"""Check that text queries match their reference SQL, which does not rely on hashing."""

import pytest

from strayscan.llm import queries
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["benchmark_contamination", "near_duplicates"],
)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert assert_matches_sql(query(spark, sample_dir), sample_dir, sql) > 0
