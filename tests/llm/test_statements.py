import pytest

from rankcast.llm import queries, queries_sql
from tests.compare import assert_same_table, connect

CASES = {
    "documents": (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    "embeddings": (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
}


@pytest.mark.parametrize("table", CASES)
def test_duplicate_groups_match_reference_sql(spark, data_dir, table):
    query, reference_sql = CASES[table]
    assert_same_table(
        query(spark, data_dir).toArrow(),
        connect(data_dir, [table]).sql(reference_sql).to_arrow_table(),
    )
