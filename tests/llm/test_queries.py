"""Test corpus queries that can be expressed in SQL against their SQL specifications."""

import pytest

from patronage.llm.queries import similar_document_groups, url_verdicts
from patronage.specs import load_specification
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize("query", [similar_document_groups, url_verdicts])
def test_query_matches_sql_specification(spark, data_dir, query):
    input_dir = str(data_dir / "sf0.01")
    assert_same_table(
        query(spark, input_dir), run_sql(load_specification(query.__name__), input_dir)
    )
