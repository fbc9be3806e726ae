"""Fixtures for the corpus operators."""

import pytest

from starcast.llm.tables import read_table


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds documents from (id, text) rows or texts indexed from 0."""

    def create_df(rows):
        rows = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        ]
        return table(rows, "doc_id bigint, text string")

    return create_df


@pytest.fixture(scope="session")
def sample_texts(spark, small_tables):
    rows = read_table(spark, small_tables, "documents").orderBy("doc_id").collect()
    return [row.text for row in rows]
