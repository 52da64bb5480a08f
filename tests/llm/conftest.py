import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case rows, plus a duplicate row, a reused ID with new text and two null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (5, "two words"),
        (3, prose(3)),
        (None, prose(4)),
        (None, None),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    ids, texts = zip(*odd_rows)
    return with_clashing_columns(make_documents_df(spark, texts, ids))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
