import pytest

from tests.llm.corpus import documents, edge_case_documents
from tillcast.llm.lookups import BROADCAST_ROWS_SETTING


@pytest.fixture
def odd_docs(spark):
    return edge_case_documents(spark)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def never_broadcast(settings):
    """Disable broadcast joins to exercise the query plans used for large tables."""
    settings({BROADCAST_ROWS_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
