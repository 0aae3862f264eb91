import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table
from tests.support import setting


@pytest.fixture
def odd_docs(spark):
    return table(spark, "documents", EDGE_CASE_DOCUMENTS)


@pytest.fixture
def tiny_batches(spark):
    """Lower the Arrow batch size so that Python workers receive groups in multiple batches."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        yield
