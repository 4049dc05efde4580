import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred fingerprint component_id epoch tokens tokens_taken key path row "
    "label group weights block in_target column_0 tokenizer_version sequence_id a.b"
).split()


@pytest.fixture
def odd_docs(spark):
    """Return `EDGE_CASE_ROWS` as a DataFrame with extra columns to expose name collisions."""
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])
