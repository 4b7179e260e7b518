import pytest


@pytest.fixture
def documents(spark):
    """Rows of (doc_id, text, source), and an extra column, as a table of documents."""
    def make(rows, schema="doc_id bigint, text string, source string, rows int"):
        return spark.createDataFrame([(*r, *[None] * (schema.count(",") + 1 - len(r))) for r in rows], schema)
    return make
