import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs; made up for the tests."""
    def build(rows, source="a"):
        return spark.createDataFrame(
            [(i, text, None, source, None if text is None else len(text)) for i, text in rows],
            DOCUMENTS)
    return build
