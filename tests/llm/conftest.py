import pytest

from mapslice.llm.tables import read_documents


@pytest.fixture(scope="session")
def sample_texts(spark, data_dir) -> dict[int, str]:
    return {row.doc_id: row.text for row in read_documents(spark, data_dir).collect()}
