import pytest

from candlewick.llm import queries


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir) -> list[tuple[int, str]]:
    return [
        tuple(row)
        for row in queries.load(spark, sample_dir).select("doc_id", "text").collect()
    ]
