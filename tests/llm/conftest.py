import pytest

from tests.llm.samples import make_documents_df, make_edge_case_documents


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    make_documents_df(spark, odd_rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty") / "documents")
    make_documents_df(spark, []).write.parquet(path)
    return spark.read.parquet(path)
