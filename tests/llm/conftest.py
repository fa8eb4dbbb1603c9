import pytest
from pyspark.sql import DataFrame

from changewake.llm.queries import load_standard_vocabulary
from changewake.llm.tokenization import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_standard_vocabulary()


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd_docs") / "documents")
    with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS)).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return create_documents_df(spark, [])
