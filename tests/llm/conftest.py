from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from fleetlife.llm.pretokens import default_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, FORCE_DISTRIBUTED_CONF
from tests.support import make_df, session_settings


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return default_tokenizer_path()


@pytest.fixture(scope="session")
def library(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(enumerate(EDGE_CASE_TEXTS)))


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, FORCE_DISTRIBUTED_CONF):
        yield
