import pytest
from tokenizers import Tokenizer

from shelfpick.llm.bpe import resolve_tokenizer_path
from shelfpick.llm.plans import TOKENIZER
from tests.support import settings


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def ids_of(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
