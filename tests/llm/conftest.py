import pytest
from tokenizers import Tokenizer

from creditloom.llm.queries import TOKENIZER_FILE
from creditloom.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def definition(spark) -> str:
    return read_tokenizer(spark, TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(definition):
    """Return a function that encodes text to token IDs directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
