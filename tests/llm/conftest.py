import pytest

from cardsieve.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from cardsieve.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request):
    return resolve_tokenizer_path(request.param)
