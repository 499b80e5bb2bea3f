"""Reference tokenizer fixture for verifying tokenization against the `tokenizers` library."""

import pytest
from tokenizers import Tokenizer

from cardsentry.llm.byte_pairs import get_vocabulary_path


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
