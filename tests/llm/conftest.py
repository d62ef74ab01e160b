import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from reelyard.llm.corpus import VOCABULARY


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {VOCABULARY}")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a function that encodes text to token IDs directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
