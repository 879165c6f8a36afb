import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from stockmart.llm.vocabulary import DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_FILE}", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that maps a full text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
