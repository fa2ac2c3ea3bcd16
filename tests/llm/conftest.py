import base64
import os
from pathlib import Path

import pytest
import tiktoken

from shelfmate.llm import bpe


@pytest.fixture(scope="session")
def tokenizer():
    return bpe.Tokenizer.read()


@pytest.fixture(scope="session")
def expected_ids():
    """Return a reference encoder that maps text to token IDs using tiktoken."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
