"""Fixtures for the corpus tests."""

import os
from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from leafline.llm.jobs import TOKENIZER_FILE
from leafline.session import overridden


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes a full text with ``tokenizers`` to get reference token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE coalescing so that small tables span multiple partitions, as large ones do."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
