from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from starsift.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import tokenizer_file
from tests.tables import table_rows


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in table_rows(sample_folder, "documents")
    }


@pytest.fixture(scope="session")
def sample_labels(sample_folder) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"] for row in table_rows(sample_folder, "labels")
    }


@pytest.fixture(scope="session")
def byte_ids():
    """Return a function that computes reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
