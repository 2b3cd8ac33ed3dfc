from __future__ import annotations

import pytest

from starload.llm import jobs
from starload.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def packing_tokenizer() -> str:
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def counting_tokenizer() -> str:
    return resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return resolve_tokenizer_path(jobs.LANGUAGE_VOCABULARY)
