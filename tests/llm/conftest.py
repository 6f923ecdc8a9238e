from __future__ import annotations

import os

import pytest

from pairloom.llm.queries import TOKENIZER_FILE
from tests.databases import ReferenceDatabase
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return ReferenceDatabase(
        corpora.write_tables(tmp_path_factory.mktemp("odd_corpus"))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return ReferenceDatabase(
        corpora.write_tables(tmp_path_factory.mktemp("empty_corpus"), empty=True)
    )


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
