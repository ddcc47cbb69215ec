"""Environment prerequisites for the corpus operator tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(autouse=True)
def vocabularies() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabulary files")
