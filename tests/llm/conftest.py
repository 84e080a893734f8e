"""Shared fixtures for the text operator tests."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample(medium: str) -> list[dict]:
    return pq.read_table(f"{medium}/documents.parquet").to_pylist()
