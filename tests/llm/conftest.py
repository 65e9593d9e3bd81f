"""Shared fixtures for the corpus tests."""

import pytest
import tiktoken

from railtide.llm.bpe import Tokenizer
from tests.support import configured


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="package")
def library_encoding(tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
