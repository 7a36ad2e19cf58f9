import base64
import os
from pathlib import Path

import pytest
import tiktoken

from shelfmatch.llm.vocabularies import vocabulary_path
from tests.llm import corpora

# The published pre-tokenization regex for the rank files, duplicated so the tests do not depend on the library's copy.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of vocabulary files.")


@pytest.fixture(scope="session")
def ranks_path(vocabularies):
    return vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def plain_encoding(ranks_path):
    """Build a reference tiktoken encoding from the same vocabulary, for encoding texts without chunking."""
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def odd_rows():
    return corpora.edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpora.with_conflicting_columns(corpora.make_documents(spark, odd_rows))


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpora.make_documents(spark, [])


@pytest.fixture(params=["broadcast joins", "shuffled joins"])
def either_plan(request):
    """Run a test once with the default query plans and once with the plans for large tables."""
    if request.param == "shuffled joins":
        request.getfixturevalue("as_if_huge")
