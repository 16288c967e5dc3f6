"""Fixtures that load the vocabularies in TOKENIZER_DIR with their native tokenizer libraries."""

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airshed.llm.queries import BYTE_RANKS, BYTE_TOKENIZER, WORD_TOKENIZER
from airshed.llm.vocabularies import SPLIT_PATTERN, read_ranks, resolve_vocabulary_path


class Vocabulary:
    """A reference tokenizer that encodes whole texts with the tokenizer file's native library."""

    def __init__(self, name):
        self.file = resolve_vocabulary_path(name)
        if name.endswith(".json"):
            tokenizer = Tokenizer.from_file(self.file)
            self._encode = lambda text: tokenizer.encode(
                text, add_special_tokens=False
            ).ids
        elif name.endswith(".model"):
            self._encode = SentencePieceProcessor(model_file=self.file).encode
        else:
            ranks = read_ranks(self.file)
            self._encode = tiktoken.Encoding(
                name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

    def ids(self, text):
        return self._encode(text or "")


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def ranks():
    return Vocabulary(BYTE_RANKS)
