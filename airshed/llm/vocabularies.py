"""Load vocabulary files on the driver and broadcast them to executors."""

import base64
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airshed.llm.batches import BATCH_BYTES, WorkerSingleton, split_bytes
from airshed.llm.sentence_pieces import PieceEncoder
from airshed.llm.words import ID_TYPE, WordEncoder

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, falling back to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file into a mapping from token to rank, which is also the token id."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> WorkerSingleton[WordEncoder | PieceEncoder]:
    """Broadcast an encoder for a SentencePiece ``.model`` or a ``tokenizers`` JSON file."""
    path = Path(tokenizer_file)
    if path.suffix == ".model":
        return WorkerSingleton(spark, PieceEncoder, path.read_bytes(), batch_bytes)
    return WorkerSingleton(
        spark, json_encoder, path.read_text(encoding="utf-8"), batch_bytes
    )


def json_encoder(definition: str, batch_bytes: int = BATCH_BYTES) -> WordEncoder:
    """Build an encoder from tokenizer JSON that doesn't add special tokens, truncate or pad."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encode = _build_fast_path_encoder(tokenizer, added_tokens)

    def encode_words(words: list[str]) -> pa.Array:
        ids = pa.array(map(encode, words), pa.large_list(pa.uint32()))
        return split_bytes(
            ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy()
        )

    special_token_probe = "".join(
        f"a  {content} a\n\n{content}\n\na " for content in added_tokens
    )
    return WordEncoder(encode_words, special_token_probe, batch_bytes)


def _build_fast_path_encoder(
    tokenizer: Tokenizer, added_tokens: list[str]
) -> Callable[[str], list[int]]:
    """Build an encode function that passes plain Latin words directly to the tokenizer's model.

    Normalization and pre-tokenization take three quarters of the library's time, but for such words
    they usually reduce to a per-character mapping. The fast path is used only if it matches the
    full pipeline on sample words.
    """

    def preprocess_char(char: str) -> str:
        if tokenizer.normalizer:
            char = tokenizer.normalizer.normalize_str(char)
        if tokenizer.pre_tokenizer:
            char = "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(char)
            )
        return char

    def encode_full(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_fast(text: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(text):
            return encode_full(text)
        return [token.id for token in tokenize(text.translate(translation_table))]

    tokenize = tokenizer.model.tokenize
    translation_table = {ord(char): preprocess_char(char) for char in f" {_LETTERS}"}
    samples = (
        _LETTERS,
        f" {_LETTERS[::-1]}",
        " theEnd",
        *(f"a{content}" for content in added_tokens),
    )
    return (
        encode_fast
        if all(encode_fast(text) == encode_full(text) for text in samples)
        else encode_full
    )
