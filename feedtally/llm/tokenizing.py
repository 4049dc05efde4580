"""Load pretrained tokenizers from vocabulary files and encode text as token ids."""

import base64
import json
import os
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import regex
import tiktoken
import tokenizers
from pyspark.sql import Column

from feedtally.llm.columns import apply_text_udf

# Pre-tokenization regex that byte-level BPE uses to split text into words before merging bytes.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s+"
)

# The lookahead in that pattern overflows the regex engine's stack on very long whitespace runs.
_LONG_WHITESPACE_THRESHOLD = 100_000


class Tokenizer(Protocol):
    """Encodes text as token ids. Serialized with tasks, so executors need no vocabulary file."""

    version: str

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids as a uint32 array, without adding special tokens."""


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer from a Hugging Face `tokenizers` JSON file or a `.tiktoken` rank file.

    `directory` defaults to the TOKENIZER_DIR environment variable. JSON files produce the same ids
    as `tokenizers`, but plain byte-level BPE models run on tiktoken, which is several times faster.
    """
    return _load_from_path(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in each text, or 0 for null."""
    return apply_text_udf(lambda value: len(tokenizer.encode(value)), text, "bigint")


class _TiktokenTokenizer:
    def __init__(
        self, version: str, ranks: dict[bytes, int], special_tokens: dict[str, int]
    ):
        self.version = version
        self._ranks = ranks
        self._specials = special_tokens

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            self.version,
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._specials,
        )

    def encode(self, text: str) -> np.ndarray:
        parts = (
            text[start:end]
            for start, end in pairwise([0, *self._gap_ends(text), len(text)])
        )
        encode = self._encoding.encode_to_numpy
        return np.concatenate([encode(part, allowed_special="all") for part in parts])

    def _gap_ends(self, text: str) -> list[int]:
        """Return offsets where the regex would split long whitespace runs: before the last char."""
        if len(text) <= _LONG_WHITESPACE_THRESHOLD:
            return []
        return [
            match.end() - 1
            for match in regex.finditer(r"\p{White_Space}{64,}", text)
            if match.end() < len(text)
            and not text.startswith(tuple(self._specials), match.end())
        ]


class _HuggingFaceTokenizer:
    def __init__(self, version: str, model: tokenizers.Tokenizer):
        model.no_truncation()
        model.no_padding()
        self.version, self._model = version, model

    def encode(self, text: str) -> np.ndarray:
        return np.array(
            self._model.encode(text, add_special_tokens=False).ids, np.uint32
        )


@cache
def _load_from_path(path: Path) -> Tokenizer:
    content = path.read_text("utf-8")
    if path.suffix == ".tiktoken":
        lines = map(str.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return _TiktokenTokenizer(path.stem, ranks, {})
    model = tokenizers.Tokenizer.from_str(content)
    if not _is_tiktoken_compatible(model):
        return _HuggingFaceTokenizer(path.stem, model)
    special_tokens = {
        token.content: rank for rank, token in model.get_added_tokens_decoder().items()
    }
    byte_decoder = _build_byte_decoder()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model.get_vocab().items()
        if token not in special_tokens
    }
    return _TiktokenTokenizer(path.stem, ranks, special_tokens)


def _is_tiktoken_compatible(model: tokenizers.Tokenizer) -> bool:
    """Check whether tiktoken's lowest-id-first merging reproduces this tokenizer's ids.

    This holds for a plain byte-level BPE whose ids follow merge order and whose merges encode each
    vocabulary entry as a single token, since no other pair can then produce that entry.
    """
    config = json.loads(model.to_str())
    bpe = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported_options += map(
        bpe.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in config["added_tokens"]:
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        bpe["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_tokens = ["".join(pair) for pair in bpe["merges"]]
    ids = [bpe["vocab"][token] for token in merged_tokens]
    tokenize = model.model.tokenize
    return ids == sorted(ids) and all(
        len(tokenize(token)) == 1 for token in merged_tokens
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 back to the non-printable bytes they encode in byte-level BPE."""
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, start=256))
