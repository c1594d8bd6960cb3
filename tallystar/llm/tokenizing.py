"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Sequence

from tokenizers import Tokenizer

# Config of lowercasing BPE tokenizers with end-of-word suffixes. Their tokens never span whitespace
# or join letters to trailing punctuation, so each word can be encoded independently.
_WORDWISE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORDWISE_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}

_LATIN_WORD = re.compile(r'([A-Za-zÀ-ÖØ-öø-ÿ]+)([!"#$%&()*,.:;?]*)')

# About 150 MB per worker.
WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordTokenCache(dict):
    """Bounded cache of packed token ids by word, which calls the tokenizer on a miss."""

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._merge = tokenizer.model.tokenize
        # A run of lowercase letters is one pre-token, so byte-level mapping can be done per letter.
        letters = filter(_LATIN_WORD.fullmatch, map(chr, range(256)))
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word.decode())
        if len(self) >= self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(self._capacity // 8 + 1):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if not (latin_match := _LATIN_WORD.fullmatch(word)):
            return _pack_token_ids(
                self._tokenizer.encode(word, add_special_tokens=False).ids
            )
        if (letters := latin_match[1].lower()) != word:
            return self[letters.encode()] + self[latin_match[2].encode()]
        return _pack_token_ids(
            [token.id for token in self._merge(word.translate(self._spelling))]
        )


def make_text_encoder(
    tokenizer_json: str, capacity: int = WORD_CACHE_SIZE
) -> Callable[[bytes], bytes]:
    """Return a function that encodes a full UTF-8 text as little-endian uint32 token ids.

    ``tokenizer_json`` is the content of a tokenizer's JSON file. The ids match
    ``encode(text, add_special_tokens=False)`` with truncation and padding disabled.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_wordwise = (
        config["normalizer"] == _WORDWISE_NORMALIZER
        and config["pre_tokenizer"] == _WORDWISE_PRE_TOKENIZER
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
    if not is_wordwise:
        return lambda text: _pack_token_ids(
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )
    encode_word = _WordTokenCache(tokenizer, capacity).__getitem__
    return lambda text: b"".join(map(encode_word, text.split()))
