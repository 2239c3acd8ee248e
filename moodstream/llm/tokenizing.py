"""Tokenization with the `tokenizers` library, caching token ids per word when that does not change the result."""

from __future__ import annotations

import functools
import itertools
import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moodstream.llm.arrays import to_binary_array, sizes_to_offsets, flat_bytes
from moodstream.llm.words import PRESERVE_CASE, split_words

MAX_CACHE_BYTES = 64 * 2**20

# Config of a word-level BPE tokenizer, which tokenizes each word independently of its context.
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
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
    },
}
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
# Exclude "|" because it follows a letter in special tokens such as <|endoftext|>, which must not be split.
_IS_PUNCTUATION = bytes(
    chr(byte) in string.punctuation.replace("|", "") for byte in range(256)
)

# A word of Latin-1 letters is a single pre-token normalized per character, so it can be passed directly to the model.
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LATIN1_WORD_PATTERN = re.compile(f"[{_LATIN1_LETTERS}]+")


class TextEncoder:
    """Encoder that runs the full tokenizer pipeline on each text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def id_limit(self) -> int:
        """Return the maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into flat token ids and per-text offsets, without adding special tokens."""
        encoded = [
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            itertools.chain.from_iterable(encoded), np.uint32
        ), sizes_to_offsets(list(map(len, encoded)))


class WordEncoder(TextEncoder):
    """Encoder that caches token ids per word and only tokenizes cache misses."""

    def __init__(self, definition: str, max_bytes: int = MAX_CACHE_BYTES):
        super().__init__(definition)
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._as_model_reads = {
            ord(char): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char))[
                0
            ][0]
            for char in _LATIN1_LETTERS
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, PRESERVE_CASE, _punctuation_after_letters)
        id_bytes, byte_offsets = flat_bytes(
            self._ids_of(words.vocabulary).take(words.codes)
        )
        return id_bytes.view(np.uint32), byte_offsets[words.bounds] // 4

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._words, self._ids = (
                column[: len(column) // 2] for column in (self._words, self._ids)
            )
        codes = pc.index_in(self._words, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
            codes.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(vocabulary.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        model = self._tokenizer.model
        ids = []
        offsets = [0]
        for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            if _LATIN1_WORD_PATTERN.fullmatch(word):
                ids += [
                    token.id
                    for token in model.tokenize(word.translate(self._as_model_reads))
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, to_binary_array(np.array(ids, np.uint32), np.array(offsets))]
        )


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str, job: str = "") -> TextEncoder:
    """The fastest exact encoder for a `tokenizer.json`. The tasks of one `job` in one process share it."""
    config = json.loads(definition)
    is_word_level = (
        all(
            config.get(step) == expected
            for step, expected in _WORD_LEVEL_CONFIG.items()
        )
        and not config["model"].get("dropout")
        and all(map(_stays_in_one_word, config["added_tokens"]))
    )
    return WordEncoder(definition) if is_word_level else TextEncoder(definition)


def _stays_in_one_word(token: dict) -> bool:
    content = token["content"].encode()
    is_unsplit = content.split() == [content] and not len(
        _punctuation_after_letters(content)
    )
    return is_unsplit and not token["single_word"] and not token["normalized"]


def _punctuation_after_letters(text: bytes) -> np.ndarray:
    is_letter, is_punctuation = (
        np.frombuffer(text.translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION)
    )
    return np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
