"""Batch encoding of texts into token ids using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopmill.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from shopmill.llm.words import utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 256

# UTF-8 lead bytes of whitespace characters, plus the remaining control codes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON on the driver, from ``$TOKENIZER_DIR`` by default."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Batch encoder whose ids are identical to tokenizing each full text without special tokens.

    A byte-level BPE starts a new token at the last space or line feed before a word. For these
    tokenizers, texts are split at those points and each distinct word is encoded once and cached,
    which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _supports_per_word_encoding(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._begins_word = np.ones(256, bool)
        self._begins_word[_WHITESPACE_LEAD_BYTES] = False
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
            self._begins_word[token["content"].encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            return self._encode_strings(texts.fill_null(""))
        content, offsets = utf8_bytes(texts)
        is_boundary = self._word_breaks(content, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(content, boundaries).dictionary_encode()
        cache_idx = self._remember(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_idx]
        lengths = self._offsets[cache_idx + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[boundaries.searchsorted(offsets)],
        )

    def _word_breaks(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag each space or line feed that directly precedes a word in the same text.

        The mask has one element per byte, plus one for the end of the buffer.
        """
        breaks = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero((content[:-1] == 0x20) | (content[:-1] == 0x0A))
        breaks[spaces] = self._begins_word[content[spaces + 1]]
        breaks[offsets[offsets > 0] - 1] = False
        return breaks

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        cache_idx = np.full(len(words), -1)
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_new = cache_idx < 0
        new_words = words.filter(is_new)
        cache_idx[is_new] = len(self._words) + np.arange(len(new_words))

        content, offsets = utf8_bytes(new_words)
        is_string_start = ~self._word_breaks(content, offsets)[offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        token_ids, _ = self._encode_strings(
            to_binary_array(content, offsets[is_string_start])
        )
        ends = lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(
            offsets[1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, token_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_idx

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings[start : start + _STRINGS_PER_CALL].cast(pa.string()).to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded += [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
            list(map(len, encoded))
        )


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config.get("normalizer") is None
        and config["model"].get("type") == "BPE"
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
