"""Encode text to token IDs with the tokenizers library, caching the result for each distinct word."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarterbook.llm.arrays import Ragged, WordCache, lengths_to_offsets

_PUNCTUATION = ",.!?"
_WORDS_PER_CALL = 64


def is_plain_byte_bpe(definition: str) -> bool:
    """Check whether a tokenizer definition is plain byte-level BPE, whose word boundaries `WordEncoder` can predict."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    is_split_safe = all(
        token["content"].isascii()
        and not set(token["content"]) & set(f" \n{_PUNCTUATION}")
        for token in added_tokens
    )
    has_match_flags = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    return (
        is_byte_level
        and is_split_safe
        and not has_match_flags
        and not config["normalizer"]
        and not config["model"].get("end_of_word_suffix")
    )


def _follows_non_whitespace(content: np.ndarray) -> np.ndarray:
    """Return a mask of the positions, including the end, whose preceding character is definitely not whitespace.

    Non-ASCII whitespace starts with the UTF-8 lead byte C2 or E1 to E3.
    """
    mask = np.append(False, content > 0x20)
    mask[2:] &= content[:-1] != 0xC2
    mask[3:] &= content[:-2] - np.uint8(0xE1) > 2
    return mask


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Mark positions where the pre-tokenizer regex always splits and a split leaves the tokens on both sides unchanged."""
    is_word_start = _follows_non_whitespace(content)[:-1] & (
        (content == 0x20) | (content == 0x0A)
    )
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_word_start[1:] |= is_word_start[:-1] & (content[:-1] == 0x0A) & is_letter[1:]
    for punctuation_byte in _PUNCTUATION.encode():
        is_word_start[1:] |= is_letter[:-1] & (content[1:] == punctuation_byte)
    return is_word_start


class TextEncoder:
    """Encodes whole texts with any tokenizer, without special tokens, padding or truncation."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 2**16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text."""
        return self._ask_library(texts)

    def _ask_library(self, texts: pa.Array) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_numpy(False).tolist(), add_special_tokens=False
        )
        token_ids = [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, token_ids), np.int64)
        return Ragged(
            np.fromiter(chain.from_iterable(token_ids), self._id_type),
            lengths_to_offsets(lengths),
        )


class WordEncoder(TextEncoder):
    """Produces the same IDs as `TextEncoder` several times faster, for tokenizers that satisfy `is_plain_byte_bpe`."""

    def __init__(self, definition: str, end_id: int):
        super().__init__(definition, end_id)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(map(len, tokens), np.int64)
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        content = Ragged.of_texts(texts)
        return self._memo(content, _word_starts(content.values))

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words, batching those that are safe to concatenate and splitting their IDs by byte length."""
        word_bytes = Ragged.of_texts(words)
        starts_with_space = (
            np.append(word_bytes.values, np.uint8(0))[word_bytes.offsets[:-1]] == 0x20
        )
        can_batch = (
            starts_with_space
            & _follows_non_whitespace(word_bytes.values)[word_bytes.offsets[1:]]
        )
        batched_rows = np.flatnonzero(can_batch)
        single_rows = np.flatnonzero(~can_batch)
        batched_words = word_bytes.take(batched_rows)
        batches = Ragged(
            batched_words.values,
            np.append(
                batched_words.offsets[:-1:_WORDS_PER_CALL], batched_words.offsets[-1]
            ),
        )
        token_ids = self._ask_library(batches.texts()).values
        ids_by_word = Ragged(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), batched_words.offsets
            ),
        )
        return (ids_by_word + self._ask_library(words.take(single_rows))).take(
            np.argsort(np.concatenate([batched_rows, single_rows]))
        )
