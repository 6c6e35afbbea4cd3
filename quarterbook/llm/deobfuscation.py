"""Normalize leetspeak, spaced-out letters and repeated letters using a noisy channel model.

An obfuscated word is expanded into a lattice in which each run of identical characters has several candidate
decodings, each with a channel cost. The Viterbi path under a character language model is the restored word.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.arrays import Ragged, WordCache, find_words, is_whitespace
from quarterbook.llm.char_models import UNIFORM_PROBABILITY

# Maps each digit or symbol to the letters it commonly replaces. An asterisk can mask any vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel costs in nats: decoding a symbol as a letter, dropping a separator, shortening a run,
# and keeping a leetspeak digit or symbol as a literal in the middle of a word.
SUBSTITUTION_COST = 2.0
SPACING_COST = 1.5
REPETITION_COST = 3.0
INTRUSION_COST = 4.0

_WORD_INTERNAL_SYMBOLS = "!*"
_LETTER = r"[^\W\d_]"
_LEET_SYMBOL = f"[{re.escape(''.join(symbol for symbol in LEETSPEAK if symbol not in _WORD_INTERNAL_SYMBOLS))}]"
_OBFUSCATION_PATTERN = re.compile(
    rf"{_LETTER}(?:{_LEET_SYMBOL}|[\W\d_]++{_LETTER})|(?:{_LEET_SYMBOL}|!)\s?{_LETTER}"
)
_REPEATED_LETTER_PATTERN = re.compile(rf"({_LETTER})\1++")
_TRAILING_PUNCTUATION = list(b".,;:!?")
_STEP_CACHE_SIZE = 200_000


def segment_starts(texts: Ragged) -> np.ndarray:
    """Return a mask of word starts. Three or more consecutive single characters count as one spaced-out word."""
    starts, lengths = find_words(texts, ~is_whitespace(texts.values))
    positions = starts.values
    ends = starts.values + lengths
    extra_bytes = (
        lengths
        - 1
        - np.searchsorted([0xC0, 0xE0, 0xF0], texts.values[positions], side="right")
    )
    can_end_run = (extra_bytes == 0) | (
        (extra_bytes == 1) & np.isin(texts.values[ends - 1], _TRAILING_PUNCTUATION)
    )
    continues_run = np.zeros(len(positions) + 1, bool)
    continues_run[1:-1] = (
        (extra_bytes[:-1] == 0) & can_end_run[1:] & (positions[1:] - ends[:-1] == 1)
    )
    continues_run[starts.offsets] = False
    is_merged = continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
    is_start = np.zeros(len(texts.values), bool)
    is_start[positions[~is_merged[:-1]]] = True
    return is_start


def _candidate_arcs(
    character: str, count: int, is_internal: bool, is_last: bool
) -> Iterator[tuple[str, str, float]]:
    """Yield the lattice arcs for a character run as (output text, model input, channel cost)."""
    if character.isalpha():
        yield character * count, character * min(count, 5), 0.0
        yield from (
            (character * length, character * length, REPETITION_COST)
            for length in range(1, min(count, 3))
        )
        return
    letters = (
        ""
        if is_last and character in _WORD_INTERNAL_SYMBOLS
        else LEETSPEAK.get(character, "")
    )
    yield character * count, " ", INTRUSION_COST if is_internal and letters else 0.0
    for letter in letters:
        for repeats in range(1, min(count, 2) + 1):
            yield letter * repeats, letter * repeats, SUBSTITUTION_COST * count
    if is_internal and not character.isalnum():
        yield "", "", SPACING_COST + (INTRUSION_COST if letters else 0.0)


class Deobfuscator:
    """Restores obfuscated text using a single character model table from `fit_char_models`."""

    def __init__(self, model: pa.Table):
        ngrams = model["gram"].to_pylist()
        self._order = max(map(len, ngrams))
        self._shares = dict(zip(ngrams, model["share"].to_numpy().tolist()))
        self._backoffs = dict(
            zip((ngram[:-1] for ngram in ngrams), model["backoff"].to_numpy().tolist())
        )
        self._steps: dict[tuple[str, str], tuple[str, float]] = {}
        self._memo = WordCache(self._restore_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and restore obfuscated words, leaving everything else unchanged."""
        content = Ragged.of_texts(pc.utf8_lower(texts))
        return self._memo(content, segment_starts(content)).texts()

    def _restore_words(self, words: pa.Array) -> Ragged:
        restored = [
            self.decode(word) if self._is_suspect(word) else word
            for word in words.to_numpy(False)
        ]
        return Ragged.of_texts(pa.array(restored, pa.string()))

    def _is_suspect(self, word: str) -> bool:
        """Check whether the word mixes letters with non-letters or has a letter repetition unseen by the model."""
        if _OBFUSCATION_PATTERN.search(word):
            return True
        padded = f" {word} "
        for run in _REPEATED_LETTER_PATTERN.finditer(padded):
            context = "".join(
                char if char.isalpha() else " "
                for char in padded[run.start() - 1 : run.start() + 3]
            )
            if len(run[0]) > 2 or context[-self._order :] not in self._shares:
                return True
        return False

    def _step(self, context: str, symbols: str) -> tuple[str, float]:
        """Return the context after consuming `symbols`, and their negative log-likelihood under the model."""
        if (cached := self._steps.get(key := (context, symbols))) is not None:
            return cached
        cost = 0.0
        for symbol in symbols:
            if symbol != " " or context[-1] != " ":
                ngram = context + symbol
                prob = UNIFORM_PROBABILITY
                for start in reversed(range(len(ngram))):
                    prob = (
                        self._shares.get(ngram[start:], 0.0)
                        + self._backoffs.get(ngram[start:-1], 1.0) * prob
                    )
                context = ngram[1 - self._order :]
                cost = cost - math.log(prob)
        if len(self._steps) >= _STEP_CACHE_SIZE:
            self._steps.clear()
        self._steps[key] = context, cost
        return context, cost

    def decode(self, word: str) -> str:
        """Decode the lowest-cost path through the word's lattice. Ties go to the most literal decoding."""
        stripped = word.rstrip()
        runs = [(character, len(list(run))) for character, run in groupby(stripped)]
        paths = {" ": (0.0, None)}
        for pos, (character, count) in enumerate(runs, 1):
            next_paths = {}
            for output, symbols, penalty in _candidate_arcs(
                character, count, 1 < pos < len(runs), pos == len(runs)
            ):
                for context, (path_cost, backpointer) in paths.items():
                    next_context, cost = self._step(context, symbols)
                    if (
                        next_context not in next_paths
                        or path_cost + penalty + cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = path_cost + penalty + cost, (
                            output,
                            backpointer,
                        )
            paths = next_paths
        backpointer = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + self._step(context, " ")[1],
            )
        ][1]
        parts = [word[len(stripped) :]]
        while backpointer:
            output, backpointer = backpointer
            parts.append(output)
        return "".join(reversed(parts))
