"""Extract fixed-length vectors of stylometric text features that are independent of language and topic."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from itertools import product
from operator import eq

import numpy as np

CHARACTER_KINDS = ("lower", "upper", "digit", "space", "break", "stop", "pause", "sign")

_WORD_FEATURES = (
    "length",
    "brevity",
    "word_length",
    "short_words",
    "vocabulary",
    "commonest_word",
    "stutters",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
    "line_length",
)

# Character-class bigram frequencies, followed by word and line statistics.
FEATURES = (*map("_".join, product(CHARACTER_KINDS, repeat=2)), *_WORD_FEATURES)

_STOPS = ".?。？"
_PAUSES = ",;:'\"()-’“”«»、，"
_PHRASE_WORDS = 5
_MAX_SHORT_WORD_LENGTH = 3
_UNICODE_PLANE_SIZE = 1 << 16


def _classify_character(character: str) -> str:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return "upper" if character.isupper() else "lower"
    if character.isspace():
        return "break" if character == "\n" else "space"
    if character.isdigit():
        return "digit"
    return (
        "stop" if character in _STOPS else "pause" if character in _PAUSES else "sign"
    )


class TextFeatureExtractor:
    """Computes the ``FEATURES`` vector for a text. Each value ranges from 0 to approximately 1."""

    def __init__(self) -> None:
        self._kinds = np.array(
            [
                CHARACTER_KINDS.index(_classify_character(chr(code_point)))
                for code_point in range(_UNICODE_PLANE_SIZE)
            ],
            np.uint8,
        )

    def describe(self, text: str) -> np.ndarray:
        # Code points beyond the Basic Multilingual Plane (mostly emoji) are clipped to its last entry, a "sign".
        char_classes = self._kinds.take(
            np.frombuffer(f"\n{text}\n".encode("utf-32-le"), "<u4"), mode="clip"
        )
        bigram_counts = np.bincount(
            char_classes[:-1] * len(CHARACTER_KINDS) + char_classes[1:],
            minlength=len(CHARACTER_KINDS) ** 2,
        )
        return np.concatenate(
            [np.sqrt(bigram_counts / (len(char_classes) - 1)), _word_statistics(text)],
            dtype=np.float32,
        )


def _word_statistics(text: str) -> list[float]:
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    word_counts = Counter(words)
    n_words = max(1, len(words))

    def duplicate_ngram_ratio(n: int) -> float:
        ngram_count = max(0, len(words) - n + 1)
        return (
            ngram_count - len(set(zip(*(words[start:] for start in range(n)))))
        ) / n_words

    return [
        math.log(n_words) / 10,
        1 / math.sqrt(n_words),
        math.log1p(len(text) / n_words) / 3,
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= _MAX_SHORT_WORD_LENGTH
        )
        / n_words,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(words) - len(word_counts)) / n_words,
        duplicate_ngram_ratio(2),
        duplicate_ngram_ratio(_PHRASE_WORDS),
        (len(lines) - len(set(lines))) / max(1, len(lines)),
        math.log1p(n_words / max(1, len(lines))) / 10,
    ]
