"""Text statistics that distinguish prose from all-caps, symbol-heavy or repetitive text and navigation boilerplate."""

from __future__ import annotations

import operator
import unicodedata
from collections.abc import Iterable

import numpy as np

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "stops_and_commas",
    "other_symbols",
    "words_like_the_last",
    "repeated_word_pairs",
    "repeated_lines",
)
# Number of leading statistics that measure size; the rest are ratios.
_N_SIZE_STATISTICS = 2
# Added to each ratio's denominator to avoid extreme values for very short texts.
_SMOOTHING = 4

_SPACE, _CAPITAL, _LETTER, _DIGIT, _STOP, _SYMBOL = range(6)


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in ".,。、，":
        return _STOP
    category = unicodedata.category(character)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
    )


# Character class lookup for the Basic Multilingual Plane. Higher code points clip to the last entry, a symbol.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(0x10000)], np.uint8
)


def _compute_raw_statistics(text: str) -> tuple[float, ...]:
    char_classes = _CHAR_CLASSES.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    spaces, capitals, letters, digits, stops, symbols = np.bincount(
        char_classes, minlength=_SYMBOL + 1
    ).tolist()
    words = text.split()
    lines = list(filter(str.strip, text.splitlines()))
    n_non_space = len(text) - spaces
    n_bigrams = max(0, len(words) - 1)
    return (
        len(words),
        n_non_space / max(1, len(words)),
        capitals / (capitals + letters + _SMOOTHING),
        digits / (n_non_space + _SMOOTHING),
        stops / (n_non_space + _SMOOTHING),
        symbols / (n_non_space + _SMOOTHING),
        sum(map(operator.eq, words, words[1:])) / (n_bigrams + _SMOOTHING),
        (n_bigrams - len(set(map(hash, zip(words, words[1:])))))
        / (n_bigrams + _SMOOTHING),
        (len(lines) - len(set(lines))) / (len(lines) + _SMOOTHING),
    )


def transformed_statistics(texts: Iterable[str]) -> np.ndarray:
    """Return one row of `STATISTICS` per text, variance-stabilised with log1p for sizes and arcsine-sqrt for ratios."""
    raw = np.array(list(map(_compute_raw_statistics, texts)), np.float64).reshape(
        -1, len(STATISTICS)
    )
    return np.hstack(
        (
            np.log1p(raw[:, :_N_SIZE_STATISTICS]),
            np.arcsin(np.sqrt(raw[:, _N_SIZE_STATISTICS:])),
        )
    )
