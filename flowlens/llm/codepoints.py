"""Lookup tables over Unicode code points for work on whole texts as arrays."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

SIZE = 0x32400  # the last letters stand below this code point; what lies above counts as a symbol
SPACE, LOWER, UPPER, DIGIT, STOP, SYMBOL = range(6)
STOPS = ".,;:?'\"()-’–…¿¡«»。、"
# First and last code points of scripts that narrow down the language of a word.
SCRIPTS = [
    (0x0041, 0x024F),  # Latin
    (0x0370, 0x03FF),  # Greek
    (0x0400, 0x052F),  # Cyrillic
    (0x0530, 0x058F),  # Armenian
    (0x0590, 0x05FF),  # Hebrew
    (0x0600, 0x077F),  # Arabic
    (0x0900, 0x097F),  # Devanagari
    (0x0980, 0x09FF),  # Bengali
    (0x0E00, 0x0E7F),  # Thai
    (0x10A0, 0x10FF),  # Georgian
    (0x3040, 0x30FF),  # Kana
    (0x4E00, 0x9FFF),  # Han
    (0xAC00, 0xD7AF),  # Hangul
]


def points(text: str) -> np.ndarray:
    """Code points of a text, those outside the tables as the last entry."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), SIZE - 1)


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """Kind of each code point: white space, letter of either case, digit, ordinary punctuation or symbol."""
    table = np.full(SIZE, SYMBOL, np.uint8)
    for i in range(SIZE - 1):
        category = unicodedata.category(chr(i))
        if category[0] in "LM":
            table[i] = UPPER if category == "Lu" else LOWER
        elif category[0] == "N":
            table[i] = DIGIT
        elif category[0] == "Z" or i in (9, 10, 11, 12, 13):
            table[i] = SPACE
    table[[ord(c) for c in STOPS]] = STOP
    return table


@lru_cache(maxsize=1)
def lowered() -> np.ndarray:
    """Lower-case letter for each letter; a space for everything else."""
    table = np.where(np.isin(kinds(), (LOWER, UPPER)), np.arange(SIZE), 32).astype(np.uint32)
    for i in np.flatnonzero(kinds() == UPPER):
        table[i] = ord(chr(i).lower()[0])
    return table


@lru_cache(maxsize=1)
def marks() -> np.ndarray:
    """Whether a code point is a combining mark: it belongs to a word, but is no letter by itself."""
    return np.array([unicodedata.category(chr(i))[0] == "M" for i in range(SIZE - 1)] + [False])


@lru_cache(maxsize=1)
def scripts() -> np.ndarray:
    """Number of each code point's script in ``SCRIPTS``, from 1; 0 for the rest."""
    table = np.zeros(SIZE, np.uint8)
    for number, (first, last) in enumerate(SCRIPTS, 1):
        table[first : last + 1] = number
    return table
