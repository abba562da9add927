"""Normalise text that has been obfuscated to evade word filters, such as with homoglyphs or leetspeak."""

import unicodedata

import numpy as np

from oddhours.llm.arrays import code_points, map_code_points

# Cyrillic and Greek letters that look like a Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Digits and symbols used in place of a letter.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_NORMALISATION_MAP = {
    variant: letter
    for table in (HOMOGLYPHS, LEET_SUBSTITUTIONS)
    for letter, variants in table.items()
    for variant in variants
}
_LEET_SYMBOLS = [ord(symbol) for symbol in _NORMALISATION_MAP if not symbol.isalnum()]
_SPACE, _INVISIBLE = ord(" "), 0


def _normalise_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf":
        return _INVISIBLE
    normalised = unicodedata.normalize("NFKC", character)
    character = normalised if len(normalised) == 1 else character
    lower = character.lower()[0]
    letter = (
        _NORMALISATION_MAP.get(character)
        or _NORMALISATION_MAP.get(lower)
        or _NORMALISATION_MAP.get(character.upper(), lower)
    )
    return ord(letter) if letter.isalnum() or category.startswith("M") else _SPACE


def _find_punctuation(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Return the positions of leet symbols that are used as punctuation rather than as letters.

    A run of up to two symbols generally counts as letters if it is followed by a word character.
    """
    positions = np.flatnonzero(
        np.any([codes == symbol for symbol in _LEET_SYMBOLS], axis=0)
    )
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = positions[is_run_start]
    run_ids = np.cumsum(is_run_start) - 1
    run_lengths = np.bincount(run_ids)
    after_word = letters[run_starts - 1] != _SPACE
    before_word = letters[run_starts + run_lengths] != _SPACE
    # Of the three symbols, only `$` commonly ends a word, and `!` does not start one.
    is_prefix_or_infix = before_word & (after_word | (codes[run_starts] != ord("!")))
    is_suffix = after_word[run_ids] & (codes[positions] == ord("$"))
    return positions[
        ~((run_lengths[run_ids] <= 2) & (is_prefix_or_infix[run_ids] | is_suffix))
    ]


def normalise_texts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the normalised texts as one lowercase string, with each text's start offset and word count.

    Every word has a space on both sides, and texts are separated by newlines. Invisible characters are removed.
    Accents are preserved because they distinguish words.
    """
    texts = [f"\n {unicodedata.normalize('NFC', text)} " for text in texts]
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    codes = code_points("".join(texts))
    letters = map_code_points(codes, _normalise_character, np.uint32)
    letters[_find_punctuation(codes, letters)] = _SPACE
    letters[starts] = ord("\n")
    letters = letters[letters != _INVISIBLE]
    is_space = letters == _SPACE
    letters = letters[~(is_space & np.roll(is_space, 1))]
    starts = np.flatnonzero(letters == ord("\n"))
    return (
        letters.tobytes().decode("utf-32-le"),
        starts,
        np.add.reduceat(letters == _SPACE, starts, dtype=np.int64) - 1,
    )


def normalise_phrase(phrase: str) -> str:
    """Return the normalised words of a phrase, separated by single spaces."""
    return normalise_texts([phrase])[0].strip()
