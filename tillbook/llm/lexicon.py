"""Match a weighted lexicon against text that may contain obfuscated words."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np

from tillbook.llm.words import CodePointBatch, is_alphanumeric

# Maps Latin letters to their homoglyphs (Cyrillic, Greek and others) and leetspeak digits.
_HOMOGLYPHS = {
    "a": "аАαΑɑ4",
    "b": "вВьβΒ8",
    "c": "сСϲς",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һнНΗ",
    "i": "іІιΙı1",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Symbols treated as letters when followed by a letter, and as punctuation otherwise.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}
_INVISIBLE = 0
_TEXT_END = ord("\n")
_SPACE = ord(" ")


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to lowercase, deobfuscated words with a single space around each.

    Styled and full-width letters, homoglyphs, digits and symbols map to the letters they represent,
    and invisible characters are removed. Accents are preserved because they distinguish words.
    """
    if not texts:
        return []
    characters = CodePointBatch(
        [f" {unicodedata.normalize('NFKC', text)} " for text in texts]
    )
    normalized = characters.map(_normalize_character, np.uint32)
    for symbol, letter in _SYMBOL_TO_LETTER.items():
        positions = np.flatnonzero(characters.points == ord(symbol))
        next_positions = (
            positions + 1 + (characters.points[positions + 1] == ord(symbol))
        )
        in_word = (normalized[next_positions] > _SPACE) & (
            (symbol != "!") | (normalized[positions - 1] > _SPACE)
        )
        normalized[positions[in_word]] = ord(letter)
    normalized[characters.bounds[1:] - 1] = _TEXT_END
    normalized = normalized[normalized != _INVISIBLE]
    is_space = normalized == _SPACE
    normalized = normalized[~(is_space & np.roll(is_space, 1))]
    return normalized.astype("<u4").tobytes().decode("utf-32-le").split("\n")[:-1]


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) == "Cf":
        return _INVISIBLE
    if not is_alphanumeric(character):
        return _SPACE
    lower = character.lower()[0]
    return ord(
        _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(lower, lower)
    )


class Match(NamedTuple):
    """A term found at ``start:end`` in a normalized text."""

    start: int
    end: int
    term: str


class LexiconMatcher:
    """Matches any number of terms in a single pass over normalized text, using Aho-Corasick.

    A term is a word or phrase, and a trailing ``*`` makes it a prefix match. Exceptions use the
    same syntax and are allowlisted phrases that suppress any matches they contain.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._entries = [
            *((term, term) for term in terms),
            *((e, None) for e in exceptions),
        ]

    def matches(self, normalized_text: str) -> Iterator[Match]:
        """Yield term matches, skipping those contained in a longer term or an exception."""
        if not len(self._automaton):
            return
        raw_matches = self._automaton.iter(_merge_ambiguous_letters(normalized_text))
        max_end = 0
        for start, negative_end, term in sorted(
            (
                (last_index + 1 - length, -last_index - 1, term)
                for last_index, (length, term) in raw_matches
            ),
            key=lambda match: match[:2],
        ):
            if -negative_end > max_end:
                max_end = -negative_end
                if term is not None:
                    yield Match(start, max_end, term)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for (entry, term), normalized in zip(
            self._entries, normalize_texts([e for e, _ in self._entries])
        ):
            if normalized.strip():
                pattern = normalized.rstrip() if entry.endswith("*") else normalized
                automaton.add_word(
                    _merge_ambiguous_letters(pattern), (len(pattern), term)
                )
        automaton.make_automaton()
        return automaton


def _merge_ambiguous_letters(normalized_text: str) -> str:
    """Map "l" to "i" for matching, since "1" and "I" can represent either letter."""
    return normalized_text.replace("l", "i")
