"""Vectorized word tokenization and hashing over arrays of code points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from voltframe.llm.common.arrays import SpanHasher, sizes_to_offsets

_UNSEEN, _SEPARATOR, _LETTER, _WORD_ALONE = range(4)
_NUM_CODE_POINTS = 0x110000
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


class WordHasher:
    """Tokenizes texts and hashes each word case-insensitively.

    A word is a run of letters and digits, or a single character of a script written without spaces.
    """

    def __init__(self) -> None:
        self._classes = np.zeros(_NUM_CODE_POINTS, np.uint8)
        self._folded = np.zeros(_NUM_CODE_POINTS, np.uint32)
        self._hasher = SpanHasher()

    def hash_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes in order, and each text's start offset into them followed by the total word count."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        char_classes = self._classes.take(code_points)
        if not char_classes.all():
            self._learn(np.unique(code_points[char_classes == _UNSEEN]))
            char_classes = self._classes.take(code_points)
        in_word = char_classes >= _LETTER
        is_letter = char_classes == _LETTER
        continues_word = is_letter & np.roll(is_letter, 1)
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(np.roll(in_word, 1) & ~continues_word)
        text_starts = sizes_to_offsets(
            np.array([len(string) + 1 for string in strings])
        )
        return self._hasher.load(self._folded.take(code_points)).spans(
            starts, ends
        ), np.searchsorted(starts, text_starts)

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in code_points:
            character = chr(code_point)
            self._folded[code_point] = ord(
                folded
                if len(folded := character.casefold()) == 1
                else character.lower()[0]
            )
            if not regex.match(_WORD_CHAR_PATTERN, character):
                self._classes[code_point] = _SEPARATOR
            else:
                self._classes[code_point] = (
                    _WORD_ALONE
                    if regex.match(_UNSPACED_SCRIPT_PATTERN, character)
                    else _LETTER
                )
