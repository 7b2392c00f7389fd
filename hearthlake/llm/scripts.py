"""Word segmentation by Unicode script."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from hearthlake.llm.arrays import (
    all_characters,
    to_bytes_and_offsets,
    code_points,
    split_at_offsets,
    lower_case,
    lengths_to_offsets,
)

# Unicode blocks of each script, as inclusive code point ranges. Letters outside them share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x36F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-word characters, and 1 for unlisted scripts.
N_SCRIPTS = len(SCRIPT_RANGES) + 2


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. A word is a lowercased run of letters and combining marks from a single script.

    The words of text ``t`` range from ``offsets[t]`` to ``offsets[t + 1]``. ``starts`` and ``ends`` hold each word's
    code point offsets within its text, and ``forms`` its dictionary index. The distinct word forms are concatenated in
    ``letters``.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    letters: np.ndarray
    form_offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        """Split texts into words. A text with no letters yields no words, even if it contains combining marks."""
        texts = [text if any(map(str.isalpha, text)) else "" for text in texts]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        characters = lower_case()[code_points(" ".join(["", *texts, ""]))]
        script_ids = _build_script_lookup()[characters]
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        starts = boundaries[script_ids[boundaries] > 0]
        ends = boundaries[script_ids[boundaries - 1] > 0]
        encoded_words = split_at_offsets(
            characters[script_ids > 0], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        letters, form_offsets = to_bytes_and_offsets(encoded_words.dictionary)
        offsets = starts.searchsorted(text_starts)
        base_offsets = text_starts[:-1].repeat(np.diff(offsets))
        forms = encoded_words.indices.to_numpy()
        return cls(
            offsets,
            starts - base_offsets,
            ends - base_offsets,
            forms,
            letters.view(np.uint32),
            form_offsets // 4,
        )

    @property
    def form_scripts(self) -> np.ndarray:
        """The script id of each distinct word form."""
        return _build_script_lookup()[self.letters[self.form_offsets[:-1]]]


@cache
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to script id for letters and combining marks. Other code points map to 0."""
    characters = all_characters()
    script_ids = np.ones(len(characters), np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    is_word_char = np.strings.isalpha(characters)
    mark_candidates = np.flatnonzero((script_ids > 1) & ~is_word_char)
    is_word_char[mark_candidates] = [
        unicodedata.category(character).startswith("M")
        for character in characters[mark_candidates]
    ]
    return script_ids * is_word_char
