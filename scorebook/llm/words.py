"""Tokenize batches of text, either on whitespace or into runs of letters."""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.arrays import hash_spans, reduce_segments, start_offsets, utf8_bytes

# The Unicode blocks of the common writing systems. Letters outside them are assigned the script 'Other'.
SCRIPT_RANGES = {
    "Other": [],
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)],
}

# Unicode assigns no letters at or above this code point.
_CODE_POINTS = 0x34000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the words and the word count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    counts = reduce_segments(
        np.add, is_nonempty.astype(np.int64), tokens.value_lengths().to_numpy()
    )
    return (words if is_nonempty.all() else words.filter(is_nonempty)), counts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize with :func:`split_words`. Return a 64-bit hash per word and the word count per text."""
    words, counts = split_words(texts)
    data, offsets = utf8_bytes(words)
    return hash_spans(data, offsets[:-1], np.diff(offsets)), counts


@dataclass(frozen=True)
class LetterWords:
    """Texts tokenized into lowercase runs of same-script letters, including their combining marks.

    Words repeat, so models compute features once per distinct word, called a type.
    """

    counts: np.ndarray  # per text: word count
    starts: np.ndarray  # per word: start offset in its text, in code points
    types: np.ndarray  # per word: type index
    codes: np.ndarray  # the code points of all texts
    type_starts: np.ndarray  # per type: start offset in ``codes``
    type_lengths: np.ndarray
    type_scripts: np.ndarray  # per type: index of its script in ``SCRIPT_RANGES``

    @classmethod
    def of(cls, texts: pa.Array) -> LetterWords:
        """Tokenize ``texts``, which must not contain nulls."""
        decoded = [
            raw.decode(errors="replace")
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_offsets = (
            start_offsets(np.array([len(text) + 1 for text in decoded], np.int64)) + 1
        )
        codes = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        script_table, lowercase_table, mark_id = _character_tables()
        scripts = script_table.take(codes, mode="clip")
        codes = lowercase_table.take(codes, mode="clip")
        if (is_mark := scripts == mark_id).any():
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(codes))))
            ]

        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        start_indices = np.flatnonzero(scripts[boundaries])
        starts = boundaries[start_indices]
        lengths = boundaries[start_indices + 1] - boundaries[start_indices]
        counts = np.diff(np.searchsorted(starts, text_offsets), append=len(starts))
        types, hashes = pd.factorize(hash_spans(codes, starts, lengths))
        type_to_word = np.empty(len(hashes), np.int64)
        type_to_word[types] = np.arange(len(types))
        relative_starts = starts - np.repeat(text_offsets, counts)
        return cls(
            counts,
            relative_starts,
            types,
            codes,
            starts[type_to_word],
            lengths[type_to_word],
            scripts[starts[type_to_word]] - 1,
        )

    @functools.cached_property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each word in its text."""
        return self.starts + self.type_lengths[self.types]


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, int]:
    """Return code point lookup tables for script id (0 for non-letters) and lowercase, plus the combining mark id."""
    characters = list(map(chr, range(_CODE_POINTS)))
    categories = np.array(list(map(unicodedata.category, characters)), "U1")
    script_table = np.ones(_CODE_POINTS, np.uint8)
    mark_id = len(SCRIPT_RANGES) + 1
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_table[first : last + 1] = script_id
    script_table[categories != "L"] = 0
    script_table[categories == "M"] = mark_id
    lowercase_table = np.arange(_CODE_POINTS, dtype=np.uint32)
    for char in filter(str.isupper, characters):
        lowercase_table[ord(char)] = ord(char.lower()[0])
    return script_table, lowercase_table, mark_id
