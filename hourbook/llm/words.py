"""Vectorized word tokenization for batches of texts, ignoring punctuation and case."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.arrays import lengths_to_offsets
from hourbook.llm.hashing import RollingHash

# Character classes. A run of letters or of digits is one word, and each sign is its own word.
OTHER, LETTER, DIGIT, SIGN = range(4)

# No character beyond the first four Unicode planes is part of a word.
_CODE_POINTS = 0x40000

# Scripts written without spaces: kana and the CJK ideograph blocks.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x40000))


class Words:
    """The words of ``texts``, indexed consecutively across the batch.

    Word ``i`` is ``chars[starts[i] : ends[i]]`` and has the case-insensitive hash ``hashes[i]``.
    Text ``t`` starts at character ``text_starts[t]`` and contains the words from ``offsets[t]`` up
    to ``offsets[t + 1]``. A period or comma between digits is part of the number.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        kind_table, lowercase_table = _build_character_tables()
        joined = "\n".join(["", *texts, ""])
        self.chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )

        code_points = self.chars.astype(np.intp)
        kinds = kind_table.take(code_points, mode="clip")
        is_digit = kinds == DIGIT
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        kinds[
            between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
        ] = DIGIT
        bounds = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == SIGN)) + 1
        start_indices = np.flatnonzero(kinds[bounds] != OTHER)
        self.starts = bounds[start_indices]
        self.ends = bounds[start_indices + 1]
        self.kinds = kinds[self.starts]
        self.offsets = self.starts.searchsorted(self.text_starts)

        self._lower = lowercase_table.take(code_points, mode="clip")
        self.rolling = RollingHash(self._lower)
        self.hashes = self.rolling.between(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def are_capitalized(self) -> np.ndarray:
        """Return a mask of words that start with a capital followed by a lowercase letter."""
        first, second = self.starts, self.starts + 1
        starts_with_upper = self.chars[first] != self._lower[first]
        return (
            starts_with_upper
            & (second < self.ends)
            & (self.chars[second] == self._lower[second])
        )


def lookup_hash_indices(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``known_hashes``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(hashes), value_set=pa.array(known_hashes))
        .fill_null(-1)
        .to_numpy()
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = list(map(chr, range(_CODE_POINTS)))
    categories = np.array(list(map(unicodedata.category, characters)))
    kind_table = np.full(_CODE_POINTS, OTHER, np.uint8)
    kind_table[np.isin(categories.astype("U1"), ["L", "M"])] = LETTER
    kind_table[categories.astype("U1") == "N"] = DIGIT
    kind_table[categories == "Sc"] = kind_table[[ord("%"), ord("°")]] = SIGN
    for start, end in _UNSPACED_SCRIPT_RANGES:
        kind_table[start:end][kind_table[start:end] == LETTER] = SIGN

    lowercase_table = np.arange(_CODE_POINTS, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(np.isin(categories, ["Lu", "Lt"]))
    lowercase_table[uppercase_codes] = [
        ord(characters[code].lower()[0]) for code in uppercase_codes
    ]
    return kind_table, lowercase_table
