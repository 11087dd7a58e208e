"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from hourbook.llm.hashing import mix64
from hourbook.llm.words import DIGIT, SIGN, Words, lookup_hash_indices

# Word types in a template: a literal, or one of three slot types.
LITERAL, NUMBER, NAME, UNIT = range(4)
_UNIT_AFTER_NUMBER = 4

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of time, length, mass, volume, money and temperature whose plural adds an "s".
UNIT_NOUNS = """
    second minute hour day week month year
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne
    milliliter liter millilitre litre cup pint quart gallon
    cent dollar euro rupee degree
"""

# Other words and signs that are treated as units in any context.
UNIT_WORDS = "inch inches foot feet yen percent celsius fahrenheit kelvin % ° $ € £ ¥ ₹"

# Abbreviations that are treated as units only after a number.
UNIT_SYMBOLS = """
    ms s sec min h hr hrs mm cm m km ft yd mi mph kph mg g kg oz lb lbs ml l usd eur gbp
"""

# English words that often start a sentence or question, so capitalization does not imply a name.
OPENING_WORDS = """
    an the this that these those each every all some any no both another
    he she it we you they his her its our your their my there
    what which who whom whose when where why how
    is are was were do does did has have had can could would should must
    and but or so if then because although while since after before now later also however
    in on at to of for from with by as about during
    find calculate compute solve determine evaluate simplify express write explain describe
    choose select suppose assume consider given let question answer
"""


@dataclass(frozen=True)
class Symbols:
    """A batch of texts encoded as symbols, each either a literal word or a slot.

    Symbol ``i`` has hash ``hashes[i]`` and spans words ``bounds[i] : bounds[i + 1]``.
    Text ``t`` spans symbols ``offsets[t] : offsets[t + 1]``.
    ``slots`` holds the indices of the slot symbols, and ``fillers`` the hash of each slot's value.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    fillers: np.ndarray


def to_literal_symbols(words: Words) -> Symbols:
    no_slots = np.zeros(0, np.int64)
    return Symbols(
        words.hashes, np.arange(len(words) + 1), words.offsets, no_slots, no_slots
    )


def to_template_symbols(words: Words) -> Symbols:
    """Replace each value with a single placeholder, even if it spans multiple words.

    Slot words of the same type separated by at most one character are merged into one value, as in
    "Mary Jane", "twenty-five" or "3/4". A currency sign is moved after its amount, so "$5" and
    "five euros" produce the same template.
    """
    types = infer_slot_types(words)
    gaps = words.starts[1:] - words.ends[:-1]
    is_boundary = np.ones(len(words) + 1, bool)
    is_boundary[1:-1] = (types[1:] == LITERAL) | (types[1:] != types[:-1]) | (gaps > 1)
    is_boundary[words.offsets] = True
    bounds = np.flatnonzero(is_boundary)

    slots = np.flatnonzero(types[bounds[:-1]] != LITERAL)
    first_words = bounds[slots]
    starts = words.starts[first_words]
    ends = words.ends[bounds[slots + 1] - 1]
    is_sign = words.kinds[first_words] == SIGN
    is_number = types[first_words] == NUMBER
    prefix_signs = np.flatnonzero(
        is_sign[:-1] & is_number[1:] & (ends[:-1] == starts[1:])
    )
    order = np.arange(len(slots))
    order[prefix_signs], order[prefix_signs + 1] = prefix_signs + 1, prefix_signs

    hashes = words.hashes[bounds[:-1]]
    hashes[slots] = mix64(types[first_words[order]].astype(np.uint64))
    value_hashes = words.rolling.between(starts[order], ends[order]).view(np.int64)
    return Symbols(
        hashes, bounds, bounds.searchsorted(words.offsets), slots, value_hashes
    )


def infer_slot_types(words: Words) -> np.ndarray:
    """Return each word's type. Capitalized words not in the word lists are treated as names."""
    lookup_hashes, lookup_types = _build_word_type_lookup()
    lookup_indices = lookup_hash_indices(words.hashes, lookup_hashes)
    types = np.where(
        lookup_indices >= 0,
        lookup_types[lookup_indices],
        words.are_capitalized() * np.uint8(NAME),
    )
    types[words.kinds == DIGIT] = NUMBER

    abbrev_indices = np.flatnonzero(types == _UNIT_AFTER_NUMBER)
    follows_number = (types[abbrev_indices - 1] == NUMBER) & ~np.isin(
        abbrev_indices, words.offsets
    )
    types[abbrev_indices] = np.where(follows_number, UNIT, LITERAL)
    return types


@cache
def _build_word_type_lookup() -> tuple[np.ndarray, np.ndarray]:
    plurals = " ".join(f"{noun}s" for noun in UNIT_NOUNS.split())
    words_by_type = {
        NUMBER: NUMBER_WORDS,
        UNIT: f"{UNIT_NOUNS} {plurals} {UNIT_WORDS}",
        _UNIT_AFTER_NUMBER: UNIT_SYMBOLS,
        LITERAL: OPENING_WORDS,
    }
    words = Words(list(words_by_type.values()))
    return words.hashes, np.array(list(words_by_type), np.uint8).repeat(
        np.diff(words.offsets)
    )
