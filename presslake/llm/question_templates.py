"""Canonicalize texts into two token sequences: a verbatim form and a template with typed slots.

"Mary Ann ran 12 km." and "Bob ran two hundred miles" both map to the template ``<name> ran <number> <unit>``.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presslake.lexicon import STOPWORDS
from presslake.llm.arrays import (
    get_lengths,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from presslake.llm.words import RollingHash, TokenizedBatch, hash_strings

# Spelled-out English numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half twice""".split()
# Units of length, mass, volume, time, speed, temperature and currency. UNIT_WORDS also match with a plural "s".
UNIT_SYMBOLS = "mm cm km ft inches feet mg kg lb lbs oz ml min sec hr hrs mph kph percent usd eur gbp yen".split()
UNIT_WORDS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile gram
    kilogram ton tonne ounce pound liter litre milliliter gallon cup second minute hour day week month year degree
    cent dollar euro dirham rupee""".split()
# Words that commonly start English sentences and questions, so capitalization doesn't imply a name.
SENTENCE_STARTERS = """a an i he she it we you they his her their our my there these those each every all some if in on at
    to of by as but or so then when while how what which who why where is are was were do does did can will find
    calculate compute solve suppose given let""".split()
# English pronouns that may change when one person's name is substituted for another.
PRONOUNS = "he she him her his hers himself herself".split()

# Leading and trailing punctuation to strip from words, including currency symbols.
_PUNCTUATION = string.punctuation + "“”„‘’«»‹›…–—¿¡·•€£¥°"
_UNITS = [*UNIT_SYMBOLS, *UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)]
_NUMBER_WORD_PATTERN = "^({0})(-({0}))*$".format("|".join(NUMBER_WORDS))


class Tokens(NamedTuple):
    """One canonical form of a batch, with slot values encoded as indices into ``values``."""

    runs: RollingHash
    slots_before: np.ndarray
    slot_codes: np.ndarray
    values: pa.Array

    def slot_counts(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.slots_before[starts + lengths] - self.slots_before[starts]

    def slots(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the slot values of each window, in order."""
        counts = self.slot_counts(starts, lengths)
        return build_list_array(
            counts,
            self.values.take(
                self.slot_codes[concat_ranges(self.slots_before[starts], counts)]
            ),
        )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _placeholder_fingerprint(token_type: str) -> np.uint64:
    return hash_strings(pa.array([f"<{token_type}>"]))[0]


def canonicalize(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the verbatim and template forms of the texts, lowercased and with punctuation around words stripped.

    A name is a sequence of capitalized words other than common sentence starters, so changing a text's case
    can change its template but not its verbatim form. Number words that follow a number are merged into it.
    Pronouns vary with names, so the template maps them all to one token, which is not a slot.
    """
    words = TokenizedBatch(texts)
    stripped = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    normalized = pc.utf8_lower(stripped)
    verbatim_hashes = hash_strings(normalized)

    word_lists = [PRONOUNS, _UNITS, [*SENTENCE_STARTERS, *STOPWORDS]]
    match_indices = (
        pc.index_in(normalized, pa.array(sum(word_lists, []))).fill_null(-1).to_numpy()
    )
    category_ids = np.searchsorted(
        lengths_to_offsets([len(entries) for entries in word_lists]),
        match_indices,
        "right",
    )
    has_digit = _to_numpy_mask(pc.match_substring_regex(normalized, "[0-9]"))
    is_number_word = _to_numpy_mask(
        pc.match_substring_regex(normalized, _NUMBER_WORD_PATTERN)
    )
    is_capitalized = _to_numpy_mask(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(stripped, 0, 1))
    )
    is_name = is_capitalized & (category_ids == 0) & ~has_digit & ~is_number_word
    shapes = pc.replace_substring_regex(
        normalized.filter(has_digit), "[0-9]+([.,:/][0-9]+)*", "<number>"
    )
    template_hashes = verbatim_hashes.copy()
    template_hashes[has_digit] = hash_strings(
        pc.replace_substring_regex(shapes, "^<number>-?[a-z°]+$", "<number><unit>")
    )
    template_hashes[is_number_word] = _placeholder_fingerprint("number")
    template_hashes[category_ids == 2] = _placeholder_fingerprint("unit")
    template_hashes[is_name] = _placeholder_fingerprint("name")
    is_slot_value = template_hashes != verbatim_hashes
    template_hashes[category_ids == 1] = _placeholder_fingerprint("pronoun")

    positions = np.flatnonzero((get_lengths(stripped) > 0)[words.codes])
    codes = words.codes[positions]
    prev_codes, next_codes = codes[:-1], codes[1:]
    is_unpunctuated = get_lengths(stripped) == get_lengths(words.vocabulary)
    is_number = template_hashes == _placeholder_fingerprint("number")
    no_trailing_punct = _to_numpy_mask(
        pc.equal(pc.utf8_ltrim(words.vocabulary, _PUNCTUATION), stripped)
    )
    is_continuation = (is_name & is_unpunctuated)[prev_codes] & is_name[next_codes] | (
        is_number & no_trailing_punct
    )[prev_codes] & is_number_word[next_codes]
    is_token_start = np.ones(len(codes), bool)
    is_token_start[1:] = ~(is_continuation & (np.diff(words.rows[positions]) == 0))

    def build_tokens(hashes: np.ndarray, positions: np.ndarray) -> Tokens:
        codes = words.codes[positions]
        is_slot = (is_slot_value & (hashes != verbatim_hashes))[codes]
        rolling_hash = RollingHash(
            hashes[codes],
            np.diff(np.searchsorted(positions, lengths_to_offsets(words.counts))),
        )
        return Tokens(
            rolling_hash, lengths_to_offsets(is_slot), codes[is_slot], normalized
        )

    return build_tokens(verbatim_hashes, positions), build_tokens(
        template_hashes, positions[is_token_start]
    )
