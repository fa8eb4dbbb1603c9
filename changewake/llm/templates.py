"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

"Tom walks 5 km" and "Mary Ann walks twelve miles" both become ``<name> walks <number> <unit>``.
Tokens are classified without context, so a passage yields the same template wherever it is quoted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changewake.llm.text import hash_words, rolling_hashes, split_tokens

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half quarter
""".split()

# Units (length, area, mass, volume, time, currency, etc.) that form their plural with -s.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    acre hectare milligram gram kilogram ton tonne ounce pound lb
    milliliter millilitre liter litre teaspoon tablespoon cup pint quart gallon
    second minute hour hr day week month year
    cent dollar euro peso rupee franc degree watt volt joule calorie
""".split()
# Unit symbols, abbreviations and irregular forms, for which no plural is generated.
UNIT_SIGNS = """
    mm cm m km inch inches foot feet ft mg g kg oz ml l min sec mph kph kwh
    $ € £ ¥ ₹ usd eur gbp yen % percent ° celsius fahrenheit
""".split()

# Gendered pronouns are normalized too, because they can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()

# Words that are capitalized only because they start a sentence, so are not treated as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute determine did do does during
    each every find for from given how i if in is it its let of on since so solve suppose that the
    then there these they this to was we what when where which while who why will with you
""".split()

_UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SIGNS]
# A window made up almost entirely of placeholders would match any numeric table.
MIN_FIXED_TOKENS = 3


@dataclass(frozen=True)
class HashedTokens:
    """Flattened token hashes for a batch of texts."""

    verbatim: bool
    tokens: np.ndarray
    slots: np.ndarray
    """Hash of the value each placeholder replaced; 0 for pronouns and literal tokens."""
    bounds: np.ndarray

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each window of ``width`` tokens, salted so literal and template hashes differ."""
        return rolling_hashes(self.tokens, width) + np.uint64(self.verbatim)

    def usable(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the windows that lie within one text and have enough fixed tokens."""
        in_bounds = (
            starts + width <= self.bounds[self.bounds.searchsorted(starts, "right")]
        )
        num_fixed = np.count_nonzero(self.window_slots(starts, width) == 0, axis=1)
        return in_bounds & (num_fixed >= min(MIN_FIXED_TOKENS, width))

    def window_slots(self, starts: np.ndarray, width: int) -> np.ndarray:
        return self.slots[starts[:, None] + np.arange(width)]


def canonicalize_tokens(tokens: pa.Array) -> pa.Array:
    """Replace each token with its placeholder, or lowercase it if none applies."""
    tokens = tokens.cast(pa.string())
    lowercased = pc.utf8_lower(tokens)

    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(words))

    starts_with_digit = pc.ascii_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1))
    masks = {
        "<number>": pc.or_(starts_with_digit, is_in(NUMBER_WORDS)),
        "<unit>": is_in(_UNITS),
        "<pronoun>": is_in(PRONOUNS),
        "<name>": pc.and_not(pc.utf8_is_title(tokens), is_in(SENTENCE_OPENERS)),
    }
    return pc.case_when(
        pc.make_struct(*masks.values(), field_names=list(masks)), *masks, lowercased
    )


def tokenize_literal_and_template(texts: pa.Array) -> tuple[HashedTokens, HashedTokens]:
    """The texts as they stand, but for case and punctuation, and as templates.

    Neighbouring placeholders of one type are one slot, like "Mary Ann" or "twenty five".
    """
    words = split_tokens(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    canonical = canonicalize_tokens(words.vocabulary)
    literal_hashes = hash_words(lowercased)
    placeholder_indices = np.flatnonzero(
        pc.starts_with(canonical, "<").to_numpy(zero_copy_only=False)
    )
    template_hashes = literal_hashes.copy()
    slot_hashes = np.zeros_like(literal_hashes)
    template_hashes[placeholder_indices] = hash_words(
        canonical.take(placeholder_indices)
    )
    # Ignore plurals ("1 hour" vs. "3 hours") and pronoun values ("his" can map to "her" or "hers").
    slot_hashes[placeholder_indices] = hash_words(
        pc.utf8_rtrim(lowercased.take(placeholder_indices), "s")
    )
    slot_hashes[pc.equal(canonical, "<pronoun>").to_numpy(zero_copy_only=False)] = 0

    tokens = template_hashes[words.codes]
    slots = slot_hashes[words.codes]
    is_continuation = np.append((slots != 0) & (tokens == np.roll(tokens, 1)), False)
    is_continuation[words.bounds] = False
    run_starts = np.flatnonzero(~is_continuation[:-1])
    merged_slots = np.add.reduceat(slots, run_starts)
    return (
        HashedTokens(
            True, literal_hashes[words.codes], np.zeros_like(slots), words.bounds
        ),
        HashedTokens(
            False,
            tokens[run_starts],
            merged_slots,
            run_starts.searchsorted(words.bounds),
        ),
    )
