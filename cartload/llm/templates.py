"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartload.llm.vocabulary import NUMBER_WORDS, SENTENCE_OPENERS, STOP_WORDS, UNITS
from cartload.llm.words import (
    ASCII_PUNCTUATION,
    Words,
    build_translation_table,
    to_list_array,
    sizes_to_offsets,
    splitmix64,
)

LITERAL, NUMBER, UNIT, NAME = range(4)
_CASED_ALPHANUMERIC_TRANSLATION = build_translation_table(
    ASCII_PUNCTUATION, lower=False
)
# Spaces, punctuation and currency symbols from Latin-1 and the general and CJK Unicode blocks.
_OTHER_PUNCTUATION = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{20A0}-\x{20CF}\x{3000}-\x{303F}]"
)


class Templates:
    """Per-word literal hashes (``values``) and template hashes (``shapes``) for a batch of texts.

    Both ignore case and punctuation. The template hash is the type's hash for a slot and the
    literal hash for any other word. Any capitalized word other than a function word counts as a
    name, regardless of position, so a passage's template does not depend on its context.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")
        texts = pc.replace_substring_regex(texts, r"(\d)[.,](\d)", r"\1\2")
        self.words = Words(texts, _CASED_ALPHANUMERIC_TRANSLATION)
        tokens, indices = self.words.distinct()
        lowercased = pc.utf8_lower(tokens)
        values = Words(lowercased).hashes()
        types = _classify_tokens(tokens, lowercased)
        self.values = values[indices]
        self.shapes = np.where(types == LITERAL, values, splitmix64(types))[indices]

    def slot_values(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return the hashes of the words that fill each window's slots, in order."""
        positions = starts[:, None] + np.arange(width)
        values = self.values[positions]
        is_slot = values != self.shapes[positions]
        return to_list_array(
            sizes_to_offsets(is_slot.sum(axis=1)), values[is_slot].view(np.int64)
        )

    def fixed_words(
        self, starts: np.ndarray, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        """Count the distinct literal words per window of ``hashes`` (``values`` or ``shapes``)."""
        positions = starts[:, None] + np.arange(width)
        literals = np.where(
            hashes[positions] == self.values[positions], hashes[positions], np.uint64(0)
        )
        return np.count_nonzero(
            np.diff(np.sort(literals), prepend=np.uint64(0)), axis=1
        )


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(*words: str) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(words, lowercased.type)))

    starts_with_digit = np.asarray(
        pc.ascii_is_decimal(pc.utf8_slice_codeunits(lowercased, 0, 1))
    )
    is_name = np.asarray(pc.utf8_is_title(tokens)) & ~is_in(
        *STOP_WORDS, *SENTENCE_OPENERS
    )
    conditions = [starts_with_digit | is_in(*NUMBER_WORDS), is_in(*UNITS), is_name]
    return np.select(conditions, [NUMBER, UNIT, NAME], LITERAL).astype(np.uint64)
