"""Batch tokenization with dictionary encoding, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billsentry.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class TokenizedTexts:
    """Encoded tokens: text ``i`` is ``vocabulary`` at ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word ``w`` with ``values[offsets[w]:offsets[w + 1]]``.

        Returns the flattened values and the offsets of each text within them.
        """
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric terms."""
    words = split_words(texts)
    terms = _dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+")
    )
    return TokenizedTexts(terms.vocabulary, *words.expand(terms.codes, terms.offsets))


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
