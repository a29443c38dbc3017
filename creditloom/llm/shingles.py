"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import (
    hash_values,
    get_list_lengths,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    starts_run,
    segment_sums,
)


class Hashes(NamedTuple):
    """The flattened hashes of a batch of texts, and the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "Hashes":
        """Return the hashes of the texts at ``indices``, in that order."""
        return Hashes(
            self.values[
                concat_ranges(
                    lengths_to_offsets(self.counts)[indices], self.counts[indices]
                )
            ],
            self.counts[indices],
        )

    def distinct(self) -> "Hashes":
        """Return each text's distinct hashes, in ascending order."""
        values = self.values.copy()
        offsets = lengths_to_offsets(self.counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            values[start:end].sort()
        is_first = starts_run(values)
        is_first[offsets[:-1][self.counts > 0]] = True
        return Hashes(values[is_first], segment_sums(is_first, self.counts))


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a dictionary of words as bytes, the flattened word codes of all texts, and the word count per text.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A null text has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return (
        encoded.dictionary.cast(pa.binary()),
        codes[is_word],
        segment_sums(is_word, get_list_lengths(tokens)),
    )


def hash_words(texts: pa.Array) -> Hashes:
    """Hash the words of each text, as split by ``dictionary_encode_words``."""
    words, codes, counts = dictionary_encode_words(texts)
    return Hashes(hash_values(words)[codes], counts)


def hash_shingles(words: Hashes, width: int) -> Hashes:
    """Hash every shingle of ``width`` consecutive words. A shorter text yields one shingle, or none if it has no words."""
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = lengths_to_offsets(padded_counts)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.values

    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])
    counts = np.maximum(padded_counts - width + 1, 0)
    return Hashes(shingles[concat_ranges(offsets[:-1], counts)], counts)
