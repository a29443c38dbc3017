"""Document-level statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    starts_run,
    segment_sums,
)
from creditloom.llm.shingles import hash_shingles, hash_words

# Word repetition grows with text length, so repeated words are counted within segments of this many words.
_SEGMENT_WORDS = 200

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "vowel_share": b"aeiouAEIOU",
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PUNCTUATION
    ).encode(),
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(128, 256)),
}

STATISTIC_NAMES = (
    "words",
    "bytes_per_word",
    "repeated_word_share",
    "repeated_phrase_share",
    "stutter_share",
    "sentences_per_word",
    *_BYTE_CLASSES,
)


def text_statistics(text: Column) -> Column:
    """Return a struct with one field per entry in ``STATISTIC_NAMES``, all 0 for a null or empty text.

    A phrase is a word trigram, a stutter is a word identical to the previous one, and a sentence ends at a
    word ending in a period or question mark. The remaining shares are fractions of the text's UTF-8 bytes.
    """
    return F.arrow_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    content, lengths = flatten_bytes(texts)
    words = hash_words(texts)
    trigrams = hash_shingles(words, 3)
    word_positions = concat_ranges(np.zeros_like(words.counts), words.counts)
    is_consecutive_duplicate = ~starts_run(words.values) & (word_positions > 0)
    segment_salted_words = words._replace(
        values=words.values + (word_positions // _SEGMENT_WORDS).astype(np.uint64)
    )

    byte_counts = np.stack(
        [
            np.bincount(text, minlength=256)
            for text in np.split(content, np.cumsum(lengths)[:-1])
        ]
    )

    values = [
        words.counts.astype(float),
        _safe_ratio(lengths, words.counts),
        _safe_ratio(
            words.counts - segment_salted_words.distinct().counts, words.counts
        ),
        _safe_ratio(trigrams.counts - trigrams.distinct().counts, trigrams.counts),
        _safe_ratio(segment_sums(is_consecutive_duplicate, words.counts), words.counts),
        _safe_ratio(_count_sentences(content, lengths), words.counts),
        *(
            _safe_ratio(byte_counts[:, list(class_bytes)].sum(axis=1), lengths)
            for class_bytes in _BYTE_CLASSES.values()
        ),
    ]
    return pa.StructArray.from_arrays(values, STATISTIC_NAMES)


def _count_sentences(content: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    ends = np.flatnonzero((content == ord(".")) | (content == ord("?"))) + 1
    ends = ends[(content.take(ends, mode="clip") <= ord(" ")) | np.isin(ends, offsets)]
    return np.diff(np.searchsorted(ends, offsets, "right"))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
