"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

The library is used only for normalisation and pre-tokenization, so that its Unicode tables apply. Merging is
implemented here: the symbols of all short words of equal length are stored in one contiguous array, alongside
the merge ranks of their adjacent pairs. Each step finds the lowest-ranked pair in every word, merges it and
recomputes the two neighbouring ranks.

Texts are never truncated. Duplicate rows are preserved, and an empty input produces an empty result.
"""

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditloom.llm.arrays import (
    get_list_lengths,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from creditloom.llm.tokenizing import CACHE_BYTES, ChunkEncoder
from creditloom.llm.workspace import prepare_python_tasks
from creditloom.validation import require_columns

# Scanning is quadratic in a word's byte length, so longer words are merged using a heap.
SHORT_WORD_BYTES = 64

# Byte-level alphabet: printable Latin-1 bytes map to themselves, and the rest map to code points from U+0100 upwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode(
    docs: DataFrame, definition: str, output_col: str = "token_ids"
) -> DataFrame:
    """Encode each row's full ``text`` independently into token ids, adding or replacing ``output_col``.

    Null and empty texts produce no ids. Special tokens are not added, but any in the text are mapped to their ids.
    """
    require_columns(docs, ["text"])
    encoder = RankArrayEncoder(definition).share(docs.sparkSession)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts)

    return docs.withColumn(output_col, F.arrow_udf(encode_texts, "array<int>")("text"))


def decode(
    df: DataFrame,
    definition: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` to text, including special tokens, adding or replacing ``output_col``.

    If the tokenizer has no decoder, tokens are joined with spaces. A null or empty list decodes to an
    empty string, and null or unknown ids are skipped.
    """
    require_columns(df, [ids_col])
    prepare_python_tasks(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(
        _Decoder(json.loads(definition))
    )  # One entry per vocabulary token

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return decoder.value.decode(id_lists)

    return df.withColumn(output_col, F.arrow_udf(decode_lists, "string")(ids_col))


class RankArrayEncoder(ChunkEncoder):
    """BPE encoder that tokenizes uncached chunks using arrays of merge ranks."""

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES) -> None:
        super().__init__(definition, memo_bytes)
        config = json.loads(definition)
        model = config["model"]
        if (
            "merges" not in model
            or model.get("ignore_merges")
            or model.get("continuing_subword_prefix")
        ):
            raise ValueError(
                "This tokenizer is not supported: it is no plain byte-pair model"
            )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._steps = json.dumps(
            config
            | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
        )

    @cached_property
    def _merges(self) -> "_MergeTable":
        return _MergeTable(json.loads(self.definition)["model"])

    def encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words, word_counts, special_ids = self._split(chunks)
        symbols, lengths = self._merges.spell(words)
        starts = lengths_to_offsets(lengths)[:-1]
        symbols[starts[list(special_ids)]], lengths[list(special_ids)] = (
            list(special_ids.values()),
            1,
        )
        lengths = self._merges.merge(symbols, starts, lengths)
        return make_list_array(
            symbols[concat_ranges(starts, lengths)], segment_sums(lengths, word_counts)
        )

    def _split(self, chunks: list[str]) -> tuple[list[str], np.ndarray, dict[int, int]]:
        """Pre-tokenize chunks. Return byte-level words, word counts per chunk and special token ids by word index."""
        tokenizer = Tokenizer.from_str(self._steps)
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        words, chunk_offsets, special_ids = [], [0], {}
        for chunk in chunks:
            for segment in self._special.split(chunk):
                if segment in self._special_ids:
                    special_ids[len(words)] = self._special_ids[segment]
                    words.append("?")
                else:
                    words += [word for word, _ in pre_tokenize(normalise(segment))]
            chunk_offsets.append(len(words))
        return words, np.diff(chunk_offsets), special_ids


class _MergeTable:
    """BPE merge rules: maps each mergeable pair of token ids to its rank and merged token id."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._keys, self._ranks = np.array(
            sorted([(-1, _NO_MERGE_RANK), *self._rank_of.items()])
        ).T.copy()
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

        self._inner, self._final = np.zeros((2, ord(max(_CHAR_TO_BYTE)) + 1), np.int32)
        for char in _CHAR_TO_BYTE:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )

    def spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with the initial symbol id of every character, and the length of each word."""
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._inner[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        return symbols, lengths

    def merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge each word in place, writing its tokens at its start offset in ``symbols``. Return the token counts."""
        token_counts = lengths.copy()
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            tokens = self._merge_long(
                symbols[
                    starts[word_idx] : starts[word_idx] + lengths[word_idx]
                ].tolist()
            )
            (
                symbols[starts[word_idx] : starts[word_idx] + len(tokens)],
                token_counts[word_idx],
            ) = tokens, len(tokens)

        # Each step shortens every active word by one symbol, so a word enters the batch when the width equals its length.
        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=0)
        active_words = np.arange(0)
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            positions = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_words, None] + positions]
            new_ranks = np.full_like(new_rows, _NO_MERGE_RANK)
            new_ranks[:, :-1] = self._ranks_of(new_rows[:, :-1], new_rows[:, 1:])
            active_words = np.append(active_words, new_words)
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, new_ranks])

            done = ranks.min(axis=1) == _NO_MERGE_RANK
            (
                symbols[starts[active_words[done], None] + positions],
                token_counts[active_words[done]],
            ) = (rows[done], width)
            active_words, (rows, ranks) = active_words[~done], self._merge_once(
                rows[~done], ranks[~done]
            )
        return token_counts

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row (leftmost on ties) and recompute the neighbouring ranks."""
        num_rows, width = rows.shape
        row_indices = np.arange(num_rows)
        merge_pos = ranks.argmin(axis=1)
        rows[row_indices, merge_pos] = self._merged[ranks[row_indices, merge_pos]]
        rows = rows[np.arange(width) != merge_pos[:, None] + 1].reshape(
            num_rows, width - 1
        )
        ranks = ranks[np.arange(width) != merge_pos[:, None]].reshape(
            num_rows, width - 1
        )
        for left in (merge_pos - 1, merge_pos):
            has_pair = (left >= 0) & (left < width - 2)
            row, col = row_indices[has_pair], left[has_pair]
            ranks[row, col] = self._ranks_of(rows[row, col], rows[row, col + 1])
        return rows, ranks

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys, "right") - 1
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], _NO_MERGE_RANK
        )

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge a long word with a heap and linked list, in the same order as the scan. Deleted symbols are set to -1."""
        symbols = [*symbols, -1]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))

        def rank_at(left: int) -> int:
            return self._rank_of.get(
                symbols[left] << 32 | symbols[next_idx[left]], _NO_MERGE_RANK
            )

        heap = [(rank_at(left), left) for left in range(len(symbols) - 1)]
        heapify(heap)
        while heap[0][0] != _NO_MERGE_RANK:
            rank, left = heappop(heap)
            if rank == rank_at(left):
                right = next_idx[left]
                symbols[left], symbols[right] = int(self._merged[rank]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                heappush(heap, (rank_at(left), left))
                if left:
                    heappush(heap, (rank_at(prev_idx[left]), prev_idx[left]))
        return [symbol for symbol in symbols if symbol >= 0]


class _Decoder:
    """Maps ids to tokens: raw bytes for a byte-level decoder, or the literal token text if there is no decoder."""

    def __init__(self, config: dict) -> None:
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"This tokenizer is not supported: its decoder is {config['decoder']['type']}"
            )
        self._is_byte_level = bool(config["decoder"])
        token_to_id = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [None] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            is_byte_encoded = self._is_byte_level and all(
                char in _CHAR_TO_BYTE for char in token
            )
            tokens[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_encoded
                else token.encode()
            )
        self._tokens = pa.array(tokens, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        token_counts = segment_sums(
            tokens.is_valid().to_numpy(zero_copy_only=False), get_list_lengths(id_lists)
        )
        joined = pc.binary_join(
            make_list_array(tokens.drop_null(), token_counts),
            b"" if self._is_byte_level else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
