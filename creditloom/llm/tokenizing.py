"""Tokenize texts chunk by chunk, so that each word is encoded once and then served from a cache.

A *chunk* is a word with its leading whitespace, or the punctuation after a word. The supported tokenizers
never form a token across a chunk boundary, so a text's token ids are the concatenation of its chunks' ids.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from creditloom.llm.arrays import (
    make_binary_array,
    flatten_bytes,
    hash_values,
    get_list_lengths,
    make_list_array,
    lengths_to_offsets,
    segment_sums,
)
from creditloom.llm.workspace import prepare_python_tasks
from creditloom.sources.filesystem import read_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A worker clears its chunk cache once it exceeds this size.
CACHE_BYTES = 96 * 2**20

# The pre-tokenizer split pattern of the supported tokenizers that use an end-of-word marker.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CHUNK_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_CHUNK_SAFE_PRE_TOKENIZERS = (
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]

_CHUNKS_PER_CALL = 64


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON file. ``folder`` is a local path or URI, and defaults to the ``TOKENIZER_DIR`` environment variable."""
    path = f"{folder or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"
    return (
        read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )


class ChunkEncoder(ABC):
    """Encodes texts using a tokenizer's JSON definition, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, memo_bytes: int = CACHE_BYTES) -> None:
        _validate_chunk_safe(json.loads(tokenizer_json))
        self.definition = tokenizer_json
        self._memo_bytes = memo_bytes
        self._forget()

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Return the token ids of each chunk."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        chunks, counts = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        slots = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(slots).take(dict_encoded.indices)
        return make_list_array(
            ids.flatten(), segment_sums(get_list_lengths(ids), counts)
        )

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast a fresh encoder, about the size of its JSON file. Its cache then persists across tasks on each worker."""
        prepare_python_tasks(spark)
        return spark.sparkContext.broadcast(
            type(self)(self.definition, self._memo_bytes)
        )

    def _forget(self) -> None:
        """Reset the cache. It uses flat arrays, a quarter the size of a dict, with sorted hashes indexing the chunks and ids."""
        self._chunks, self._ids = pa.array([b""]), pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._slots = hash_values(self._chunks), np.zeros(1, np.int32)

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache slot of each chunk, encoding and inserting cache misses. The chunks must be distinct."""
        if (
            sum(
                array.nbytes
                for array in (self._chunks, self._ids, self._hashes, self._slots)
            )
            > self._memo_bytes
        ):
            self._forget()
        hashes = hash_values(chunks)
        order = np.argsort(hashes)
        positions = np.empty(len(chunks), np.int64)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        slots = self._slots.take(positions, mode="clip")
        is_miss = pc.not_equal(self._chunks.take(slots), chunks).to_numpy(
            zero_copy_only=False
        )

        miss_indices = order[is_miss[order]]
        uncached_chunks = chunks.take(miss_indices)
        ids = self.encode_chunks(
            uncached_chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        slots[miss_indices] = len(self._chunks) + np.arange(len(miss_indices))
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, uncached_chunks]
        ), pa.concat_arrays([self._ids, ids])
        self._hashes = np.insert(
            self._hashes, positions[miss_indices], hashes[miss_indices]
        )
        self._slots = np.insert(
            self._slots, positions[miss_indices], slots[miss_indices]
        )
        # The allocator would otherwise retain the memory of the replaced cache arrays.
        pa.default_memory_pool().release_unused()
        return slots


class LibraryEncoder(ChunkEncoder):
    """Delegates uncached chunks to the ``tokenizers`` library."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Encode batches of concatenated chunks and split the ids by offset, since per-call overhead costs as much as a word."""
        ids, ends = [], [0]
        for batch in _group_joinable_chunks(chunks):
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            token_offsets = encoding.offsets
            ends += [
                len(ids) + bisect_left(token_offsets, (end,))
                for end in accumulate(map(len, batch[:-1]))
            ]
            ids += encoding.ids
            ends.append(len(ids))
        return make_list_array(np.array(ids, np.int32), np.diff(ends))


def _group_joinable_chunks(chunks: list[str]) -> Iterator[list[str]]:
    """Yield the chunks in order, in batches that can be concatenated without changing the chunk boundaries."""
    batch = []
    for chunk in chunks:
        if batch and (
            len(batch) == _CHUNKS_PER_CALL
            or chunk[0] not in " \n"
            or batch[-1][-1].isspace()
        ):
            yield batch
            batch = []
        batch.append(chunk)
    if batch:
        yield batch


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened chunks of all texts and the chunk count per text.

    A chunk starts at each space or newline not preceded by whitespace, and at each comma or period preceded by a-z.
    """
    content, lengths = flatten_bytes(texts)
    offsets = lengths_to_offsets(lengths)
    prev_bytes = content[:-1]
    next_bytes = content[1:]
    is_space_split = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    is_punctuation_split = (
        ((next_bytes == ord(",")) | (next_bytes == ord(".")))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    split_points = np.flatnonzero(is_space_split | is_punctuation_split) + 1
    preceding_pairs = (
        content[split_points - 2].astype(np.int32) << 8 | content[split_points - 1]
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = is_boundary[
        split_points[~np.isin(preceding_pairs, _UNICODE_SPACE_SUFFIXES)]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return make_binary_array(content, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _validate_chunk_safe(config: dict) -> None:
    """Raise ``ValueError`` unless chunk-by-chunk encoding is known to be exact for this tokenizer."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return (
            [{"use_regex": True} | step for step in stage.get(steps_key, [stage])]
            if stage
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(step | spec == step for spec in specs)

    steps = get_steps(config["normalizer"], "normalizers") + get_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    violations = [
        step["type"]
        for step in steps
        if not matches_any(step, _CHUNK_SAFE_NORMALIZERS + _CHUNK_SAFE_PRE_TOKENIZERS)
    ]
    if not any(matches_any(step, _CHUNK_SAFE_PRE_TOKENIZERS) for step in steps):
        violations.append("no split into words")
    if not any(step["type"] == "ByteLevel" for step in steps):
        violations.append("no byte alphabet")
    if config["model"].get("dropout"):
        violations.append("dropout")
    for token in config["added_tokens"]:
        is_normalized = token["normalized"] and config["normalizer"]
        is_context_dependent = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        if (
            is_normalized
            or is_context_dependent
            or re.search(r"[\s,.]", token["content"])
        ):
            violations.append(token["content"])
    if violations:
        raise ValueError(f"This tokenizer is not supported: {', '.join(violations)}")
