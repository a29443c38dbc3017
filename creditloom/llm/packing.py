"""Pack documents into fixed-length training sequences, keeping similar documents in separate sequences.

Only documents longer than a sequence are split, and no tokens are dropped. The resulting pieces are
hash-partitioned into shards, so each shard has the corpus's source mix even when sources are skewed. Each
shard is packed with best-fit decreasing: a piece goes to the fullest bin that has room and no conflict.

Pieces can share a bin only within a shard, so near duplicates only need to be detected per shard. This
uses MinHash sketches, at a fraction of the cost of an exact self-join over the corpus.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import make_list_array, mix64, segment_ids
from creditloom.llm.documents import text_version
from creditloom.llm.shingles import hash_shingles, hash_words
from creditloom.llm.tokenizing import LibraryEncoder
from creditloom.llm.workspace import Workspace, prepare_python_tasks, materialize_result
from creditloom.validation import require_columns

# A MinHash sketch keeps the minimum shingle hash in each of 24 x 4 partitions of the hash space. At a
# Jaccard similarity of 0.8, all but about 1 in 100,000 pairs collide in at least one LSH band of four.
_BANDS, _BAND_WIDTH, _SHINGLE_WORDS = 24, 4, 5

_PLACEMENT_SCHEMA = (
    "doc_id long, version long, source string, cluster long, "
    "token_start long, n_tokens int, bin_id long, bin_offset int"
)


@dataclass(frozen=True)
class PackingConfig:
    """Bin packing constraints. Two pieces from the same duplicate cluster never share a bin.

    Attributes:
        capacity: Maximum number of tokens per bin.
        per_source: Maximum number of pieces from one source per bin, or ``None`` for no limit.
        shard_pieces: Approximate number of pieces packed together by one task.
    """

    capacity: int = 2048
    per_source: int | None = 1
    shard_pieces: int = 8192

    def __post_init__(self) -> None:
        if (
            min(
                self.capacity,
                self.shard_pieces,
                1 if self.per_source is None else self.per_source,
            )
            < 1
        ):
            raise ValueError(f"All limits must be positive: {self}")


def pack_documents(
    docs: DataFrame,
    tokenizer_definition: str,
    packing: PackingConfig = PackingConfig(),
    cluster: Column | None = None,
) -> DataFrame:
    """Tokenise documents and pack them with ``pack_lengths``, counting one extra end token per document.

    ``cluster`` is an integer id shared by duplicates, such as the Jaccard join's ``component_id``. By default,
    texts that share a MinHash band are clustered: exact and near duplicates, plus some less similar texts.
    A null, empty or blank text consists of just the end token and gets no default cluster.
    """
    require_columns(docs, ["doc_id", "text", "source"])
    encoder = LibraryEncoder(tokenizer_definition).share(docs.sparkSession)
    use_minhash = cluster is None

    def compute_text_stats(texts: pa.Array) -> pa.Array:
        sketches = (
            _compute_minhash_bands(texts)
            if use_minhash
            else pa.nulls(len(texts), pa.list_(pa.int32()))
        )
        return pa.StructArray.from_arrays(
            [encoder.value.encode(texts).value_lengths(), sketches],
            ["tokens", "sketch"],
        )

    doc_stats = docs.select(
        "doc_id",
        text_version(),
        "source",
        F.lit(cluster).alias("cluster"),
        F.arrow_udf(compute_text_stats, "tokens int, sketch array<int>")("text").alias(
            "of"
        ),
    )
    return pack_lengths(
        doc_stats.withColumn("n_tokens", F.col("of.tokens") + 1),
        packing,
        F.col("of.sketch"),
    )


def pack_lengths(
    doc_stats: DataFrame,
    packing: PackingConfig = PackingConfig(),
    sketch: Column | None = None,
) -> DataFrame:
    """Assign documents to bins, given their ``doc_id``, text ``version``, ``source``, ``cluster`` and ``n_tokens``.

    Returns one row per piece: ``n_tokens`` tokens from ``token_start``, placed at ``bin_offset`` in ``bin_id``.
    A null source or cluster never conflicts. Rows with no id or no tokens are dropped, duplicate rows count
    once, other columns are ignored, and ties in piece length are broken by the smaller id.
    Within a shard, documents connected by shared ``sketch`` elements form a cluster identified by their
    smallest id. Empty input produces an empty result.
    """
    require_columns(doc_stats, ["doc_id", "version", "source", "cluster", "n_tokens"])
    prepare_python_tasks(doc_stats.sparkSession)
    typed_columns = map(
        F.expr,
        (
            "bigint(n_tokens) AS length",
            "string(source) AS source",
            "bigint(cluster) AS cluster",
        ),
    )
    attributes = F.min(
        F.struct(*typed_columns, F.lit(sketch).cast("array<int>").alias("sketch"))
    )
    keys = (F.col(key).cast("long").alias(key) for key in ("doc_id", "version"))
    documents = (
        doc_stats.filter("doc_id IS NOT NULL")
        .groupBy(*keys)
        .agg(attributes.alias("traits"))
    )
    # Filter after aggregating, or Spark would push the predicate down and tokenise every text twice.
    pieces = documents.filter("traits.length > 0").selectExpr(
        "doc_id",
        "version",
        "traits.*",
        f"explode(sequence(0L, traits.length - 1, {packing.capacity})) AS token_start",
    )
    with Workspace(doc_stats.sparkSession, "packing") as workspace:
        piece_size = F.expr(f"int(least(length - token_start, {packing.capacity}))")
        pieces = workspace.store(
            pieces.withColumn("n_tokens", piece_size).drop("length")
        )
        n_shards = max(1, math.ceil(pieces.count() / packing.shard_pieces))
        sharded = pieces.withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "version", "token_start"), F.lit(n_shards)),
        )
        placements = sharded.groupBy("shard").applyInArrow(
            lambda shard: _pack_shard(shard, packing), _PLACEMENT_SCHEMA
        )
        return materialize_result(placements, "placements")


def build_packed_sequences(
    docs: DataFrame,
    placements: DataFrame,
    tokenizer_definition: str,
    end_id: int,
    capacity: int,
) -> DataFrame:
    """Build one sequence per bin of ``pack_documents``: ``token_ids``, plus the pieces' ``doc_ids`` and ``offsets``.

    The texts, tokenizer and capacity must match those used for packing. The job fails if a placed piece is
    missing or has a different length, since its bin would be incorrect. Documents without a placement are ignored.
    """
    encoder = LibraryEncoder(tokenizer_definition).share(docs.sparkSession)

    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts)

    token_ids = F.array_append(F.arrow_udf(encode, "array<int>")("text"), end_id)
    split_expr = f"transform(sequence(0, size(ids) - 1, {capacity}), at -> struct(at, slice(ids, at + 1, {capacity})))"
    encoded = docs.select("doc_id", text_version(), token_ids.alias("ids"))
    pieces = encoded.selectExpr(
        "doc_id", "version", f"inline({split_expr}) AS (token_start, ids)"
    )
    sorted_pieces = F.sort_array(F.collect_set(F.struct("bin_offset", "doc_id", "ids")))
    mismatch_error = F.raise_error(
        F.format_string(
            "The tokens of document %d are not those that were packed", "doc_id"
        )
    )
    validated_ids = F.when(F.size("ids") == F.col("n_tokens"), F.col("ids")).otherwise(
        mismatch_error
    )
    placed_pieces = placements.join(
        pieces, ["doc_id", "version", "token_start"], "left"
    ).withColumn("ids", validated_ids)
    bins = placed_pieces.groupBy("bin_id").agg(sorted_pieces.alias("pieces"))
    return bins.selectExpr(
        "bin_id",
        "flatten(pieces.ids) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.bin_offset AS offsets",
    )


def _compute_minhash_bands(texts: pa.Array) -> pa.ListArray:
    """Return a hash of each non-empty MinHash band, using one-permutation hashing (Li, Owen and Zhang, 2012)."""
    shingles = hash_shingles(hash_words(texts), _SHINGLE_WORDS)
    n_slots = _BANDS * _BAND_WIDTH
    empty_sentinel = 2**64 - 1
    min_hashes = np.full(len(texts) * n_slots, empty_sentinel, np.uint64)
    slot_indices = segment_ids(shingles.counts) * n_slots + (
        shingles.values % n_slots
    ).astype(np.int64)
    np.minimum.at(min_hashes, slot_indices, shingles.values)
    bands = min_hashes.reshape(len(texts), _BANDS, _BAND_WIDTH)
    is_non_empty = (bands < empty_sentinel).any(axis=2)
    return make_list_array(
        mix64(bands).sum(axis=2)[is_non_empty].astype(np.int32),
        is_non_empty.sum(axis=1),
    )


def _with_sketch_clusters(pieces: pa.Table) -> pa.Table:
    doc_ids = pieces["doc_id"].to_pylist()
    parents = {}
    first_doc_by_band = {}

    def find_root(doc_id: int) -> int:
        while (parent := parents.setdefault(doc_id, doc_id)) != doc_id:
            parents[doc_id] = parents[parent]
            doc_id = parent
        return doc_id

    for doc_id, sketch in zip(doc_ids, pieces["sketch"].to_pylist()):
        for other_id in {
            first_doc_by_band.setdefault(band, doc_id) for band in sketch or ()
        }:
            min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
            parents[max_root] = min_root
    input_clusters = zip(doc_ids, pieces["cluster"].to_pylist())
    clusters = pa.array(
        [
            find_root(doc_id) if doc_id in parents else cluster
            for doc_id, cluster in input_clusters
        ],
        pa.int64(),
    )
    return pieces.drop_columns(["cluster", "sketch"]).append_column("cluster", clusters)


def _pack_shard(pieces: pa.Table, packing: PackingConfig) -> pa.Table:
    tie_breakers = [(key, "ascending") for key in ("doc_id", "version", "token_start")]
    pieces = _with_sketch_clusters(pieces).sort_by(
        [("n_tokens", "descending"), *tie_breakers]
    )
    slots_per_source = min(packing.per_source or 0, len(pieces))
    source_masks, next_bit = _allocate_slot_masks(
        pieces["source"].to_pylist(), slots_per_source, first_bit=0
    )
    cluster_masks, _ = _allocate_slot_masks(
        pieces["cluster"].to_pylist(), 1, first_bit=next_bit
    )

    bins = _OpenBins(packing.capacity)
    bin_indices, offsets = zip(
        *map(bins.place, pieces["n_tokens"].to_pylist(), source_masks, cluster_masks)
    )
    placements = pieces.append_column(
        "bin_id", pa.array(pieces["shard"].to_numpy() << 32 | np.array(bin_indices))
    )
    return placements.append_column(
        "bin_offset", pa.array(offsets, pa.int32())
    ).drop_columns("shard")


def _allocate_slot_masks(
    keys: Sequence[Hashable], slots_per_key: int, first_bit: int
) -> tuple[list[int], int]:
    """Allocate ``slots_per_key`` adjacent bits to each non-null key with more pieces than slots.

    Returns the bitmask of each piece and the next free bit.
    """
    constrained_keys = [
        key
        for key, count in Counter(keys).items()
        if key is not None and count > slots_per_key
    ]
    masks = {
        key: (2**slots_per_key - 1) << (first_bit + i * slots_per_key)
        for i, key in enumerate(constrained_keys)
    }
    return [masks.get(key, 0) for key in keys], first_bit + len(
        constrained_keys
    ) * slots_per_key


class _OpenBins:
    """Open bins indexed by free space, each with a bitmap of its used source and cluster slots.

    Bins with the same free space and bitmap share an entry, so the search can skip them all in one step.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity, self._count = capacity, 0
        self._by_room: dict[int, dict[int, list[int]]] = defaultdict(dict)
        self._rooms = 0

    def place(self, size: int, *masks: int) -> tuple[int, int]:
        """Place a piece in the best-fit bin with a free slot in every mask. Returns the bin index and offset."""
        masks = [mask for mask in masks if mask]
        bin_index, free_space, used_slots = self._take_tightest(size, masks)
        for free_slots in [mask & ~used_slots for mask in masks]:
            used_slots |= free_slots & -free_slots
        if free_space > size:
            self._by_room[free_space - size].setdefault(used_slots, []).append(
                bin_index
            )
            self._rooms |= 1 << (free_space - size)
        return bin_index, self._capacity - free_space

    def _take_tightest(self, size: int, masks: list[int]) -> tuple[int, int, int]:
        free_space = size
        while candidate_bits := self._rooms >> free_space:
            free_space += (candidate_bits & -candidate_bits).bit_length() - 1
            for used_slots in self._by_room[free_space]:
                if all(mask & ~used_slots for mask in masks):
                    return self._remove(free_space, used_slots), free_space, used_slots
            free_space += 1
        self._count += 1
        return self._count - 1, self._capacity, 0

    def _remove(self, free_space: int, used_slots: int) -> int:
        entries = self._by_room[free_space]
        bin_index = entries[used_slots].pop()
        if not entries[used_slots]:
            del entries[used_slots]
        if not entries:
            self._rooms ^= 1 << free_space
        return bin_index
