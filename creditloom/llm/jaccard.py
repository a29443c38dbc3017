"""Exact Jaccard self-join on word shingles, using T-occurrence search.

1. Count shingle frequencies across the corpus. Each shingle's bucket key (the ``home`` column) is the
   id of the first document that contains it.
2. Apply prefix filtering: with shingles ordered from rare to frequent, two similar documents must share
   a shingle in their prefixes, so a document is assigned only to the buckets of its prefix. Most prefixes
   contain only unique shingles and need no bucket. Identical sets are deduplicated to the first document.
3. Search each bucket with DivideSkip, in tiles of bounded size.

A document's set contains its distinct ``width``-word shingles. Words are split on ASCII whitespace and
A to Z are lowercased. Shingles are compared by 64-bit hash. A text shorter than ``width`` is one shingle.
Null, empty or blank texts have an empty set and match nothing. Texts are never truncated, rows without
a ``doc_id`` are dropped, and other columns are ignored. Rows with the same id are treated as one
document, which can match through any of its texts. Empty input produces an empty result.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import mix64, segment_sums
from creditloom.llm.divide_skip import InvertedIndex
from creditloom.llm.documents import select_texts
from creditloom.llm.fingerprints import (
    Exchange,
    Occurrences,
    OccurrenceAggregator,
    find_shared_fingerprints,
)
from creditloom.llm.grouping import connected_components, with_group_aggregates
from creditloom.llm.shingles import Hashes, hash_shingles, hash_words
from creditloom.llm.workspace import Workspace, prepare_python_tasks, materialize_result

# Fixed per-document cost added to the shingle count. Limits how many tiny documents fit in one tile.
_DOCUMENT_OVERHEAD = 64

_EDGE_SCHEMA = "node long, parent long, overlap long, jaccard double"


@dataclass(frozen=True)
class JaccardJoin:
    """Matching criteria and partitioning settings for the Jaccard self-join.

    Attributes:
        threshold: Minimum Jaccard similarity for a match (inclusive).
        width: Number of words per shingle.
        tile_shingles: Approximate number of shingles a task indexes at a time. Does not affect the result.
    """

    threshold: float = 0.8
    width: int = 5
    tile_shingles: int = 2**18
    exchange: Exchange = Exchange()

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1 or self.width < 1 or self.tile_shingles < 1:
            raise ValueError(
                f"The threshold must be in (0, 1], and width and tile size positive: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> Hashes:
        """Return the distinct shingle hashes of each text."""
        return hash_shingles(hash_words(texts), self.width).distinct()


class SimilarPairs(NamedTuple):
    """Similar ``pairs`` of representatives, plus ``members``, which maps each document to its ``representative``."""

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Documents already known to be connected are never compared, so runtime is linear in the size of a
    near-duplicate group. An id with several distinct shingle sets gets one row per set.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        sets, candidates, texts = _assign_candidate_buckets(docs, join, workspace)
        parents = connected_components(
            _search_tiles(_build_initial_tiles(candidates), texts, join, spanning=True),
            workspace,
        )

        split_buckets = candidates.filter("blocks > 1")
        if not split_buckets.isEmpty():
            tiles = _build_residual_tiles(
                _with_component_label(split_buckets, "doc_id", parents), join, workspace
            )
            residual_edges = _search_tiles(tiles, texts, join, spanning=True).select(
                "node", "parent"
            )
            parents = connected_components(
                parents.unionByName(residual_edges), workspace
            )

        groups = _with_component_label(
            sets, "representative", _link_duplicate_ids(sets, parents, workspace)
        )
        return materialize_result(
            groups.selectExpr("doc_id", "size AS n_shingles", "label AS component_id"),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the rows of each group's smallest id, plus rows with a null id. All columns are preserved."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, join)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    # Materialising the ids gives Spark their size, so it can broadcast them if they are small enough.
    return docs.join(
        materialize_result(duplicate_ids, "later-copies"), "doc_id", "left_anti"
    ).to(docs.schema)


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> SimilarPairs:
    """Find all similar pairs of distinct sets: ``left_id`` < ``right_id``, ``overlap`` and ``jaccard``.

    Documents with identical sets are represented by the smallest id. The number of pairs is quadratic in
    the number of near duplicates, so prefer ``find_near_duplicate_groups`` for deduplication.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        sets, candidates, texts = _assign_candidate_buckets(docs, join, workspace)
        candidates = candidates.withColumn("label", F.col("doc_id"))
        edges = _search_tiles(
            _build_cross_tiles(candidates, candidates, join),
            texts,
            join,
            spanning=False,
        )
        pairs = edges.selectExpr(
            "parent AS left_id", "node AS right_id", "overlap", "jaccard"
        ).distinct()
        members = sets.select("doc_id", "representative")
        return SimilarPairs(
            materialize_result(pairs, "pairs"), materialize_result(members, "members")
        )


def _assign_candidate_buckets(
    docs: DataFrame, join: JaccardJoin, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each set's size and representative, the candidates' bucket assignments, and the candidates' texts."""
    prepare_python_tasks(docs.sparkSession)
    texts = select_texts(docs)
    sets = _summarize_shingle_sets(texts, join, workspace)
    shingle_count = sets.agg(F.sum("size")).first()[0] or 0
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    aggregator = OccurrenceAggregator(
        "doc_id long, magnitude int, home long, shingles long", _count_frequency_classes
    )
    shared = find_shared_fingerprints(
        sorted_texts,
        partial(_extract_shingle_occurrences, join),
        shingle_count,
        workspace,
        join.exchange,
        True,
        aggregator,
    )

    # Positional filter: overlap is at most the length of either set's suffix from the first shared shingle.
    frequency_classes = shared.groupBy("doc_id", "magnitude", "home").agg(
        F.sum("shingles").alias("shingles")
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("magnitude"), F.desc("home")
    )
    suffix_sizes = frequency_classes.withColumn(
        "rest", F.sum("shingles").over(suffix_window)
    )
    suffix_sizes = suffix_sizes.groupBy("doc_id", "home").agg(
        F.max("rest").alias("rest")
    )

    numerator, denominator = join.ratio.as_integer_ratio()
    candidates = workspace.store(
        suffix_sizes.join(sets.filter("doc_id = representative"), "doc_id")
        .filter(f"rest * {denominator} >= size * {numerator}")
        .selectExpr(
            "home",
            "doc_id",
            "size",
            f"(rest * {numerator + denominator}) div {numerator} - size AS largest_partner",
        )
        .withColumns(
            {
                "indexed": F.expr("largest_partner >= size"),
                "load": F.col("size") + _DOCUMENT_OVERHEAD,
            }
        )
    )
    bucket_aggs = {"visitors": (F.sum, F.lit(1)), "total": (F.sum, "load")}
    min_indexed_size = (F.min, F.when(F.col("indexed"), F.col("size")))
    candidates = workspace.store(
        with_group_aggregates(
            candidates, ["home"], ["doc_id"], smallest=min_indexed_size, **bucket_aggs
        )
        .filter("visitors > 1 AND largest_partner >= smallest")
        .select(
            "home",
            "doc_id",
            "largest_partner",
            "indexed",
            "load",
            _block_count("total", join).alias("blocks"),
        )
    )
    return (
        sets,
        candidates,
        workspace.store(texts.join(candidates, "doc_id", "left_semi").distinct()),
    )


def _summarize_shingle_sets(
    texts: DataFrame, join: JaccardJoin, workspace: Workspace
) -> DataFrame:
    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = join.sets(batch["text"])
        return pa.record_batch(
            [batch["doc_id"], sets.counts, *_hash_shingle_sets(sets)],
            ["doc_id", "size", "high", "low"],
        )

    schema = "doc_id long, size long, high long, low long"
    digests = workspace.store(
        texts.mapInArrow(
            lambda batches: map(summarize_batch, batches), schema
        ).distinct()
    )
    with_first_id = with_group_aggregates(
        digests, ["high", "low"], ["doc_id"], first=(F.min, "doc_id")
    )
    return workspace.store(
        with_first_id.selectExpr(
            "doc_id", "size", "IF(size > 0, first, doc_id) AS representative"
        )
    )


def _hash_shingle_sets(sets: Hashes) -> np.ndarray:
    """Return a 128-bit digest of each set, as two rows of 64-bit halves."""
    return np.stack(
        [
            segment_sums(terms, sets.counts)
            for terms in (sets.values, mix64(sets.values))
        ]
    ).view(np.int64)


def _extract_shingle_occurrences(
    join: JaccardJoin, batch: pa.RecordBatch
) -> Occurrences:
    """Extract shingles from a batch sorted by id, skipping duplicate sets since they cannot be representatives."""
    sets = join.sets(batch["text"])
    first_indices = np.sort(
        np.unique(_hash_shingle_sets(sets), axis=1, return_index=True)[1]
    )
    values, counts = sets.take(first_indices)
    return Occurrences(
        values,
        np.repeat(batch["doc_id"].to_numpy()[first_indices], counts),
        np.zeros(len(values), np.int64),
    )


def _count_frequency_classes(shared: pa.Table) -> pa.Table:
    """Count each document's shingles by bucket and log2 frequency, the only keys used to order them."""
    _, magnitude = np.frexp(shared["frequency"].to_numpy())
    classes = pa.table(
        {
            "doc_id": shared["doc_id"],
            "magnitude": magnitude,
            "home": shared["first_doc"],
        }
    )
    class_counts = classes.group_by(classes.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return class_counts.rename_columns({"count_all": "shingles"})


def _build_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks.

    One in 16 documents is also replicated to an earlier block, so near duplicates connect across blocks.
    """
    block = F.expr("pmod(xxhash64(doc_id), blocks)")
    is_replicated = (block > 0) & F.expr("pmod(xxhash64(doc_id, home), 16) = 0")
    tile_ids = F.when(
        is_replicated, F.array(block, F.shiftright(block - 1, 4))
    ).otherwise(F.array(block))
    tiled = candidates.withColumn("tile", F.explode(tile_ids))
    return tiled.withColumns({"probes": F.lit(True), "label": F.col("doc_id")})


def _build_residual_tiles(
    candidates: DataFrame, join: JaccardJoin, workspace: Workspace
) -> DataFrame:
    """Build tiles for the unresolved pairs of split buckets: those with a member outside the largest component."""
    with_sizes = workspace.store(
        with_group_aggregates(
            candidates, ["home", "label"], ["doc_id"], peers=(F.sum, F.lit(1))
        )
    )
    with_largest = with_group_aggregates(
        with_sizes, ["home"], ["doc_id"], largest=(F.max, F.struct("peers", "label"))
    )
    flagged = workspace.store(
        with_largest.withColumn("is_stray", F.expr("label != largest.label"))
    )
    outside_largest = flagged.filter("is_stray")
    in_largest = flagged.filter("NOT is_stray")
    largest_component_tiles = _build_cross_tiles(
        outside_largest, in_largest, join
    ).withColumn("tile", -1 - F.col("tile"))
    return _build_cross_tiles(flagged, outside_largest, join).unionByName(
        largest_component_tiles
    )


def _build_cross_tiles(
    probes: DataFrame, targets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Build one tile for each combination of a ``probes`` block and an indexed ``targets`` block within a bucket."""
    probe_side = probes.withColumns({"probes": F.lit(True), "indexed": F.lit(False)})
    both_sides = probe_side.unionByName(
        targets.filter("indexed").withColumn("probes", F.lit(False))
    )
    load_aggs = {
        f"{side}_load": (F.sum, F.expr(f"IF({side}, load, 0)"))
        for side in ("probes", "indexed")
    }
    joinable = with_group_aggregates(
        both_sides, ["home"], ["doc_id"], **load_aggs
    ).filter("probes_load > 0 AND indexed_load > 0")

    n_rows = _block_count("probes_load", join)
    n_columns = _block_count("indexed_load", join)
    row = F.pmod(F.xxhash64("doc_id"), n_rows)
    column = F.pmod(F.xxhash64("doc_id"), n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    return joinable.withColumn(
        "tile", F.explode(F.when(F.col("probes"), row_tiles).otherwise(column_tiles))
    )


def _block_count(load_col: str, join: JaccardJoin) -> Column:
    return F.ceil(F.col(load_col) / join.tile_shingles)


def _search_tiles(
    tiles: DataFrame, texts: DataFrame, join: JaccardJoin, spanning: bool
) -> DataFrame:
    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_tile(*_read_tile(batches, join), join, spanning).to_batches()

    members = tiles.select(
        "home", "tile", "doc_id", "label", "probes", "indexed", "largest_partner"
    )
    return (
        members.join(texts, "doc_id")
        .groupBy("home", "tile")
        .applyInArrow(search_tile, _EDGE_SCHEMA)
    )


def _read_tile(
    batches: Iterator[pa.RecordBatch], join: JaccardJoin
) -> tuple[pa.Table, Hashes]:
    """Read a tile's members and shingle sets batch by batch, as repetitive texts can be far larger than their sets."""
    members, sets = [], []
    for batch in batches:
        # Copy the rows, because a reference to any one column keeps the whole batch in memory.
        members += batch.drop_columns("text").to_pylist()
        sets.append(join.sets(batch["text"]))
    return pa.Table.from_pylist(members), Hashes(*map(np.concatenate, zip(*sets)))


def _search_tile(
    tile: pa.Table, sets: Hashes, join: JaccardJoin, spanning: bool
) -> pa.Table:
    """Match each probe against the smaller indexed documents and return the edges between their labels.

    Document sets are stored as bitmaps in Python integers. With ``spanning``, each match merges the two
    labels' components, and the search skips documents already in the probe's component.
    """
    order = np.lexsort((tile["doc_id"].to_numpy(), sets.counts))
    index = InvertedIndex(sets.take(order))
    sizes = sets.counts[order].tolist()
    labels, probe_flags, indexed_flags, max_match_sizes = (
        tile[name].to_numpy()[order].tolist()
        for name in ("label", "probes", "indexed", "largest_partner")
    )
    indexed_mask = sum(
        1 << doc_index
        for doc_index, is_indexed in enumerate(indexed_flags)
        if is_indexed
    )
    components = _UnionFind(labels)
    numerator, denominator = join.ratio.as_integer_ratio()

    def min_overlap(size: int, candidate: int) -> int:
        return -(-numerator * (size + sizes[candidate]) // (numerator + denominator))

    def next_candidate(candidate_mask: int, label: int, start: int) -> int | None:
        remaining = (candidate_mask & ~components.documents(label)) >> start
        return start + (remaining & -remaining).bit_length() - 1 if remaining else None

    edges = []
    for probe in np.flatnonzero(probe_flags).tolist():
        size, label = sizes[probe], labels[probe]
        start, end = bisect_left(sizes, -(-size * numerator // denominator)), min(
            probe, bisect_right(sizes, max_match_sizes[probe])
        )
        candidate_mask = (indexed_mask & ((1 << end) - 1)) >> start << start
        for match, overlap in index.search(
            probe,
            partial(min_overlap, size),
            partial(next_candidate, candidate_mask, label),
        ):
            if spanning:
                components.unite(label, labels[match])
            else:
                endpoints = sorted((label, labels[match]), reverse=True)
                edges.append(
                    (*endpoints, overlap, overlap / (size + sizes[match] - overlap))
                )

    edges += [
        (label, components.root(label), None, None)
        for label in set(labels)
        if components.root(label) != label
    ]
    schema = pa.schema(
        {
            "node": pa.int64(),
            "parent": pa.int64(),
            "overlap": pa.int64(),
            "jaccard": pa.float64(),
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, edge)) for edge in edges], schema
    )


class _UnionFind:
    """Union-find over labels. Each component is rooted at its smallest label and tracks a bitmap of its documents."""

    def __init__(self, labels: list[int]) -> None:
        self._parents = {label: label for label in labels}
        self._documents = dict.fromkeys(labels, 0)
        for doc_index, label in enumerate(labels):
            self._documents[label] |= 1 << doc_index

    def root(self, label: int) -> int:
        while self._parents[label] != label:
            self._parents[label] = self._parents[self._parents[label]]
            label = self._parents[label]
        return label

    def documents(self, label: int) -> int:
        return self._documents[self.root(label)]

    def unite(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.root(left), self.root(right)))
        self._parents[max_root] = min_root
        self._documents[min_root] |= self._documents.pop(max_root)


def _with_component_label(df: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Add a ``label`` column holding the smallest id known to be connected to ``key``."""
    joined = df.join(parents.withColumnRenamed("node", key), key, "left")
    return joined.withColumn("label", F.coalesce("parent", key)).drop("parent")


def _link_duplicate_ids(
    sets: DataFrame, parents: DataFrame, workspace: Workspace
) -> DataFrame:
    """Connect the representatives of distinct sets that share a ``doc_id``."""
    min_representative = F.min("representative").over(Window.partitionBy("doc_id"))
    edges = sets.select(
        F.col("representative").alias("node"), min_representative.alias("parent")
    ).filter("node != parent")
    return (
        parents
        if edges.isEmpty()
        else connected_components(parents.unionByName(edges), workspace)
    )
