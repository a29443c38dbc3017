"""Find fingerprints shared by multiple documents, given hundreds of fingerprints per document.

Using one row per fingerprint would shuffle several times the size of the corpus. Fingerprints are shuffled
in *blocks* instead: one row of parallel arrays for each hash bucket in which a batch of texts has occurrences.
The number of buckets scales with the corpus, so no task sorts more than about a million occurrences at once.

Two techniques maintain this bound for any corpus:

- When a fingerprint is frequent in a batch, only its first occurrence is sent to its bucket. The rest
  are deferred, still packed, and look up the fingerprint's statistics once per batch.
- When a single shuffle would split batches into tiny blocks, partitioning runs in multiple passes, as in a
  radix sort. Each pass defers the frequent fingerprints again.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.arrays import (
    get_list_lengths,
    make_list_array,
    mix64,
    segment_ids,
    find_equal_runs,
    starts_run,
    segment_sums,
)
from creditloom.llm.grouping import with_group_aggregates
from creditloom.llm.workspace import Workspace

# A fingerprint is frequent in a batch if it has more than this many occurrences there.
_SMALL_GROUP_SIZE = 4
_DEFERRED_BUCKET = -1

# Buckets per task in the final shuffle, and a cap that keeps the task count manageable for Spark.
_BUCKETS_PER_TASK, _MAX_TASKS = 2, 2**16

_BLOCK_SCHEMA = "bucket long, lane long, high array<int>, low array<int>, doc_id array<long>, note array<long>, proxies array<long>"
_STATS_COLUMNS = ("frequency", "first_doc", "first_note")
_DEFERRED_SCHEMA = (
    "awaited long, origin long, doc_ids array<long>, notes array<long>, "
    "answer struct<frequency: long, first_doc: long, first_note: long>"
)


class Occurrences(NamedTuple):
    """Parallel arrays of unsigned 64-bit fingerprints, their document IDs and a pass-through payload (``note``)."""

    fingerprint: np.ndarray
    doc_id: np.ndarray
    note: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """Shuffle settings for occurrences. They affect the plan and the false positive rate of truncated fingerprints.

    Attributes:
        bucket_size: Target number of occurrences that a task sorts at once.
        fan_out_bits: Each shuffle splits a batch into at most ``2 ** fan_out_bits`` blocks.
    """

    bucket_size: int = 2**20
    fan_out_bits: int = 14


class OccurrenceAggregator(NamedTuple):
    """Partial aggregation that each task applies to its shared occurrences before they become Spark rows."""

    schema: str = (
        "doc_id long, note long, frequency long, first_doc long, first_note long"
    )
    condense: Callable[[pa.Table], pa.Table] = lambda shared: shared


class _Entries(NamedTuple):
    """Occurrences being shuffled.

    ``proxies`` is the number of documents an entry represents, or 0 if no deferred entries depend on it.
    """

    fingerprint: np.ndarray
    doc_id: np.ndarray
    note: np.ndarray
    proxies: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Entries":
        return _Entries(*(values[indexer] for values in self))


def find_shared_fingerprints(
    df: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    expected_count: int,
    workspace: Workspace,
    exchange: Exchange = Exchange(),
    truncate: bool = True,
    aggregator: OccurrenceAggregator = OccurrenceAggregator(),
) -> DataFrame:
    """Return the occurrences of fingerprints found in multiple documents, optionally reduced by ``aggregator``.

    Each occurrence from ``extract_occurrences`` has its ``doc_id`` and ``note``, plus three per-fingerprint
    statistics: ``frequency``, and ``first_doc`` and ``first_note``, the smallest (``doc_id``, ``note``) pair.

    ``df`` must have a deterministic row order so that a retried task produces the same blocks. ``expected_count``
    is the approximate number of occurrences. With ``truncate``, only 32 bits beyond the bucket prefix are compared,
    which halves the shuffle size but reports about one in 4,000 unshared fingerprints as shared.
    """
    bucket_bits = max(
        1, math.ceil(math.log2(max(1, expected_count) / exchange.bucket_size))
    )
    fingerprint_bits = min(64, bucket_bits + 32) if truncate else 64
    first_partitioner, *later_partitioners = (
        partial(
            _partition_entries,
            shift=fingerprint_bits - prefix_bits,
            lanes=2 ** (bucket_bits - prefix_bits),
        )
        for prefix_bits in (
            *range(exchange.fan_out_bits, bucket_bits, exchange.fan_out_bits),
            bucket_bits,
        )
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprint, doc_id, note in map(extract_occurrences, batches):
            yield from first_partitioner(
                _Entries(
                    fingerprint >> (64 - fingerprint_bits),
                    doc_id,
                    note,
                    np.zeros_like(note),
                )
            ).to_batches()

    blocks = df.mapInArrow(partition_batches, _BLOCK_SCHEMA)
    for partitioner in later_partitioners:
        blocks = blocks.groupBy("bucket", "lane").applyInArrow(
            _make_repartitioner(partitioner), _BLOCK_SCHEMA
        )
    schema = StructType.fromDDL(f"{aggregator.schema}, {_DEFERRED_SCHEMA}")
    empty_table = to_arrow_schema(schema).empty_table()

    def process_bucket(bucket: pa.Table) -> pa.Table:
        if bucket["bucket"][0].as_py() == _DEFERRED_BUCKET:
            return pa.concat_tables(
                [empty_table, _group_deferred_entries(bucket)],
                promote_options="default",
            )
        shared, deferred_stats = _aggregate_bucket(bucket)
        return pa.concat_tables(
            [empty_table, aggregator.condense(shared), deferred_stats],
            promote_options="default",
        )

    num_tasks = min(2**bucket_bits // _BUCKETS_PER_TASK, _MAX_TASKS)
    with_task_id = blocks.withColumn(
        "task",
        F.expr(f"int(IF(bucket = {_DEFERRED_BUCKET}, lane, bucket) % {num_tasks})"),
    )
    buckets = with_task_id.repartitionById(num_tasks, "task").groupBy(
        "task", "bucket", "lane"
    )
    bucket_results = workspace.store(buckets.applyInArrow(process_bucket, schema))
    stats_aggregates = {name: (F.max, f"answer.{name}") for name in _STATS_COLUMNS}
    deferred = bucket_results.where("awaited IS NOT NULL").select(
        *StructType.fromDDL(_DEFERRED_SCHEMA).names
    )
    resolved = (
        with_group_aggregates(deferred, ["awaited"], ["origin"], **stats_aggregates)
        .drop("answer")
        .dropna()
    )
    deferred_results = resolved.groupBy("origin").applyInArrow(
        lambda group: aggregator.condense(_explode_resolved_entries(group)),
        aggregator.schema,
    )
    return (
        bucket_results.where("awaited IS NULL")
        .select(*deferred_results.columns)
        .unionByName(deferred_results)
    )


def _partition_entries(entries: _Entries, shift: int, lanes: int) -> pa.Table:
    """Partition entries into blocks. Buckets still too large for one task are salted into ``lanes`` subpartitions."""
    batch_id = int(
        mix64(entries.fingerprint + entries.doc_id.view(np.uint64)).sum() >> 1
    )
    forwarded, deferred = _split_deferred_entries(entries)
    buckets = (forwarded.fingerprint >> shift).astype(np.int64)
    # A stable sort preserves document order, so the document IDs compress very well.
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    return pa.concat_tables(
        [
            _blocks(forwarded.take(order), buckets[order], batch_id % lanes),
            _blocks(deferred, np.full(len(deferred.note), _DEFERRED_BUCKET), batch_id),
        ]
    )


def _make_repartitioner(
    partitioner: Callable[[_Entries], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    return lambda blocks: (
        blocks
        if blocks["bucket"][0].as_py() == _DEFERRED_BUCKET
        else partitioner(_decode_entries(blocks))
    )


def _split_deferred_entries(entries: _Entries) -> tuple[_Entries, _Entries]:
    """Split entries into (forwarded, deferred), deferring all but the first entry of each frequent fingerprint."""
    sorted_hashes = np.sort(entries.fingerprint)
    frequent = np.unique(
        sorted_hashes[_SMALL_GROUP_SIZE:][
            sorted_hashes[_SMALL_GROUP_SIZE:] == sorted_hashes[:-_SMALL_GROUP_SIZE]
        ]
    )
    if not len(frequent):
        return entries, entries.take(np.arange(0))
    nearest = frequent.take(np.searchsorted(frequent, entries.fingerprint), mode="clip")
    frequent_idx = np.flatnonzero(nearest == entries.fingerprint)
    frequent_idx = frequent_idx[
        np.lexsort(
            (
                entries.note[frequent_idx],
                entries.doc_id[frequent_idx],
                entries.fingerprint[frequent_idx],
            )
        )
    ]
    starts, sizes = find_equal_runs(entries.fingerprint[frequent_idx])
    is_new_document = starts_run(entries.doc_id[frequent_idx]) | starts_run(
        entries.fingerprint[frequent_idx]
    )

    proxies = entries.proxies.copy()
    proxies[frequent_idx[starts]] = segment_sums(
        np.maximum(proxies[frequent_idx] - 1, 0) + is_new_document, sizes
    )
    is_deferred = np.zeros(len(proxies), bool)
    is_deferred[np.delete(frequent_idx, starts)] = True
    return entries._replace(proxies=proxies).take(~is_deferred), entries.take(
        is_deferred
    )


def _group_deferred_entries(blocks: pa.Table) -> pa.Table:
    """Group the deferred entries of one batch into one row per fingerprint."""
    entries = _decode_entries(blocks)
    entries = entries.take(np.argsort(entries.fingerprint, kind="stable"))
    starts, sizes = find_equal_runs(entries.fingerprint)
    return pa.table(
        {
            "awaited": entries.fingerprint[starts].view(np.int64),
            "origin": np.full(len(starts), blocks["lane"][0].as_py()),
            "doc_ids": make_list_array(entries.doc_id, sizes),
            "notes": make_list_array(entries.note, sizes),
        }
    )


def _explode_resolved_entries(resolved: pa.Table) -> pa.Table:
    """Explode deferred entries that have been joined with their statistics into one row per occurrence."""
    doc_ids, notes = (resolved[name].combine_chunks() for name in ("doc_ids", "notes"))
    stats = resolved.select(_STATS_COLUMNS).take(segment_ids(get_list_lengths(doc_ids)))
    return pa.table(
        [doc_ids.flatten(), notes.flatten(), *stats.columns],
        ["doc_id", "note", *_STATS_COLUMNS],
    )


def _aggregate_bucket(blocks: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the shared occurrences in one bucket and the statistics needed to resolve deferred entries."""
    entries = _decode_entries(blocks)
    entries = entries.take(np.argsort(entries.fingerprint))
    _, sizes = find_equal_runs(entries.fingerprint)
    entries = entries.take(np.repeat(sizes > 1, sizes) | (entries.proxies > 1))
    starts, sizes = find_equal_runs(entries.fingerprint)

    def aggregate_over_fingerprint(
        reduction: np.ufunc, values: np.ndarray
    ) -> np.ndarray:
        return np.repeat(reduction.reduceat(values, starts), sizes)

    frequency = aggregate_over_fingerprint(np.add, np.maximum(entries.proxies, 1))
    first_doc = aggregate_over_fingerprint(np.minimum, entries.doc_id)
    first_note = aggregate_over_fingerprint(
        np.minimum,
        np.where(entries.doc_id == first_doc, entries.note, np.iinfo(np.int64).max),
    )
    is_shared = aggregate_over_fingerprint(
        np.logical_or, (entries.doc_id != first_doc) | (entries.proxies > 1)
    )
    occurrences = pa.table(
        [entries.doc_id, entries.note, frequency, first_doc, first_note],
        ["doc_id", "note", *_STATS_COLUMNS],
    )
    stats = pa.StructArray.from_arrays(
        [frequency, first_doc, first_note], _STATS_COLUMNS
    )
    deferred_stats = pa.table(
        {"awaited": entries.fingerprint.view(np.int64), "answer": stats}
    )
    return occurrences.filter(is_shared), deferred_stats.filter(
        is_shared & (entries.proxies > 0)
    )


def _blocks(entries: _Entries, buckets: np.ndarray, lane: int) -> pa.Table:
    """Encode entries as one block per bucket.

    Fingerprints are split into two halves because the high half of a truncated fingerprint is constant within a block.
    """
    starts, sizes = find_equal_runs(buckets)
    columns = {
        "high": (entries.fingerprint >> 32).astype(np.int32),
        "low": entries.fingerprint.astype(np.int32),
        "doc_id": entries.doc_id,
        "note": entries.note,
        "proxies": entries.proxies,
    }
    list_columns = {
        name: make_list_array(values, sizes) for name, values in columns.items()
    }
    return pa.table(
        {"bucket": buckets[starts], "lane": np.full(len(starts), lane), **list_columns}
    )


def _decode_entries(blocks: pa.Table) -> _Entries:
    high, low, *other_fields = (
        np.concatenate([chunk.flatten().to_numpy() for chunk in blocks[name].chunks])
        for name in ("high", "low", "doc_id", "note", "proxies")
    )
    return _Entries(high.astype(np.uint64) << 32 | low.view(np.uint32), *other_fields)
