"""Find the maximal repeats shared between documents, along with all their occurrences.

A repeat is *maximal* if no single byte precedes all its occurrences and none follows them all. Its occurrences
form one interval of the corpus's sorted suffixes, so they can be referenced without being materialized.

1. The sharded search in ``repeats`` finds candidate start positions. Only those suffixes are sorted, across
   the cluster, and range-partitioned into *slices* whose size is bounded even if many suffixes are identical.
   They are shuffled once, in sorted, compressed runs where prefixes shared by neighbours compress away.
2. A stack scan over the *gaps* between adjacent suffixes, which hold their longest common prefix (LCP), closes
   the intervals within each slice and tests their left diversity. The few gaps that remain open are rescanned
   with those of neighbouring slices.
3. Suffixes are truncated for sorting. Those in an interval that is still left-diverse at the truncation length
   are processed in another iteration with eight times the length.

The cost is therefore proportional to the summed lengths of the longest repeat at each start. For duplicates
and shared passages, that is roughly the size of the repeated text. It is quadratic in text length when a repeat
starts at every word, as in a large group of near duplicates or a periodic run shared by several documents.

Texts are treated as UTF-8 bytes, with null as empty, and can be of any length. A repeat must occur under at
least two ids and never crosses a document boundary. Rows are deduplicated, rows with a null ``doc_id`` are
excluded, and other columns are ignored. Empty input produces empty output.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.documents import text_version, select_texts
from creditloom.llm.repeats import RepeatSearchConfig, find_repeat_starts
from creditloom.llm.workspace import Workspace, materialize_result
from creditloom.operators.skew import (
    compute_aggregation_task_count,
    build_key_prefilter,
)

_GROWTH_FACTOR = 8
_SLICES_PER_SCAN = 256
_RANKS_PER_ROW = 2**16
_RANKS_PER_BLOCK = 256

# Target slice size as a multiple of the shard size, and the memory overhead of each suffix in a task.
_SHARDS_PER_SLICE = 128
_SUFFIX_OVERHEAD_BYTES = 256
_SAMPLES_PER_SLICE = 16

# A task buffers about this many bytes of text and start positions before flushing them as sorted runs.
_RUN_SOURCE_BYTES = 2**26
_START_BYTES = 128
_LEADING_BYTES = 32

# Until slice sizes are known, a rank is a slice id followed by this many bits for the index within the slice.
_RANK_BITS = 32

# Bit flags for a gap: its two suffixes have different preceding bytes, or come from different documents.
_DIVERSE, _SHARED = 1, 2

# Sentinel for the byte before the start of a text. Treated as unequal to every byte, including itself.
_NO_BYTE = -1

_POSITION_COLUMNS = ("doc_id", "version", "start")
_SEGMENT_SCHEMA = (
    "doc_id long, version long, offset int, content binary, starts array<int>"
)
_SUFFIX_SCHEMA = "suffix binary, doc_id long, version long, start int, before int"
_INTERVAL_SCHEMA = "slice long, is_closed boolean, first long, end long, length int, marks int, repeat_id binary"
_RANKED_SUFFIX_SCHEMA = "rank long, doc_id long, version long, start int"

# The fields of ``_SUFFIX_SCHEMA``, which also form the sort key for suffixes.
Suffix = tuple[bytes, int, int, int, int]


class _TextSegment(NamedTuple):
    """A text segment at byte ``offset`` that covers the suffixes at ``starts``, which are relative to ``content``."""

    doc_id: int
    version: int
    offset: int
    content: bytes
    starts: list[int]

    def suffix(self, start: int, cut: int) -> Suffix:
        prev_byte = self.content[start - 1] if start else _NO_BYTE
        return (
            self.content[start : start + cut],
            self.doc_id,
            self.version,
            self.offset + start,
            prev_byte,
        )


class RepeatGroups(NamedTuple):
    """All maximal repeats. Unlike the full list of occurrences, both tables scale linearly with the corpus.

    Attributes:
        groups: One row per repeat. ``repeat_id`` is a hash of its ``length`` bytes, which are a prefix of
            exactly the suffixes ranked from ``first`` (inclusive) to ``end`` (exclusive).
        suffixes: Maps each suffix ``rank`` to its ``doc_id``, ``version`` and ``start`` byte offset.
    """

    groups: DataFrame
    suffixes: DataFrame

    def occurrences(self) -> DataFrame:
        """Return ``repeat_id``, ``length``, ``doc_id``, ``version`` and ``start`` for each occurrence.

        Frequent repeats are split across multiple tasks.
        """
        chunks = self.groups.withColumn(
            "first", F.expr(f"explode(sequence(first, end - 1, {_RANKS_PER_ROW}))")
        )
        rank_expr = f"explode(sequence(first, least(first + {_RANKS_PER_ROW}, end) - 1)) AS rank"
        ranked = chunks.repartition("repeat_id", "first").selectExpr(
            "repeat_id", "length", rank_expr
        )
        return ranked.join(self.suffixes, "rank").drop("rank")


def repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> RepeatGroups:
    """Find maximal repeats of at least ``config.min_length`` bytes. The other size settings affect only the ranks."""
    with Workspace(docs.sparkSession, "repeat-groups") as workspace:
        starts, min_length, next_rank, results = (
            find_repeat_starts(docs, config, workspace),
            config.min_length,
            0,
            [],
        )
        while True:
            max_length = min_length * _GROWTH_FACTOR
            segments = _extract_segments(docs, starts, max_length, workspace)
            bounds = _sample_range_bounds(
                segments, max_length, config.shard_bytes * _SHARDS_PER_SLICE
            )
            scanned = workspace.store(
                _scan_slices(
                    _build_sorted_runs(segments, max_length, bounds), bounds, min_length
                )
            )
            suffixes = scanned.where("rank IS NOT NULL")
            slice_sizes = sorted(
                suffixes.groupBy(F.shiftright("rank", _RANK_BITS)).count().collect()
            )  # one row per slice
            *slice_offsets, next_rank = accumulate(
                (size for _, size in slice_sizes), initial=next_rank
            )
            suffixes = suffixes.select(
                _to_global_rank("rank", slice_offsets), *_POSITION_COLUMNS
            )
            intervals = _find_maximal_intervals(
                scanned, len(bounds.value), workspace
            ).select(
                F.lower(F.hex("repeat_id")).alias("repeat_id"),
                "length",
                *(_to_global_rank(name, slice_offsets) for name in ("first", "end")),
            )
            bounds.destroy()

            results.append(
                RepeatGroups(intervals.where(f"length < {max_length}"), suffixes)
            )
            truncated = intervals.where(f"length = {max_length}")
            if truncated.isEmpty():
                return RepeatGroups(
                    *(
                        materialize_result(reduce(DataFrame.union, parts), "repeats")
                        for parts in zip(*results)
                    )
                )
            starts, min_length = (
                _filter_suffixes_in_intervals(suffixes, truncated, workspace),
                max_length,
            )


def find_maximal_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: ``repeat_id``, ``length``, ``doc_id`` and ``start``."""
    return repeat_groups(docs, config).occurrences().drop("version")


def _extract_segments(
    docs: DataFrame, starts: DataFrame, cut: int, workspace: Workspace
) -> DataFrame:
    """Extract the text segments that cover ``cut`` bytes from each of the ``starts``, plus the preceding byte."""
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    join_keys = ["doc_id", "version"]

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for doc_id, version, content, positions in zip(*batch.to_pydict().values()):
                for group in np.split(
                    np.array(positions), np.flatnonzero(np.diff(positions) > cut) + 1
                ):
                    offset = max(int(group[0]) - 1, 0)
                    rows.append(
                        (
                            doc_id,
                            version,
                            offset,
                            content[offset : int(group[-1]) + cut],
                            group - offset,
                        )
                    )
            yield pa.record_batch(list(zip(*rows)), schema=to_arrow_schema(schema))

    starts_by_text = workspace.store(
        starts.groupBy(*join_keys).agg(
            F.sort_array(F.collect_set("start")).alias("starts")
        )
    )
    texts = select_texts(docs).transform(build_key_prefilter(starts_by_text, "doc_id"))
    contents = texts.select(
        "doc_id", text_version(), F.col("text").cast("binary").alias("content")
    )
    if (n_tasks := compute_aggregation_task_count(starts_by_text)) > 1:
        contents = contents.repartition(n_tasks, *join_keys)
        starts_by_text = starts_by_text.repartition(n_tasks, *join_keys)
    # Use a shuffle hash join: the build side is bounded per task, and the texts are streamed without sorting.
    return workspace.store(
        contents.join(starts_by_text.hint("shuffle_hash"), join_keys).mapInArrow(
            split_into_segments, schema
        )
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_TextSegment]:
    return (
        segment
        for batch in batches
        for segment in map(_TextSegment, *batch.to_pydict().values())
    )


def _sample_range_bounds(segments: DataFrame, cut: int, slice_bytes: int) -> Broadcast:
    """Broadcast the inclusive upper bound of each slice but the last. Sampling does not affect the final result."""
    schema = StructType.fromDDL(_SUFFIX_SCHEMA)

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for segment in _read(batches):
            starts = np.array(segment.starts, np.int64)
            sizes = (
                np.minimum(len(segment.content) - starts, cut) + _SUFFIX_OVERHEAD_BYTES
            )
            for start in starts[
                rng.random(len(starts)) * slice_bytes < sizes * _SAMPLES_PER_SLICE
            ].tolist():
                yield pa.record_batch(
                    list(zip(segment.suffix(start, cut))),
                    schema=to_arrow_schema(schema),
                )

    sample = (
        segments.mapInArrow(sample_suffixes, schema)
        .distinct()
        .orderBy("suffix", *_POSITION_COLUMNS)
    )
    split_points = sample.where(
        F.monotonically_increasing_id() % _SAMPLES_PER_SLICE == 0
    ).toArrow()  # one row per slice
    return segments.sparkSession.sparkContext.broadcast(
        sorted(zip(*split_points.to_pydict().values()))[1:-1]
    )


def _build_sorted_runs(segments: DataFrame, cut: int, bounds: Broadcast) -> DataFrame:
    """Sort the suffixes of each bounded chunk of segments into one compressed ``run`` per non-empty ``slice``."""
    schema = to_arrow_schema(StructType.fromDDL(_SUFFIX_SCHEMA))

    def flush_chunk(chunk: list[_TextSegment]) -> Iterator[pa.RecordBatch]:
        """Yield the chunk's runs, materializing only one prefix bucket and one run of suffixes at a time."""
        buckets = defaultdict(list)
        prefix_length = min(cut, _LEADING_BYTES)
        for segment in chunk:
            for start in segment.starts:
                buckets[segment.content[start : start + prefix_length]].append(
                    (segment, start)
                )
        groups = (
            {segment.suffix(start, cut) for segment, start in buckets.pop(prefix)}
            for prefix in sorted(buckets)
        )
        sorted_suffixes = (suffix for group in groups for suffix in sorted(group))
        for slice_id, run in groupby(
            sorted_suffixes, partial(bisect_left, bounds.value)
        ):
            sink = pa.BufferOutputStream()
            with pa.CompressedOutputStream(sink, "zstd") as stream:
                stream.write(
                    pa.record_batch(list(zip(*run)), schema=schema).serialize()
                )
            yield pa.record_batch(
                {"slice": [slice_id], "run": [sink.getvalue().to_pybytes()]}
            )

    def build_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, chunk_bytes = [], 0
        for segment in _read(batches):
            chunk.append(segment)
            chunk_bytes += len(segment.content) + _START_BYTES * len(segment.starts)
            if chunk_bytes >= _RUN_SOURCE_BYTES:
                yield from flush_chunk(chunk)
                chunk, chunk_bytes = [], 0
        yield from flush_chunk(chunk)

    return segments.mapInArrow(build_partition_runs, "slice long, run binary")


def _scan_slices(runs: DataFrame, bounds: Broadcast, shortest: int) -> DataFrame:
    """Merge and scan each slice's runs. Return the scan rows, plus a row with each suffix's ``rank`` and position."""
    suffix_schema, interval_schema, ranked_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_SUFFIX_SCHEMA, _INTERVAL_SCHEMA, _RANKED_SUFFIX_SCHEMA)
    )

    def decompress_run(run: pa.BinaryScalar) -> Iterator[Suffix]:
        content = pa.CompressedInputStream(
            pa.BufferReader(run.as_buffer()), "zstd"
        ).read()
        return zip(
            *pa.ipc.read_record_batch(pa.py_buffer(content), suffix_schema)
            .to_pydict()
            .values()
        )

    def scan_slice(key: tuple, slice_runs: pa.Table) -> pa.Table:
        slice_id = key[0].as_py()
        rows = sorted(
            dict.fromkeys(
                suffix for run in slice_runs["run"] for suffix in decompress_run(run)
            )
        )
        intervals = _scan_slice_intervals(
            slice_id,
            _iter_lcp_gaps(rows, slice_id, bounds.value, shortest),
            interval_schema,
        )
        positions = pa.table(
            [np.arange(len(rows)) + (slice_id << _RANK_BITS), *list(zip(*rows))[1:4]],
            schema=ranked_schema,
        )
        return pa.concat_tables([intervals, positions], promote_options="default")

    # Runs are small relative to their processing cost, so Spark's size-based partitioning would create too few tasks.
    partitioned = runs.withColumn("slice", F.col("slice").cast("int")).repartitionById(
        len(bounds.value) + 1, "slice"
    )
    return partitioned.groupBy("slice").applyInArrow(
        scan_slice, f"{_INTERVAL_SCHEMA}, {_RANKED_SUFFIX_SCHEMA}"
    )


def _to_global_rank(name: str, slice_offsets: list[int]) -> Column:
    """Convert the slice-local rank in column ``name`` to a global rank, given the first rank of each slice."""
    offset = F.get(
        F.from_json(F.lit(json.dumps(slice_offsets)), "array<long>"),
        F.shiftright(name, _RANK_BITS).cast("int"),
    )
    return (offset + F.col(name) % 2**_RANK_BITS).alias(name)


def _find_maximal_intervals(
    scanned: DataFrame, last_slice: int, workspace: Workspace
) -> DataFrame:
    """Return the intervals closed within each slice, plus those closed by merging open gaps across slices."""
    schema = StructType.fromDDL(_INTERVAL_SCHEMA)

    def scan_open_gaps(key: tuple, open_gaps: pa.Table) -> pa.Table:
        rows = (
            open_gaps.drop_columns(["slice", "is_closed"]).sort_by("first").to_pylist()
        )
        return _scan_slice_intervals(
            key[0].as_py(), (LcpGap(**row) for row in rows), to_arrow_schema(schema)
        )

    scans = [scanned.select(*schema.names)]
    while last_slice:
        open_gaps = (
            scans[-1]
            .where("NOT is_closed")
            .withColumn("slice", F.expr(f"slice div {_SLICES_PER_SCAN}"))
        )
        scans.append(
            workspace.store(
                open_gaps.groupBy("slice").applyInArrow(scan_open_gaps, schema)
            )
        )
        last_slice //= _SLICES_PER_SCAN
    return reduce(DataFrame.union, scans).where("is_closed")


def _filter_suffixes_in_intervals(
    suffixes: DataFrame, intervals: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the suffixes whose rank falls in one of the given disjoint intervals."""
    block_expr = f"explode(sequence(first div {_RANKS_PER_BLOCK}, (end - 1) div {_RANKS_PER_BLOCK})) AS block"
    in_interval = F.expr(
        f"rank div {_RANKS_PER_BLOCK} = block AND rank >= first AND rank < end"
    )
    return suffixes.join(
        workspace.store(intervals.selectExpr("first", "end", block_expr)),
        in_interval,
        "left_semi",
    )


@dataclass
class LcpGap:
    """A rank range whose LCP with the previous suffix is ``length`` at ``first`` and ``end``, and no less in between.

    ``marks`` is the bitwise OR of the flags of all adjacent pairs in the range. Once the gap is closed, ``first``
    and ``end`` are the bounds of its full LCP interval.
    """

    first: int
    end: int
    length: int = 0
    marks: int = 0
    repeat_id: bytes | None = None


def scan_gaps(gaps: Iterable[LcpGap]) -> tuple[list[LcpGap], list[LcpGap]]:
    """Return the closed intervals, with a shorter gap on both sides, and the open gaps, at most two per length."""
    closed, stack = [], []
    for gap in gaps:
        while len(stack) > 1 and stack[-2].length < stack[-1].length > gap.length:
            inner = stack.pop()
            inner.first, inner.end = stack[-1].end, gap.first
            closed.append(inner)
            parent = gap if gap.length > stack[-1].length else stack[-1]
            parent.marks |= inner.marks
        if stack and stack[-1].length == gap.length:
            stack[-1].end = gap.end
            stack[-1].marks |= gap.marks
        else:
            stack.append(gap)
    return closed, stack


def _scan_slice_intervals(
    slice_id: int, gaps: Iterable[LcpGap], schema: pa.Schema
) -> pa.Table:
    """Return a slice's open gaps, plus its closed intervals that are left-diverse and span multiple documents."""
    closed, open_gaps = scan_gaps(gaps)
    rows = [{**vars(gap), "slice": slice_id, "is_closed": False} for gap in open_gaps]
    rows += [
        {**vars(gap), "is_closed": True}
        for gap in closed
        if gap.marks == _DIVERSE | _SHARED
    ]
    return pa.Table.from_pylist(rows, schema)


def _iter_lcp_gaps(
    rows: list[Suffix], slice_id: int, bounds: list[Suffix], shortest: int
) -> Iterator[LcpGap]:
    """Yield the gap before each suffix in a slice. The first suffix's predecessor comes from ``bounds``."""
    first_rank = slice_id << _RANK_BITS
    pairs = pairwise(
        [bounds[slice_id - 1] if slice_id else (b"", 0, 0, 0, _NO_BYTE), *rows]
    )
    for rank, (
        (left, left_id, _, _, left_prev_byte),
        (right, right_id, _, _, right_prev_byte),
    ) in enumerate(pairs, first_rank):
        prefix = _common_prefix(left, right)
        if len(prefix) < shortest:
            yield LcpGap(rank, rank)
            continue
        flags = _DIVERSE * (
            right_prev_byte == _NO_BYTE or right_prev_byte != left_prev_byte
        ) | _SHARED * (right_id != left_id)
        yield LcpGap(rank, rank, len(prefix), flags, xxhash.xxh3_128_digest(prefix))
    if slice_id == len(bounds):
        yield LcpGap(first_rank + len(rows), first_rank + len(rows))


def _common_prefix(value: bytes, other: bytes) -> bytes:
    """Return the longest common prefix of two byte strings. Requires ``value <= other``."""
    if other.startswith(value):
        return value
    size = min(len(value), len(other))
    return value[
        : (
            np.frombuffer(value, np.uint8, size) != np.frombuffer(other, np.uint8, size)
        ).argmax()
    ]
