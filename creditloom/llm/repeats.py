"""Find and remove substrings duplicated across documents, using suffix arrays.

A *window* is a substring of ``min_length`` bytes. A suffix array of the whole corpus would not fit in
one task, so the text is partitioned into shards such that identical windows are co-located:

1. Each window selects an *anchor* (a minimizer), a shorter substring that depends only on its content.
   Adjacent windows usually select the same anchor, so there are few anchors to compare.
2. Windows whose anchor occurs in no other document are dropped. The rest are routed to the anchor's *home*,
   the location of its first occurrence in the corpus. A copied passage has one home and is shuffled as one segment.
3. Each shard, a group of homes, builds an enhanced suffix array and extracts the maximal repeats from it.

A skewed home is split into parts, and the home's own text is replicated to each part. The few windows that
a part cannot match to an earlier document go through a second pass, with each window as its own anchor.
Their homes then contain their first occurrences, so every part can resolve them.

Hashes are used only for partitioning; duplicates are detected by comparing bytes. Texts are treated as UTF-8
bytes, null is treated as empty, and no text is truncated. Matches never cross a document boundary.
Rows with the same ``doc_id`` do not count as earlier than each other, and rows with a null ``doc_id`` are
excluded from matching. Other columns pass through, and an empty input produces an empty result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    make_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    starts_run,
    find_true_runs,
)
from creditloom.llm.documents import (
    merge_spans,
    collect_span_lists,
    replace_spans,
    text_version,
    select_texts,
    unique_column_name,
    attach_list_column,
)
from creditloom.llm.fingerprints import (
    Exchange,
    Occurrences,
    OccurrenceAggregator,
    find_shared_fingerprints,
)
from creditloom.llm.grouping import with_group_aggregates
from creditloom.llm.suffix_array import LcpIntervalTree, build_lcp_interval_tree
from creditloom.llm.workspace import Workspace, prepare_python_tasks, materialize_result

# An occurrence's payload packs its first window's position into the high bits and its window count into this many low bits.
_COUNT_BITS = 24

_WINDOW_SCHEMA = (
    "doc_id long, block long, first_doc long, first_block long, start long, end long"
)
_SPAN_SCHEMA = "doc_id long, version long, start int, end int, content binary"
_START_SCHEMA = "doc_id long, version long, start int"
_MIN_MAX_AGGREGATES = {
    "min_doc_id": F.min,
    "max_doc_id": F.max,
    "min_before": F.min,
    "max_before": F.max,
}
_START_CANDIDATE_SCHEMA = f"{_START_SCHEMA}, content binary, window long, {' long, '.join(_MIN_MAX_AGGREGATES)} long, shard long, part long"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Match threshold and partitioning settings for the repeat search.

    Attributes:
        min_length: Minimum length of a repeat, in bytes.
        piece_windows: Number of windows in each of the overlapping pieces that long texts are split into.
        shard_bytes: Approximate bytes of text per suffix array. Neither this nor ``piece_windows`` affects what is removed.
    """

    min_length: int = 50
    piece_windows: int = 2**16
    shard_bytes: int = 2**18
    exchange: Exchange = Exchange()

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.piece_windows, self.shard_bytes) < 1
            or self.piece_windows >> _COUNT_BITS
        ):
            raise ValueError(
                f"Sizes must be positive, and a piece below 2^{_COUNT_BITS} windows: {self}"
            )


def with_repeated_spans(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    name: str = "spans",
) -> DataFrame:
    """Add the byte spans of each row that are covered by windows also found in a document with a smaller id.

    The array column ``name`` holds each span's ``start`` and ``end``, in order, and replaces any column of that name.
    """
    with Workspace(docs.sparkSession, "repeats") as workspace:
        spans_df = reduce(
            DataFrame.unionByName, _run_search_passes(docs, search, workspace)
        )
        return attach_list_column(
            docs,
            materialize_result(collect_span_lists(spans_df, name), "repeated-spans"),
            name,
        )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return every row with its repeated spans removed from ``text``. Partially covered characters are removed entirely."""
    spans_col = unique_column_name(docs, "spans")
    deduplicated_text = replace_spans(
        F.col("text"), F.col(spans_col), whole_characters=True
    ).cast("string")
    text = F.when(F.size(spans_col) > 0, deduplicated_text).otherwise(F.col("text"))
    return (
        with_repeated_spans(docs, search, spans_col)
        .withColumn("text", text)
        .drop(spans_col)
    )


def find_repeat_starts(
    docs: DataFrame, search: RepeatSearchConfig, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``start`` for every maximal repeat, possibly with false positives and duplicates.

    The first window of a maximal repeat is left-diverse: its occurrences are preceded by different bytes. A shard
    of unsplit homes detects this locally, while the parts of a split home exchange one row per distinct window.
    The byte preceding a segment is unknown and is treated as different.
    """
    shards = _build_shards(
        _split_texts(select_texts(docs), search), search, workspace, is_last=False
    )
    shard_keys = ["shard", "part"]
    candidates = workspace.store(
        shards.groupBy(*shard_keys).applyInArrow(
            _make_start_candidate_finder(search.min_length), _START_CANDIDATE_SCHEMA
        )
    )
    min_max_cols = {
        name: agg_fn(name).over(Window.partitionBy("window"))
        for name, agg_fn in _MIN_MAX_AGGREGATES.items()
    }
    window_stats = candidates.filter("window IS NOT NULL").withColumns(min_max_cols)
    left_diverse = window_stats.filter(
        "min_doc_id < max_doc_id AND (min_before < max_before OR max_before > 255)"
    )
    target_windows = workspace.store(
        left_diverse.select(*shard_keys, "window")
    ).groupBy(*shard_keys)
    candidate_segments = (
        candidates.filter("content IS NOT NULL")
        .drop("window", *_MIN_MAX_AGGREGATES)
        .groupBy(*shard_keys)
    )
    return candidate_segments.cogroup(target_windows).applyInArrow(
        _make_start_locator(search.min_length), _START_SCHEMA
    )


def _run_search_passes(
    docs: DataFrame, search: RepeatSearchConfig, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield the repeated spans found by each pass."""
    pieces = _split_texts(select_texts(docs), search)
    for is_last in (False, True):
        if is_last and pieces.isEmpty():
            return
        shards = _build_shards(pieces, search, workspace, is_last)
        resolve_spans = _make_span_resolver(search.min_length, is_last)
        spans = workspace.store(
            shards.groupBy("shard", "part").applyInArrow(resolve_spans, _SPAN_SCHEMA)
        )
        yield spans.filter("content IS NULL").drop("content")
        pieces = spans.filter("content IS NOT NULL").drop("end")


def _build_shards(
    pieces: DataFrame, search: RepeatSearchConfig, workspace: Workspace, is_last: bool
) -> DataFrame:
    """Return the text segments assigned to each ``shard`` and ``part``. In the last pass, every window is its own anchor."""
    prepare_python_tasks(pieces.sparkSession)
    choices = 1 if is_last else max(1, (search.min_length - 6) // 2)
    num_windows = (
        pieces.agg(F.sum(F.length("content") - search.min_length + 1)).first()[0] or 0
    )
    sorted_pieces = pieces.sortWithinPartitions("doc_id", "version", "start")
    extract_occurrences = partial(
        _extract_anchor_occurrences, search.min_length, choices
    )
    estimated_anchors = min(num_windows, 3 * num_windows // (2 * choices))
    aggregator = OccurrenceAggregator(
        _WINDOW_SCHEMA, partial(_merge_adjacent_windows, search.piece_windows)
    )
    shared = find_shared_fingerprints(
        sorted_pieces,
        extract_occurrences,
        estimated_anchors,
        workspace,
        search.exchange,
        not is_last,
        aggregator,
    )
    return _extract_run_bytes(pieces, _assign_shards(shared, search, workspace), search)


def _split_texts(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Split texts into overlapping pieces so that each window lies in one piece. ``content`` begins at byte offset ``start``."""

    def split_content(content: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.length(content) - search.min_length, F.lit(search.piece_windows)
        )
        piece_bytes = search.piece_windows + search.min_length - 1
        return F.transform(
            starts,
            lambda offset: F.struct(
                offset, F.substring(content, offset + 1, piece_bytes)
            ),
        )

    pieces = F.inline(
        F.transform(F.array(F.col("text").cast("binary")), split_content)[0]
    ).alias("start", "content")
    eligible_texts = texts.filter(F.octet_length("text") >= search.min_length)
    return eligible_texts.select("*", text_version()).select(
        "doc_id", "version", pieces
    )


def _extract_anchor_occurrences(
    window: int, choices: int, pieces: pa.RecordBatch
) -> Occurrences:
    """Return one occurrence for each run of consecutive windows with equal anchors."""
    content, lengths = flatten_bytes(pieces["content"])
    words = _to_uint64_windows(content, window)
    anchors = _find_anchor_positions(words, len(content), window, choices)

    offsets = lengths_to_offsets(lengths)
    window_ends = offsets[1:] - window + 1
    is_run_start = np.append(starts_run(anchors), True)
    is_run_start[offsets] = is_run_start[window_ends] = True
    boundaries = np.flatnonzero(is_run_start)
    piece_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[piece_ids]
    starts = boundaries[:-1][in_bounds]
    counts = np.diff(boundaries)[in_bounds]
    piece_ids = piece_ids[in_bounds]

    fingerprints = _compute_fingerprints(words, anchors[starts], window - choices + 1)
    run_starts = np.flatnonzero(starts_run(fingerprints) | starts_run(piece_ids))
    piece_ids = piece_ids[run_starts]
    counts = np.add.reduceat(counts, run_starts)
    positions = (
        pieces["start"].to_numpy()[piece_ids] + starts[run_starts] - offsets[piece_ids]
    )
    return Occurrences(
        fingerprints[run_starts],
        pieces["doc_id"].to_numpy()[piece_ids],
        positions << _COUNT_BITS | counts,
    )


def _find_anchor_positions(
    words: np.ndarray, num_positions: int, window: int, choices: int
) -> np.ndarray:
    """Return each window's anchor position: the offset of its minimum-hash t-mer, modulo ``choices``.

    This is the mod-minimizer of Groot Koerkamp and Pibiri (2024). Its density is ``3 / (2 * choices)``.
    """
    positions = np.arange(num_positions)
    if choices == 1:
        return positions
    hashes = _mask_leading_bytes(words, window - 2 * choices + 1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    sliding_min = hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
    width = 1
    while width < 2 * choices:
        step = min(width, 2 * choices - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    min_positions = sliding_min[:num_positions].astype(np.int32)
    return np.where(
        min_positions - positions < choices, min_positions, min_positions - choices
    )


def _to_uint64_windows(content: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([content, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def _compute_fingerprints(
    words: np.ndarray, positions: np.ndarray, num_bytes: int
) -> np.ndarray:
    fingerprints = np.zeros(len(positions), np.uint64)
    for offset in range(0, num_bytes, 8):
        fingerprints = mix64(
            fingerprints
            + _mask_leading_bytes(words[positions + offset], num_bytes - offset)
        )
    return fingerprints


def _mask_leading_bytes(words: np.ndarray, num_bytes: int) -> np.ndarray:
    return words & np.uint64(2 ** (8 * min(num_bytes, 8)) - 1)


def _merge_adjacent_windows(piece_windows: int, shared: pa.Table) -> pa.Table:
    """Merge a task's shared occurrences into one row per run of consecutive windows with the same home."""
    doc_id, payload, _, first_doc, first_payload = (
        column.to_numpy() for column in shared.columns
    )
    start, first_start = payload >> _COUNT_BITS, first_payload >> _COUNT_BITS
    end = start + payload % 2**_COUNT_BITS
    windows = np.stack(
        [
            doc_id,
            start // piece_windows,
            first_doc,
            first_start // piece_windows,
            start,
            end,
        ]
    )
    *keys, start, end = windows[:, np.lexsort((payload, doc_id))]

    is_run_start = np.logical_or.reduce(
        [*map(starts_run, keys), start != np.roll(end, 1)]
    )
    columns = [
        *(values[is_run_start] for values in (*keys, start)),
        end[np.roll(is_run_start, -1)],
    ]
    return pa.table(
        columns, ["doc_id", "block", "first_doc", "first_block", "start", "end"]
    )


def _assign_shards(
    shared: DataFrame, search: RepeatSearchConfig, workspace: Workspace
) -> DataFrame:
    """Merge shared windows into runs per home, and assign each run a ``shard`` and, if its home is split, a ``part``."""
    windows = shared.selectExpr(
        "doc_id",
        "block",
        "xxhash64(first_doc, first_block) AS home",
        "int(start) AS start",
        "int(end) AS end",
    )
    runs = merge_spans(windows, ["doc_id", "block", "home"])
    runs = workspace.store(
        runs.withColumn("load", F.expr(f"end - start + {search.min_length}"))
    )
    num_shards = max(
        1, math.ceil((runs.agg(F.sum("load")).first()[0] or 0) / search.shard_bytes)
    )

    num_parts = F.ceil(F.col("total") / search.shard_bytes)
    is_home_block = F.expr("home = xxhash64(doc_id, block)")
    salted_part = F.array(F.pmod(F.xxhash64("doc_id", "start"), num_parts))
    part_ids = (
        F.when(num_parts == 1, F.array(F.lit(-1)))
        .when(is_home_block, F.sequence(F.lit(0), num_parts - 1))
        .otherwise(salted_part)
    )
    return with_group_aggregates(
        runs, ["home"], ["doc_id", "start"], total=(F.sum, "load")
    ).select(
        "doc_id",
        "block",
        F.col("start").alias("run_start"),
        F.col("end").alias("run_end"),
        ((num_parts > 1) & ~is_home_block).alias("is_apart"),
        F.when(num_parts == 1, F.pmod("home", F.lit(num_shards)))
        .otherwise(F.col("home"))
        .alias("shard"),
        F.explode(part_ids).alias("part"),
    )


def _extract_run_bytes(
    pieces: DataFrame, runs: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Join each run of windows to its pieces and extract the bytes it covers."""
    overlap = search.min_length - 1
    blocks = pieces.withColumn("block", F.expr(f"start div {search.piece_windows}"))
    start = F.greatest("start", "run_start")
    end = F.least(F.col("start") + F.length("content") - overlap, "run_end")
    content = F.substring("content", start - F.col("start") + 1, end - start + overlap)
    joined = blocks.join(runs, ["doc_id", "block"]).filter(start < end)
    return joined.select(
        "shard",
        "part",
        "doc_id",
        "version",
        "is_apart",
        start.alias("start"),
        content.alias("content"),
    )


class _Shard:
    """A shard's concatenated segments, each terminated by a unique sentinel, and their LCP interval tree."""

    def __init__(self, segments: pa.Table, min_length: int) -> None:
        content, lengths = flatten_bytes(segments["content"].combine_chunks())
        self._segments = segments
        self._offsets = lengths_to_offsets(lengths + 1)
        self._segment_of = segment_ids(lengths + 1)
        self.symbols = np.insert(
            content.astype(np.int32),
            lengths_to_offsets(lengths)[1:],
            256 + np.arange(len(lengths)),
        )
        self._min_length = min_length

    @cached_property
    def tree(self) -> LcpIntervalTree:
        return build_lcp_interval_tree(self.symbols, self._min_length)

    def column_at(self, name: str, positions: np.ndarray) -> np.ndarray:
        return self._segments[name].to_numpy()[self._segment_of[positions]]

    def place_in_text(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.column_at("start", positions)
            + positions
            - self._offsets[self._segment_of[positions]]
        ).astype(np.int32)

    def bytes_left(self, positions: np.ndarray) -> np.ndarray:
        return self._offsets[self._segment_of[positions] + 1] - 1 - positions

    def contents(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return make_binary_array(
            self.symbols[concat_ranges(starts, lengths)].astype(np.uint8),
            lengths_to_offsets(lengths),
        )

    def spans(
        self, starts: np.ndarray, lengths: np.ndarray, content: pa.Array
    ) -> pa.Table:
        start = self.place_in_text(starts)
        columns = {name: self.column_at(name, starts) for name in ("doc_id", "version")}
        return pa.table(
            {
                **columns,
                "start": start,
                "end": start + lengths.astype(np.int32),
                "content": content,
            }
        )


def _make_span_resolver(
    min_length: int, is_last: bool
) -> Callable[[pa.Table], pa.Table]:
    def resolve_spans(segments: pa.Table) -> pa.Table:
        """Return a shard's repeated spans, plus unresolved spans (with ``content``) that may occur earlier in another part."""
        shard = _Shard(segments, min_length)
        suffixes = shard.tree.suffixes
        positions = np.arange(len(shard.symbols))
        match_ends = positions.copy()
        match_ends[suffixes] += shard.tree.longest_seen_earlier(
            shard.column_at("doc_id", suffixes)
        )
        remaining_match_lengths = np.maximum.accumulate(match_ends) - positions

        starts, ends = find_true_runs(remaining_match_lengths > 0)
        repeated_spans = shard.spans(
            starts, ends - starts, pa.nulls(len(starts), pa.binary())
        )
        if is_last:
            return repeated_spans
        is_unmatched_window = (remaining_match_lengths < min_length) & (
            shard.bytes_left(positions) >= min_length
        )
        starts, ends = find_true_runs(
            is_unmatched_window & shard.column_at("is_apart", positions)
        )
        lengths = ends - starts + min_length - 1
        return pa.concat_tables(
            [
                repeated_spans,
                shard.spans(starts, lengths, shard.contents(starts, lengths)),
            ]
        )

    return resolve_spans


def _make_start_candidate_finder(min_length: int) -> Callable[[pa.Table], pa.Table]:
    def find_start_candidates(segments: pa.Table) -> pa.Table:
        """Return the segments that contain possibly left-diverse windows, plus one summary row per window hash."""
        shard = _Shard(segments, min_length)
        is_candidate = shard.bytes_left(np.arange(len(shard.symbols))) >= min_length
        if segments["part"][0].as_py() < 0:
            is_candidate &= (
                np.bincount(shard.tree.suffixes, minlength=len(is_candidate)) > 0
            )
        starts, ends = find_true_runs(is_candidate)
        lengths = ends - starts + min_length - 1
        positions = np.flatnonzero(is_candidate)
        candidate_segments = shard.spans(
            starts, lengths, shard.contents(starts, lengths)
        ).drop_columns("end")

        hashes = _compute_fingerprints(
            _to_uint64_windows(shard.symbols.astype(np.uint8)), positions, min_length
        ).view(np.int64)
        order = np.argsort(hashes)
        positions = positions[order]
        group_starts = np.flatnonzero(starts_run(hashes[order]))
        agg_inputs = shard.column_at("doc_id", positions), shard.symbols[
            positions - 1
        ].astype(np.int64)
        min_max_values = [
            ufunc.reduceat(values, group_starts)
            for values in agg_inputs
            for ufunc in (np.minimum, np.maximum)
        ]
        window_stats = pa.table(
            [hashes[order[group_starts]], *min_max_values],
            ["window", *_MIN_MAX_AGGREGATES],
        )

        candidates = pa.concat_tables(
            [candidate_segments, window_stats], promote_options="default"
        )
        for name in ("shard", "part"):
            candidates = candidates.append_column(
                name, pa.repeat(segments[name][0], len(candidates))
            )
        return candidates

    return find_start_candidates


def _make_start_locator(min_length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def locate_starts(segments: pa.Table, target_windows: pa.Table) -> pa.Table:
        """Return every position in a shard's segments where one of the target windows occurs."""
        shard = _Shard(segments, min_length)
        positions = np.flatnonzero(
            shard.bytes_left(np.arange(len(shard.symbols))) >= min_length
        )
        hashes = _compute_fingerprints(
            _to_uint64_windows(shard.symbols.astype(np.uint8)), positions, min_length
        ).view(np.int64)
        positions = positions[
            np.asarray(pc.is_in(hashes, target_windows["window"].combine_chunks()))
        ]
        columns = {
            name: shard.column_at(name, positions) for name in ("doc_id", "version")
        }
        return pa.table({**columns, "start": shard.place_in_text(positions)})

    return locate_starts
