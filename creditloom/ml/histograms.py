"""Distributed histogram aggregation over cached, binned rows for training boosted trees.

Growing a tree only requires G and H, the sums of the loss's gradients and Hessians, per node, feature and bin.
Each level takes one pass over a few large partitions, and only these histograms are sent to the driver.

* Histogram subtraction: only the sibling with less weight is aggregated. The other is the parent minus that one.
* Features are bundled, and each row stores one dictionary code per bundle. A single addition per row then covers
  several features, and a pass reads far fewer bytes. Only the bin combinations that occur are assigned codes.
* Derivatives are quantized so that every sum is exact. Trees are therefore independent of row order and
  partitioning, and ties between splits go to the first one.
* Models trained on the same rows share the binning, the cache and every pass. Only margins are stored per model.

The task functions are closures so that executors do not need this package installed.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.ml.inputs import compute_task_count
from creditloom.ml.trees import ROOT_NODE_ID, Node, Tree, get_node_depth
from creditloom.sources.scratch import shared_folder

MISSING_BIN = 0

# Upper bound on any derivative for a row of weight 1.
_MAX_DERIVATIVE = 4

_BATCHES_PER_BLOCK = 4

# Blocks that share a code dictionary, maximum codes per bundle, and number of recent bundles a feature may join.
_BLOCKS_PER_GROUP = 12
_MAX_CODES = 2**14
_MAX_OPEN_BUNDLES = 4

# Rows processed per chunk, sized so that their arrays stay in the CPU cache.
_STRIDE = 2**16

# Each pass re-evaluates the trees added since the last margin update. Checkpoints truncate the updates' lineage.
_TREES_PER_UPDATE = 5
_TREES_PER_CHECKPOINT = 100

# Above this size, partial histograms are merged on the executors before they reach the driver.
_MAX_UNMERGED_BYTES = 32 * 2**20

_CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# A batch of rows: the ``bins`` matrix indexed by feature and row, plus each row's ``hash`` and other columns.
Block = dict[str, np.ndarray]

# Bundled rows: ``codes`` indexed by bundle and row, plus each feature's ``bundle`` and code-to-bin lookup ``bins``.
# Each row also has a ``target``, a ``weight`` index into ``weights``, and optionally a ``hash``.
# ``margins`` is indexed by model and row.
BlockGroup = dict[str, np.ndarray | list]

# Maps targets and margins to gradients and Hessians.
DerivativeFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | float]]

# Maps a node's histogram, candidate features and depth to either a leaf, or a split and its two leaves.
SplitFn = Callable[[np.ndarray, Sequence[int], int], list[Node]]


class TreeSample(NamedTuple):
    """The feature and row subsample for one tree.

    A row is sampled if its hash times the odd ``multiplier`` falls in the lowest ``row_share`` of the hash range.
    """

    candidates: list[int]
    multiplier: int = 1
    row_share: float = 1.0


def cache_binned_blocks(
    rows: DataFrame, edges: Sequence[np.ndarray], tasks: int
) -> RDD:
    """Return the output of ``build_binned_blocks`` as a cached RDD of unpickled blocks."""
    return (
        build_binned_blocks(rows, edges, tasks)
        .rdd.map(lambda row: pickle.loads(row.block))
        .persist(_CACHE_STORAGE_LEVEL)
    )


def build_binned_blocks(
    rows: DataFrame, edges: Sequence[np.ndarray], tasks: int
) -> DataFrame:
    """Bin ``values`` and return pickled blocks in at most ``tasks`` partitions. Bin n starts at the nth edge."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(map(bin_batch, filter(len, batches)), _BATCHES_PER_BLOCK):
            block = {
                name: np.concatenate([part[name] for part in chunk], axis=-1)
                for name in chunk[0]
            }
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def bin_batch(batch: pa.RecordBatch) -> dict:
        values = np.ascontiguousarray(
            batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        bins = np.array(
            [
                np.searchsorted(bin_edges, column, "right").astype(np.uint8)
                for bin_edges, column in zip(edges, values)
            ]
        )
        bins[np.isnan(values)] = MISSING_BIN
        return {"bins": bins} | {
            name: batch[name].to_numpy()
            for name in batch.schema.names
            if name != "values"
        }

    hashed_df = rows.withColumn("hash", F.xxhash64(F.monotonically_increasing_id()))
    return hashed_df.coalesce(tasks).mapInArrow(encode_blocks, "block binary")


class BoostedRows:
    """Cached training rows with ``values``, ``target`` and ``weight``, plus each model's margin (raw prediction).

    Row subsampling requires ``draws_rows``. When used as a context manager, it unpersists its cache on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        edges: Sequence[np.ndarray],
        draws_rows: bool = False,
        models: int = 1,
    ) -> None:
        row_count, total_weight = rows.agg(F.count("*"), F.sum("weight")).first()
        self._sizes = [len(bin_edges) + 1 for bin_edges in edges]
        # Adding and then subtracting this offset rounds a value to the precision of the largest possible sum.
        self._rounder = 3 * 2.0 ** math.frexp(_MAX_DERIVATIVE * total_weight)[1]
        projected_df = rows.selectExpr(
            "values", "tinyint(target) AS target", "double(weight) AS weight"
        )
        blocks = build_binned_blocks(
            projected_df, edges, compute_task_count(rows, row_count * models)
        )
        groups = blocks.rdd.mapPartitions(_make_block_grouper(draws_rows, models))
        self._spark = rows.sparkSession
        self._blocks = groups.persist(_CACHE_STORAGE_LEVEL)
        self._superseded = []
        self._pending = [[] for _ in range(models)]
        self._trees = 0

    def __enter__(self) -> "BoostedRows":
        return self

    def __exit__(self, *exc_info) -> None:
        for blocks in (*self._superseded, self._blocks):
            blocks.unpersist()

    def grow(
        self,
        derivative_fn: DerivativeFn,
        split_fn: SplitFn,
        sample: TreeSample,
        depth: int,
        nodes_per_pass: int,
    ) -> Tree:
        """Grow one tree level by level for a single model. Its thresholds are bin indices."""
        state = _TreeGrowthState(split_fn, sample.candidates, depth, nodes_per_pass)
        while state.asked:
            state.advance(self._sums(state.tree, state.asked, derivative_fn, sample))
        return state.tree

    def grow_each(
        self,
        derivative_fn: DerivativeFn,
        split_fn: SplitFn,
        sample: TreeSample,
        depth: int,
        nodes_per_pass: int,
    ) -> list[Tree]:
        """Grow the next tree for every model, sharing each level's pass across all models."""
        states = [
            _TreeGrowthState(split_fn, sample.candidates, depth, nodes_per_pass)
            for _ in self._pending
        ]
        while requests := {
            model: (state.tree, state.asked)
            for model, state in enumerate(states)
            if state.asked
        }:
            for model, histograms in zip(
                requests, self._sums_of_each(requests, derivative_fn, sample)
            ):
                states[model].advance(histograms)
        return [state.tree for state in states]

    def add(self, tree: Tree, scale: float = 1.0) -> None:
        """Add a tree's leaf values, multiplied by ``scale``, to the margins of a single model."""
        self.add_each([tree], [scale])

    def add_each(self, trees: Sequence[Tree], scales: Sequence[float]) -> None:
        """Like ``add``, but with one tree and one scale per model."""
        for pending, tree, scale in zip(self._pending, trees, scales, strict=True):
            pending.append(_tree_to_arrays(tree, scale))
        self._trees += 1
        if len(self._pending[0]) == _TREES_PER_UPDATE:
            self._superseded.append(self._blocks)
            self._blocks = self._blocks.map(
                _make_margin_updater(self._pending)
            ).persist(_CACHE_STORAGE_LEVEL)
            self._pending = [[] for _ in trees]
            if not self._trees % _TREES_PER_CHECKPOINT:
                shared_folder(self._spark)
                self._blocks.checkpoint()

    def _sums(
        self,
        tree: Tree,
        node_ids: list[int],
        derivative_fn: DerivativeFn,
        sample: TreeSample,
    ) -> np.ndarray:
        """Aggregate G and H per requested leaf, candidate feature and bin."""
        return self._sums_of_each({0: (tree, node_ids)}, derivative_fn, sample)[0]

    def _sums_of_each(
        self,
        requests: Mapping[int, tuple[Tree, list[int]]],
        derivative_fn: DerivativeFn,
        sample: TreeSample,
    ) -> list[np.ndarray]:
        """Compute ``_sums`` for several models in one pass, each with its own tree and leaves."""
        stats_fns = [
            _make_gradient_stats_fn(
                tree,
                node_ids,
                model,
                self._pending[model],
                derivative_fn,
                sample,
                self._rounder,
            )
            for model, (tree, node_ids) in requests.items()
        ]
        leaf_counts = [len(node_ids) for _, node_ids in requests.values()]
        size = max(self._sizes)
        partials = self._blocks.mapPartitions(
            _make_histogram_aggregator(stats_fns, leaf_counts, sample.candidates, size)
        )
        num_cells = (
            self._blocks.getNumPartitions()
            * sum(leaf_counts)
            * len(sample.candidates)
            * size
        )
        histograms = (
            partials.reduce(operator.add)
            if num_cells * 16 <= _MAX_UNMERGED_BYTES
            else partials.treeReduce(operator.add)
        )
        while self._superseded:
            self._superseded.pop().unpersist()
        return np.split(
            np.stack([histograms.real, histograms.imag], axis=-1),
            np.cumsum(leaf_counts)[:-1],
        )


class _TreeGrowthState:
    """Tracks a partially grown ``tree``. ``asked`` lists the leaves whose histograms are needed next."""

    def __init__(
        self,
        split_fn: SplitFn,
        candidates: Sequence[int],
        depth: int,
        nodes_per_pass: int,
    ) -> None:
        self._split = split_fn
        self._candidates = candidates
        self._depth = depth
        self._nodes_per_pass = nodes_per_pass
        self.tree = {ROOT_NODE_ID: Node(0.0, 0.0)}
        self.asked = [ROOT_NODE_ID]
        self._waiting = []
        self._parents = {}

    def advance(self, leaf_histograms: np.ndarray) -> None:
        """Split the requested leaves and their siblings, deriving the siblings' histograms by subtraction."""
        histograms, parents, queue = (
            dict(zip(self.asked, leaf_histograms)),
            self._parents,
            self._waiting,
        )
        histograms |= {
            node_id ^ 1: parents.pop(node_id // 2) - histograms[node_id]
            for node_id in self.asked
            if node_id != ROOT_NODE_ID
        }
        for node_id in sorted(histograms):
            self.tree[node_id], *children = self._split(
                histograms[node_id], self._candidates, get_node_depth(node_id)
            )
            self.tree |= dict(enumerate(children, start=2 * node_id))
            if children and get_node_depth(node_id) + 1 < self._depth:
                parents[node_id] = histograms[node_id]
                queue.append(2 * node_id + (children[1].weight < children[0].weight))
        self.asked, self._waiting = (
            queue[: self._nodes_per_pass],
            queue[self._nodes_per_pass :],
        )


def _tree_to_arrays(tree: Tree, scale: float = 1.0) -> tuple[np.ndarray, ...]:
    """Flatten a tree, parents first, to arrays: value, feature, threshold, missing_left, left child index (or 0)."""
    index_by_id = {node_id: index for index, node_id in enumerate(tree)}
    records = [
        (*(field or 0 for field in node[1:]), index_by_id.get(2 * node_id, 0))
        for node_id, node in tree.items()
    ]
    values, *split_arrays = map(np.array, zip(*records))
    return values * float(scale), *split_arrays


def _make_block_grouper(
    keep_hash: bool, models: int
) -> Callable[[Iterator], Iterator[BlockGroup]]:
    def build_group(blocks: Sequence[dict]) -> dict:
        def concat_column(name: str) -> np.ndarray:
            return np.concatenate([block[name] for block in blocks])

        target, codes, feature_bundles, bin_lookups = (
            concat_column("target"),
            [],
            [],
            [],
        )
        max_codes = min(_MAX_CODES, max(256, len(target) // 8))
        for feature in range(len(blocks[0]["bins"])):
            column = np.concatenate([block["bins"][feature] for block in blocks])
            num_bins = int(column.max()) + 1
            for bundle in [
                *reversed(range(len(codes))[-_MAX_OPEN_BUNDLES:]),
                len(codes),
            ]:
                if bundle == len(codes):
                    codes.append(np.zeros(len(target), np.uint16))
                joint_codes = codes[bundle] * np.intp(num_bins) + column
                is_used = np.zeros(max_codes * num_bins, bool)
                is_used[joint_codes] = True
                if np.count_nonzero(is_used) <= max_codes:
                    break
            previous_codes, feature_bins = np.divmod(np.flatnonzero(is_used), num_bins)
            codes[bundle] = (np.cumsum(is_used) - 1).astype(np.uint16).take(joint_codes)
            bin_lookups = [
                bins.take(previous_codes) if bundle_id == bundle else bins
                for bundle_id, bins in zip(feature_bundles, bin_lookups)
            ]
            feature_bundles.append(bundle)
            bin_lookups.append(feature_bins.astype(np.uint8))
        unique_weights, weight_indices = np.unique(
            concat_column("weight"), return_inverse=True
        )
        return {
            "codes": np.array(codes),
            "bundle": feature_bundles,
            "bins": bin_lookups,
            "target": target,
            "margins": [np.zeros(len(target)) for _ in range(models)],
            "weights": unique_weights,
            "weight": weight_indices.astype(np.min_scalar_type(len(unique_weights))),
            "hash": concat_column("hash") if keep_hash else None,
        }

    return lambda rows: map(
        build_group,
        batched((pickle.loads(row.block) for row in rows), _BLOCKS_PER_GROUP),
    )


def _make_row_router() -> (
    Callable[[BlockGroup, np.ndarray, Sequence[tuple]], Iterator[np.ndarray]]
):
    def route_rows(
        group: dict, codes: np.ndarray, trees: Sequence[tuple]
    ) -> Iterator[np.ndarray]:
        """Yield the rows' leaf indices per tree. Small trees test all rows at each split; large ones follow row paths."""
        decode_bins = cache(
            lambda feature: group["bins"][feature].take(codes[group["bundle"][feature]])
        )
        for _, feature, threshold, missing_left, left in trees:
            if len(left) < 256:
                node_indices = np.zeros(codes.shape[1], np.uint8)
                for idx in np.flatnonzero(left).tolist():
                    goes_right = decode_bins(int(feature[idx])) >= int(threshold[idx])
                    if not missing_left[idx]:
                        goes_right |= decode_bins(int(feature[idx])) == MISSING_BIN
                    node_indices += (node_indices == idx).view(np.uint8) * (
                        goes_right.view(np.uint8) + np.uint8(left[idx] - idx)
                    )
            else:
                node_indices = np.zeros(codes.shape[1], int)
                bins = np.array(list(map(decode_bins, range(len(group["bins"])))))
                while len(active_rows := np.flatnonzero(left[node_indices])):
                    idx = node_indices[active_rows]
                    row_bins = bins[feature[idx], active_rows]
                    node_indices[active_rows] = left[idx] + np.where(
                        row_bins == MISSING_BIN,
                        missing_left[idx] == 0,
                        row_bins >= threshold[idx],
                    )
            yield node_indices

    return route_rows


def _make_margin_fn(
    pending: Sequence[tuple],
) -> Callable[[BlockGroup, np.ndarray, np.ndarray], np.ndarray]:
    route_rows = _make_row_router()
    trees = list(pending)

    def compute_margins(
        group: dict, codes: np.ndarray, cached_margins: np.ndarray
    ) -> np.ndarray:
        return sum(
            (
                arrays[0].take(leaf_indices)
                for arrays, leaf_indices in zip(trees, route_rows(group, codes, trees))
            ),
            cached_margins,
        )

    return compute_margins


def _make_margin_updater(
    pending: Sequence[Sequence[tuple]],
) -> Callable[[BlockGroup], BlockGroup]:
    margin_fns = list(map(_make_margin_fn, pending))

    def update_margins(group: dict) -> dict:
        return group | {
            "margins": [
                margin_fn(group, group["codes"], cached)
                for margin_fn, cached in zip(margin_fns, group["margins"])
            ]
        }

    return update_margins


def _make_gradient_stats_fn(
    tree: Tree,
    node_ids: list[int],
    model: int,
    pending: Sequence[tuple],
    derivative_fn: DerivativeFn,
    sample: TreeSample,
    rounding_offset: float,
) -> Callable:
    route_rows, compute_margins, tree_arrays, (_, multiplier, row_share) = (
        _make_row_router(),
        _make_margin_fn(pending),
        _tree_to_arrays(tree),
        sample,
    )
    node_slots = np.array(
        [node_ids.index(node_id) if node_id in node_ids else -1 for node_id in tree]
    )

    def compute_gradient_stats(group: dict, row_slice: slice) -> tuple:
        """Return the codes, leaf slots and G + iH of the sampled rows in a slice that reach a requested leaf."""
        codes = group["codes"][:, row_slice]
        slots = node_slots.take(next(route_rows(group, codes, [tree_arrays])))
        is_selected = slots >= 0
        if row_share < 1:
            is_selected &= (
                group["hash"][row_slice].view(np.uint64) * np.uint64(multiplier)
                <= row_share * 2.0**64
            )
        columns = (
            codes,
            slots,
            group["target"][row_slice],
            group["margins"][model][row_slice],
            group["weight"][row_slice],
        )
        if not is_selected.all():
            row_indices = np.flatnonzero(is_selected)
            columns = (column.take(row_indices, axis=-1) for column in columns)
        codes, slots, target, cached_margins, weight = columns
        margin, weight = compute_margins(group, codes, cached_margins), group[
            "weights"
        ].take(weight)
        stats = np.empty(len(slots), complex)
        with np.errstate(over="ignore"):
            stats.real, stats.imag = (
                weight * value + rounding_offset - rounding_offset
                for value in derivative_fn(target, margin)
            )
        return codes, slots, stats

    return compute_gradient_stats


def _make_histogram_aggregator(
    stats_fns: Sequence[Callable],
    leaf_counts: Sequence[int],
    candidates: Sequence[int],
    size: int,
) -> Callable:
    def accumulate_group(
        group: dict, stats_fn: Callable, histograms: np.ndarray
    ) -> None:
        features_by_bundle = {}
        row_count = len(group["target"])
        num_leaves = histograms.shape[1]
        for feature, histogram in zip(candidates, histograms):
            features_by_bundle.setdefault(group["bundle"][feature], []).append(
                (group["bins"][feature], histogram)
            )
        chunks = [
            stats_fn(group, slice(start, start + _STRIDE))
            for start in range(0, row_count, _STRIDE)
        ]
        num_selected = sum(len(slots) for _, slots, _ in chunks)
        for bundle, features in features_by_bundle.items():
            num_codes = len(features[0][0])
            if num_leaves * num_codes < num_selected:
                code_histogram = np.zeros((num_leaves, num_codes), complex)
                for codes, slots, stats in chunks:
                    cells = (
                        codes[bundle] + slots * num_codes
                        if num_leaves > 1
                        else codes[bundle].astype(np.intp)
                    )
                    np.add.at(code_histogram.reshape(-1), cells, stats)
                for bins, histogram in features:
                    for leaf in range(num_leaves):
                        np.add.at(
                            histogram[leaf], bins.astype(np.intp), code_histogram[leaf]
                        )
            else:
                for codes, slots, stats in chunks:
                    for bins, histogram in features:
                        np.add.at(
                            histogram.reshape(-1),
                            bins.take(codes[bundle]) + slots * size,
                            stats,
                        )

    def aggregate_partition(groups: Iterator[dict]) -> Iterator[np.ndarray]:
        model_histograms = [
            np.zeros((len(candidates), num_leaves, size), complex)
            for num_leaves in leaf_counts
        ]
        for group in groups:
            for stats_fn, histograms in zip(stats_fns, model_histograms):
                accumulate_group(group, stats_fn, histograms)
        yield np.ascontiguousarray(
            np.concatenate(model_histograms, axis=1).swapaxes(0, 1)
        )

    return aggregate_partition
