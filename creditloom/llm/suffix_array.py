"""Find the maximal repeats in one shard of text using an enhanced suffix array.

The LCP interval tree and its bottom-up traversal are from Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix
Trees with Enhanced Suffix Arrays" (2004).
"""

from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import starts_run


class LcpIntervalTree(NamedTuple):
    """A tree of longest common prefix (LCP) intervals, with node 0 as the root.

    Node ``n`` is a substring of ``length[n]`` symbols that occurs exactly at ``suffixes[first[n]:end[n]]``.
    It is right-maximal: its occurrences are not all followed by the same symbol. It is ``maximal`` if they are
    not all preceded by the same symbol either. ``deepest`` holds the deepest node that contains each suffix.
    """

    suffixes: np.ndarray
    deepest: np.ndarray
    length: np.ndarray
    first: np.ndarray
    end: np.ndarray
    parent: np.ndarray
    maximal: np.ndarray

    def longest_seen_earlier(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return, per suffix, the length of the longest maximal repeat starting there that also occurs under a smaller id, or 0.

        Nested repeats are resolved by propagating along the tree, so the time is linear even when their occurrence count is not.
        """
        min_doc_ids = np.full(len(self.length), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, self.deepest, doc_ids)
        min_doc_ids = min_doc_ids.tolist()
        parents = self.parent.tolist()
        top_down_order = np.argsort(self.length)[1:].tolist()
        for node in reversed(top_down_order):
            min_doc_ids[parents[node]] = min(
                min_doc_ids[parents[node]], min_doc_ids[node]
            )

        later_doc_lengths = (self.length * self.maximal).tolist()
        first_doc_lengths = [0] * len(parents)
        for node in top_down_order:
            parent = parents[node]
            later_doc_lengths[node] = (
                later_doc_lengths[node] or later_doc_lengths[parent]
            )
            first_doc_lengths[node] = (
                later_doc_lengths[parent]
                if min_doc_ids[parent] < min_doc_ids[node]
                else first_doc_lengths[parent]
            )
        is_later_doc = doc_ids > np.array(min_doc_ids)[self.deepest]
        return np.where(
            is_later_doc,
            np.array(later_doc_lengths)[self.deepest],
            np.array(first_doc_lengths)[self.deepest],
        )


def build_lcp_interval_tree(symbols: np.ndarray, min_length: int) -> LcpIntervalTree:
    """Build the tree of repeats with at least ``min_length`` symbols. Each text must end in a unique sentinel."""
    suffixes, lcp = build_enhanced_suffix_array(symbols)
    lcp[lcp < min_length] = 0
    bwt_changes = starts_run(symbols[suffixes - 1]) & (lcp > 0)

    # Inside a copied passage, all occurrences are preceded by the same symbol. Such subtrees are pruned before the scan.
    subtree_ids = np.cumsum(lcp == 0)
    is_left_diverse = (np.bincount(subtree_ids, bwt_changes) > 0)[subtree_ids]
    suffixes = suffixes[is_left_diverse]
    lcp = lcp[is_left_diverse]
    cumulative_changes = np.cumsum(bwt_changes[is_left_diverse])

    length, first, end, parent, gap_nodes = _scan_lcp_intervals(lcp.tolist())
    left_nodes = gap_nodes[:-1]
    right_nodes = gap_nodes[1:]
    deepest = np.where(
        length[left_nodes] > length[right_nodes], left_nodes, right_nodes
    )
    maximal = np.concatenate(
        [[False], cumulative_changes[end[1:] - 1] > cumulative_changes[first[1:]]]
    )
    return LcpIntervalTree(suffixes, deepest, length, first, end, parent, maximal)


def build_enhanced_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which holds each suffix's common prefix length with its predecessor.

    The last symbol must be unique.
    """
    suffixes, rank_levels = _sort_suffixes(symbols)

    # Adjacent suffixes preceded by the same symbol have an LCP one less than the pair starting one position earlier,
    # so only the remaining (irreducible) values are computed directly.
    irreducible = np.flatnonzero(starts_run(symbols[suffixes - 1]))[1:]
    left = suffixes[irreducible - 1]
    right = suffixes[irreducible]
    for level, ranks in reversed(list(enumerate(rank_levels))):
        step = (ranks[left] == ranks[right]) << level
        left, right = left + step, right + step

    match_ends = np.arange(len(symbols))
    match_ends[suffixes[irreducible]] = right
    return suffixes, np.maximum.accumulate(match_ends)[suffixes] - suffixes


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort suffixes by prefix doubling. Also return their ranks by the first 1, 2, 4, ... symbols, for each level with ties."""
    suffixes = np.argsort(symbols, kind="stable")
    positions = np.arange(len(symbols))
    tied_suffixes = suffixes
    keys = symbols[suffixes]
    ranks = np.empty(len(symbols), np.int32)
    rank_levels = []
    while True:
        is_first = starts_run(keys)
        ranks[tied_suffixes] = np.maximum.accumulate(positions * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        positions = positions[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        if not len(tied_suffixes):
            return suffixes, rank_levels
        keys = (
            ranks[tied_suffixes].astype(np.int64) << 32
            | ranks[tied_suffixes + 2 ** len(rank_levels)]
        )
        rank_levels.append(ranks.copy())
        order = np.argsort(keys, kind="stable")
        tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        suffixes[positions] = tied_suffixes


def _scan_lcp_intervals(lcp: list[int]) -> list[np.ndarray]:
    """Enumerate LCP intervals in one stack-based pass. Also return the deepest node spanning each gap between suffixes."""
    length = [0]
    first = [0]
    end = [len(lcp)]
    parent = [0]
    stack, gap_nodes = [0], []
    for gap, depth in enumerate([*lcp, 0]):
        start, last_popped = gap - 1, None
        while depth < length[stack[-1]]:
            last_popped = stack.pop()
            start, end[last_popped], parent[last_popped] = (
                first[last_popped],
                gap,
                stack[-1],
            )
        if depth > length[stack[-1]]:
            if last_popped is not None:
                parent[last_popped] = len(length)
            stack.append(len(length))
            length.append(depth)
            first.append(start)
            end.append(0)
            parent.append(0)
        gap_nodes.append(stack[-1])
    return [np.array(values) for values in (length, first, end, parent, gap_nodes)]
