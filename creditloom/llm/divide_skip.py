"""T-occurrence search within a single tile of a similarity join.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008).
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np

from creditloom.llm.arrays import segment_ids, find_equal_runs
from creditloom.llm.shingles import Hashes

# Coefficient from the paper that controls how many posting lists are treated as long.
_LONG_LIST_COEFFICIENT = 0.0085

# A sorted posting list and its weight: the number of shingles that occur in exactly these documents.
_Posting = tuple[list[int], int]


class InvertedIndex:
    """Index from each shingle to the documents containing it. Documents are identified by their index in the tile.

    Shingles with identical posting lists share one weighted list, so a duplicated passage is merged only once.
    """

    def __init__(self, shingle_sets: Hashes) -> None:
        order = np.argsort(shingle_sets.values, kind="stable")
        doc_bytes = segment_ids(shingle_sets.counts)[order].astype(np.int32).tobytes()
        starts, sizes = find_equal_runs(shingle_sets.values[order])
        byte_ranges = zip(
            (4 * starts[sizes > 1]).tolist(), (4 * (starts + sizes)[sizes > 1]).tolist()
        )
        weights = Counter(doc_bytes[start:end] for start, end in byte_ranges)

        self._postings: list[list[_Posting]] = [[] for _ in shingle_sets.counts]
        for packed in sorted(weights, key=len):
            posting = (np.frombuffer(packed, np.int32).tolist(), weights[packed])
            for document in posting[0]:
                self._postings[document].append(posting)

    def search(
        self,
        probe: int,
        min_overlap: Callable[[int], int],
        next_eligible: Callable[[int], int | None],
    ) -> Iterator[tuple[int, int]]:
        """Yield (document, overlap) for eligible documents sharing at least ``min_overlap`` shingles with ``probe``.

        ``min_overlap`` must be non-decreasing in the document index. ``next_eligible`` returns the first eligible
        document at or after a given index; the caller may narrow the eligible set after each result.
        """
        first_eligible = next_eligible(0)
        if first_eligible is None or not self._postings[probe]:
            return
        short_lists, long_lists = _split_posting_lists(
            self._postings[probe], min_overlap(first_eligible)
        )
        long_weight = sum(weight for _, weight in long_lists)
        for candidate, short_overlap in _merge_skip(
            short_lists, min_overlap(first_eligible) - long_weight, next_eligible
        ):
            overlap = short_overlap + long_weight
            threshold = min_overlap(candidate)
            for documents, weight in long_lists:
                if overlap < threshold:
                    break
                position = bisect_left(documents, candidate)
                if position == len(documents) or documents[position] != candidate:
                    overlap -= weight
            if overlap >= threshold:
                yield candidate, overlap


def _split_posting_lists(
    postings: list[_Posting], threshold: int
) -> tuple[list[_Posting], list[_Posting]]:
    """Split postings into short and long lists, keeping the total weight of the long lists below ``threshold``."""
    weight_budget = min(
        threshold - 1,
        threshold / (_LONG_LIST_COEFFICIENT * math.log2(len(postings[-1][0])) + 1),
    )
    split_index = len(postings)
    while split_index and postings[split_index - 1][1] <= weight_budget:
        split_index -= 1
        weight_budget -= postings[split_index][1]
    return postings[:split_index], postings[split_index:]


def _merge_skip(
    postings: list[_Posting], threshold: int, next_eligible: Callable[[int], int | None]
) -> Iterator[tuple[int, int]]:
    """Yield (document, weight) for eligible documents whose total posting list weight is at least ``threshold``."""
    heap: list[tuple[int, int]] = []
    popped = list(range(len(postings)))
    target = next_eligible(0)
    while target is not None:
        for list_index in popped:
            documents = postings[list_index][0]
            position = bisect_left(documents, target)
            if position < len(documents):
                heappush(heap, (documents[position], list_index))
        if not heap:
            return

        # Pop list heads until their total weight reaches the threshold. No document before that head can qualify.
        popped, weight = [], 0
        min_head = head = heap[0][0]
        while heap and (weight < threshold or heap[0][0] == head):
            head, list_index = heappop(heap)
            popped.append(list_index)
            weight += postings[list_index][1]
        if weight < threshold:
            return
        target = next_eligible(head)
        if target == min_head:
            yield head, weight
            target = next_eligible(head + 1)
