"""Synthetic documents and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "a b c d",
    "A  b\tc\nd",
    "É é",
    "é é",
    "😀   😀",
    "\x00",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in names})


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopéè"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: float = 0.8
) -> dict[tuple[int, int], int]:
    """Return the intersection size of every pair whose Jaccard similarity is at least ``threshold``."""
    overlaps = {
        (left, right): len(sets[left] & sets[right])
        for left, right in combinations(sorted(sets), 2)
    }
    return {
        (left, right): overlap
        for (left, right), overlap in overlaps.items()
        if overlap
        and overlap
        >= Fraction(str(threshold)) * (len(sets[left]) + len(sets[right]) - overlap)
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


def reference_repeated_spans(
    rows: list[tuple[int, str | None]], window: int = 50
) -> list[list[tuple[int, int]]]:
    """Return, for each row, the byte spans covered by windows that also occur in a document with a smaller ID."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, content in sorted(contents):
        for offset in range(len(content) - window + 1):
            min_doc_ids.setdefault(content[offset : offset + window], doc_id)
    spans_per_row = []
    for doc_id, content in contents:
        covered = bytearray(len(content))
        for offset in range(len(content) - window + 1):
            if min_doc_ids[content[offset : offset + window]] < doc_id:
                covered[offset : offset + window] = b"\1" * window
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(content)), covered.__getitem__)
            if is_covered
        )
        spans_per_row.append([(run[0], run[-1] + 1) for run in runs])
    return spans_per_row


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)
