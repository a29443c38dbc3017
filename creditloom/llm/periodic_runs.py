"""Detect and collapse periodic repetitions in text, such as those in looping model output and spam.

A *square* is a word sequence immediately followed by a copy of itself. A *run* is a span that contains at
least one square and cannot be extended in either direction at its smallest period. Runs are detected
online, following Kosolobov, "Online Detection of Repetitions with Backtracking" (2015):

1. Each word ends a block of 1, 2, 4, ... words for every such size that divides its position. The first
   half of a square contains such a block, a quarter to half its length, so a block's *catcher* only needs
   to watch for a recurrence of that block for four block lengths.
2. When the block recurs, the distance is a candidate period, and the suffix is checked again at the word
   that would complete the square.
3. A new square opens a run. Each subsequent word that matches the period extends it by one more square.

Each word is checked against a logarithmic number of catchers, however repetitive the text is. Texts are
scanned within their partitions, with no shuffle.

Words are split on ASCII whitespace and compared exactly. Texts are never truncated, and null, empty or
blank texts have no runs. All rows are preserved, including duplicates and regardless of their other
columns. Empty input produces empty output.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import unique_column_name
from creditloom.llm.workspace import prepare_python_tasks
from creditloom.validation import require_columns

# Spans with more words than this are compared by polynomial hash, modulo a Mersenne prime.
_SHORT_LENGTH = 64
_HASH_MODULUS = 2**127 - 1
_HASH_BASE = 3**79

_WORD_WITH_SPACE_PATTERN = re.compile(rb"\s*+\S++|\s++")
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))


class Run(NamedTuple):
    """A span of ``length`` words at word index ``start``, in which words ``period`` apart are equal."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for reporting a run: at least ``min_words`` words and at least ``min_exponent`` periods."""

    min_words: int = 6
    min_exponent: float = 4

    def __post_init__(self) -> None:
        if self.min_exponent < 2:
            raise ValueError(f"A run has at least two periods: {self}")

    def admits(self, run: Run) -> bool:
        """Return whether the run meets both thresholds."""
        return run.length >= max(self.min_words, self.min_exponent * run.period)


def with_periodic_runs(
    docs: DataFrame,
    criteria: RunCriteria = RunCriteria(),
    runs_col: str = "runs",
    collapsed_col: str = "collapsed",
) -> DataFrame:
    """Add or replace columns with each text's runs, sorted by start and then period, and its collapsed text.

    Collapsing removes every word after the first period of any run, along with its leading whitespace.
    """
    require_columns(docs, ["text"])
    prepare_python_tasks(docs.sparkSession)

    def scan_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        runs_per_text = [
            sorted(filter(criteria.admits, detect_runs(content.split())))
            for content in contents
        ]
        # Return null for texts without runs to avoid serializing them back to the JVM.
        collapsed = [
            _collapse(content, runs) if runs else None
            for content, runs in zip(contents, runs_per_text)
        ]
        columns = [
            pa.array(runs_per_text, pa.list_(_RUN_TYPE)),
            pa.array(collapsed, pa.binary()).view(pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    result = F.arrow_udf(scan_batch, _RESULT_SCHEMA)("text")
    return docs.withColumns(
        {
            runs_col: result["runs"],
            collapsed_col: F.coalesce(result["collapsed"], "text"),
        }
    )


def collapse_runs(docs: DataFrame, criteria: RunCriteria = RunCriteria()) -> DataFrame:
    """Collapse each run in ``text`` to a single period, preserving all rows. Null texts stay null."""
    runs_col = unique_column_name(docs, "runs")
    return with_periodic_runs(docs, criteria, runs_col, "text").drop(runs_col)


def detect_runs(words: Iterable[bytes]) -> Iterator[Run]:
    """Yield every run in a stream of words, as soon as the word following it has been read."""
    buffer = _RollingHashBuffer()
    seen = buffer.words
    catchers: dict[bytes, list[int]] = (
        {}
    )  # last word of a block -> end positions of active blocks
    pending_periods: dict[int, list[int]] = defaultdict(
        list
    )  # position completing a square -> candidate periods
    open_runs: dict[int, int] = {}  # period -> run start

    for position, word in enumerate(words, start=1):
        if open_runs:
            for period in [period for period in open_runs if seen[-period] != word]:
                start = open_runs.pop(period)
                yield Run(start, len(seen) - start, period)
        seen.append(word)

        if word in catchers:
            active_ends = [
                end for end in catchers[word] if position - end + 1 < 4 * (end & -end)
            ]
            for end in active_ends:
                if match_length := buffer.caught(position - end):
                    pending_periods[2 * position - end - match_length].append(
                        position - end
                    )
            catchers[word] = [*active_ends, position]
        else:
            catchers[word] = [position]

        if position in pending_periods:
            for period in pending_periods.pop(position):
                start = position - 2 * period
                is_multiple = any(
                    period % run_period == 0 and run_start <= start
                    for run_period, run_start in open_runs.items()
                )
                if not is_multiple and buffer.repeats(period, period):
                    open_runs[period] = start

    yield from (
        Run(start, len(seen) - start, period) for period, start in open_runs.items()
    )


class _RollingHashBuffer:
    """A word buffer that compares a suffix of any length with an earlier span in amortized constant time."""

    def __init__(self) -> None:
        self.words: list[bytes] = []
        self._prefixes, self._powers = [0], [1]

    def caught(self, period: int) -> int:
        """Return the length of the suffix that repeats at ``period`` if it newly covers a whole block, else 0.

        A match of twice the block size also returns 0, as the previous block's catcher has already found the period.
        """
        match_length = 1 << ((period + 1).bit_length() - 2)
        if self.repeats(period, 2 * match_length) or not self.repeats(
            period, match_length
        ):
            return 0
        step = match_length
        while step := step // 2:
            if self.repeats(period, match_length + step):
                match_length += step
        return match_length

    def repeats(self, period: int, length: int) -> bool:
        """Return whether the last ``length`` words equal those ``period`` positions earlier."""
        words = self.words
        if length + period > len(words) or words[-length] != words[-length - period]:
            return False
        if length <= _SHORT_LENGTH:
            return words[-length:] == words[-length - period : -period]
        return self._digest(len(words), length) == self._digest(
            len(words) - period, length
        )

    def _digest(self, end: int, length: int) -> int:
        prefixes, powers = self._prefixes, self._powers
        for word in self.words[len(prefixes) - 1 : end]:
            prefixes.append(
                (prefixes[-1] * _HASH_BASE + xxhash.xxh3_128_intdigest(word))
                % _HASH_MODULUS
            )
            powers.append(powers[-1] * _HASH_BASE % _HASH_MODULUS)
        return (prefixes[end] - prefixes[end - length] * powers[length]) % _HASH_MODULUS


def _collapse(content: bytes, runs: list[Run]) -> bytes:
    words = _WORD_WITH_SPACE_PATTERN.findall(content)
    retained_words = []
    position = 0
    for drop_start, drop_end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        retained_words += words[position:drop_start]
        position = max(position, drop_end)
    return b"".join(retained_words + words[position:])
