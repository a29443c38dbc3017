import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.periodic_runs import (
    RunCriteria,
    detect_runs,
    collapse_runs,
    with_periodic_runs,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.support import assert_same_rows


def brute_force_runs(
    tokens: list, criteria: RunCriteria = RunCriteria(2, 2)
) -> list[tuple[int, int, int]]:
    """Find runs by trying every period on the whole sequence, keeping the smallest period for each span."""
    codes = np.unique(tokens, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, int(len(tokens) / criteria.min_exponent) + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(
            criteria.min_words, criteria.min_exponent * period
        )
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted((*span, period) for span, period in period_by_span.items())


def collapse_word_runs(
    tokens: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(tokens) if pos not in dropped_positions]


def _to_byte_tokens(text: str) -> list[bytes]:
    return [char.encode() for char in text]


def _make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repetitions, truncating the last repetition at each level at a random position."""
    if not depth:
        return rng.choices(["a", "A", "é"], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in _make_nested_repeats(rng, depth - 1)
    ]
    return unit * rng.randint(1, 5) + unit[: rng.randrange(len(unit))]


@settings(deadline=None, max_examples=500)
@given(st.text("ab", max_size=60) | st.text("abc", max_size=60))
def test_detected_runs_match_brute_force(text):
    assert sorted(detect_runs(_to_byte_tokens(text))) == brute_force_runs(list(text))


def test_detects_runs_in_highly_repetitive_texts():
    rng = random.Random(25)
    fibonacci = "a"
    thue_morse = "a"
    for _ in range(12):
        thue_morse += thue_morse.translate(str.maketrans("ab", "ba"))
    for _ in range(16):
        fibonacci = fibonacci.translate(str.maketrans({"a": "ab", "b": "a"}))
    texts = [
        fibonacci,
        thue_morse,
        ("ab" * 150 + "ba" * 150) * 2,
        *("".join(_make_nested_repeats(rng, 4)) for _ in range(30)),
    ]
    for text in texts:
        assert sorted(detect_runs(_to_byte_tokens(text))) == brute_force_runs(
            list(text)
        )


def test_run_is_yielded_as_soon_as_it_ends():
    stream = iter(_to_byte_tokens("xababay-and-so-on"))
    assert next(detect_runs(stream)) == (1, 5, 2) and next(stream) == b"-"


def test_long_runs_and_long_periods_avoid_quadratic_time():
    single_token_run = [b"a"] * 20_000
    unit = [word.encode() for word in words(random.Random(26), 30_001)]
    assert list(detect_runs([*single_token_run, b"b", *single_token_run])) == [
        (0, 20_000, 1),
        (20_001, 20_000, 1),
    ]
    assert [run for run in detect_runs([b"-", *unit * 4]) if run.length > 5] == [
        (1, 120_004, 30_001)
    ]


@pytest.mark.parametrize("rule", [RunCriteria(), RunCriteria(3, 2.5)])
def test_annotates_rows_with_runs_matching_criteria(spark, rule):
    rng = random.Random(27)
    texts = [
        "".join(
            word + rng.choice([" ", "\n", " \t\x0b"])
            for word in _make_nested_repeats(rng, 3)
        )
        for _ in range(60)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, "a\N{NO-BREAK SPACE}" * 9]),
        (None, texts[0]),
        (None, texts[0]),
    ]
    annotated_rows = with_periodic_runs(
        with_conflicting_columns(documents(spark, rows), "runs", "collapsed"), rule
    ).collect()
    assert_same_rows([row[:2] for row in annotated_rows], rows)
    for row in annotated_rows:
        tokens, collapsed_tokens = (
            re.findall(r"[^\x20\x09-\x0D]+", content or "")
            for content in (row.text, row.collapsed)
        )
        assert list(map(tuple, row.runs)) == brute_force_runs(tokens, rule)
        assert collapsed_tokens == collapse_word_runs(tokens, row.runs)


def test_collapse_preserves_whitespace_and_other_columns_without_shuffle(spark, capsys):
    cases = [
        (
            " Go:\tbuy now, buy now, buy now,\nbuy now, buy\n\nThe end\n",
            " Go:\tbuy now,\n\nThe end\n",
        )
    ]
    cases += [
        ("ha " * 6, "ha "),
        *((text, text) for text in ("ha " * 5, "a b " * 3 + "a", *EDGE_CASE_TEXTS)),
    ]
    collapsed_df = collapse_runs(
        with_conflicting_columns(documents(spark, enumerate(dict(cases))), "runs")
    )
    assert_same_rows(
        collapsed_df,
        [
            (doc_id, expected_text, "clash")
            for doc_id, (_, expected_text) in enumerate(cases)
        ],
    )
    collapsed_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_handles_empty_input_and_rejects_invalid_criteria(spark):
    assert collapse_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        RunCriteria(min_exponent=1.5)
