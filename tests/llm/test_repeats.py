import random
import re
from collections import Counter, defaultdict
from itertools import batched, combinations
from os.path import commonprefix

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import repeat_groups as listing
from creditloom.llm.fingerprints import Exchange
from creditloom.llm.queries import read_corpus_table, repeated_passages
from creditloom.llm.repeat_groups import (
    LcpGap,
    find_maximal_repeats,
    repeat_groups,
    scan_gaps,
)
from creditloom.llm.repeats import (
    RepeatSearchConfig,
    remove_repeats,
    with_repeated_spans,
)
from creditloom.llm.suffix_array import (
    build_enhanced_suffix_array,
    build_lcp_interval_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    reference_repeated_spans,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

TINY_SHARD_OPTIONS = {
    "piece_windows": 200,
    "shard_bytes": 2000,
    "exchange": Exchange(bucket_size=1024, fan_out_bits=3),
}
SHORT_TEXTS = st.lists(st.lists(st.integers(0, 2), max_size=14), min_size=1, max_size=5)


def _concat_with_sentinels(texts: list[list[int]]) -> list[int]:
    return [
        symbol for index, text in enumerate(texts) for symbol in (*text, 256 + index)
    ]


def _make_corpus() -> list[tuple[int, str | None]]:
    """Build a corpus with exact and near duplicates, boilerplate, periodic text, random repeats and edge cases."""
    rng = random.Random(6)
    base_text = random_text(rng, 100)
    boilerplate = random_text(rng, 12)
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        f"{random_text(rng, rng.randint(0, 9))} {apply_random_edits(rng, boilerplate, i % 2)} {random_text(rng, 9)}"
        for i in range(150)
    ]
    texts += [
        unit * rng.randint(10, 400)
        for unit in ("a", "ab", "é", "abc ")
        for _ in range(4)
    ]
    texts += ["".join(rng.choices(["x" * 9, "yé" * 4], k=30)) for _ in range(30)]
    return list(zip(rng.sample(range(-50, 10**4), len(texts)), texts))


def _brute_force_repeats(rows: list[tuple], min_length: int = 50) -> list[tuple]:
    """Compute the expected ``find_maximal_repeats`` rows by extending every window's occurrences byte by byte."""
    windows, repeats = defaultdict(list), []
    for doc_id, content in {
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    }:
        for start in range(len(content) - min_length + 1):
            windows[content[start : start + min_length]].append(
                (doc_id, content, start)
            )
    stack = [(min_length, occurrences) for occurrences in windows.values()]
    while stack:
        length, occurrences = stack.pop()
        preceding_bytes = {
            content[start - 1] if start else None for _, content, start in occurrences
        }
        if len({doc_id for doc_id, _, _ in occurrences}) < 2 or (
            len(preceding_bytes) == 1 and None not in preceding_bytes
        ):
            continue
        by_next_byte = defaultdict(list)
        for doc_id, content, start in occurrences:
            by_next_byte[content[start + length : start + length + 1]].append(
                (doc_id, content, start)
            )
        if by_next_byte.pop(b"", None) or len(by_next_byte) > 1:
            repeat_id = xxhash.xxh3_128_hexdigest(content[start : start + length])
            repeats += [
                (repeat_id, length, doc_id, start) for doc_id, _, start in occurrences
            ]
        stack += [(length + 1, group) for group in by_next_byte.values()]
    return sorted(repeats)


def _collect_spans(spans_df) -> list[tuple]:
    return [
        (row.doc_id, row.text, [tuple(span) for span in row.spans])
        for row in spans_df.collect()
    ]


@settings(deadline=None)
@given(SHORT_TEXTS)
def test_enhanced_suffix_array_matches_naive_sort(texts):
    symbols = _concat_with_sentinels(texts)
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp = [
        0,
        *(
            len(commonprefix([symbols[left:], symbols[right:]]))
            for left, right in zip(suffix_array, suffix_array[1:])
        ),
    ]
    assert [
        array.tolist() for array in build_enhanced_suffix_array(np.array(symbols))
    ] == [suffix_array, lcp]


@settings(deadline=None)
@given(SHORT_TEXTS, st.integers(1, 4))
def test_lcp_interval_tree_contains_all_maximal_repeats_and_occurrences(
    texts, min_length
):
    symbols = _concat_with_sentinels(texts)
    occurrences = defaultdict(list)
    for start in range(len(symbols)):
        for end in range(start + min_length, len(symbols)):
            occurrences[tuple(symbols[start:end])].append(start)
    expected = [
        (len(substring), starts)
        for substring, starts in occurrences.items()
        if all(
            len({symbols[start + offset] for start in starts}) > 1
            for offset in (-1, len(substring))
        )
    ]
    tree = build_lcp_interval_tree(np.array(symbols), min_length)
    nodes = np.flatnonzero(tree.maximal)
    actual = [
        (tree.length[node], sorted(tree.suffixes[tree.first[node] : tree.end[node]]))
        for node in nodes
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(**TINY_SHARD_OPTIONS),
        RepeatSearchConfig(13, **TINY_SHARD_OPTIONS),
    ],
)
def test_repeated_spans_match_reference(spark, search):
    rows = _make_corpus()
    spans_df = with_repeated_spans(
        with_conflicting_columns(documents(spark, rows), "spans", "start", "version"),
        search,
    )
    expected = [
        (*row, spans)
        for row, spans in zip(rows, reference_repeated_spans(rows, search.min_length))
    ]
    assert_same_rows(_collect_spans(spans_df), expected)


def test_spans_handle_min_length_boundary_duplicate_ids_and_long_texts(spark):
    rng = random.Random(7)
    min_length_text = "".join(rng.choices("abcdefgh", k=50))
    self_repeat = random_text(rng, 30)
    long_text = random_text(rng, 60_000)
    rows = [
        (1, f"<{min_length_text}>"),
        (2, min_length_text),
        (3, min_length_text[1:]),
        (4, self_repeat * 2),
        (4, self_repeat * 2),
        (4, f"{self_repeat}{min_length_text}"),
    ]
    rows += [
        (5, long_text),
        (6, apply_random_edits(rng, long_text, 5)),
        (7, "z" * 300_000),
        (8, "z" * 400_000),
        (0, "z" * 49),
    ]
    expected = [
        (*row, spans) for row, spans in zip(rows, reference_repeated_spans(rows))
    ]
    spans_df = with_repeated_spans(documents(spark, [*rows, (None, min_length_text)]))
    assert_same_rows(_collect_spans(spans_df), [*expected, (None, min_length_text, [])])


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    passage = random_text(random.Random(8), 20)
    rows = [
        (1, f"Ω{passage}é"),
        (2, f"xé{passage}èy"),
        (3, f"😀{passage}😀"),
        (4, f"🙀{passage}😁!"),
        (5, None),
        (6, ""),
    ]
    expected_texts = [rows[0][1], "xy", "😀😀", "!", None, ""]
    cleaned_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows), "spans")
    )
    assert_same_rows(
        cleaned_df,
        [(doc_id, text, "clash") for (doc_id, _), text in zip(rows, expected_texts)],
    )


def test_finds_all_occurrences_of_nested_repeats(spark):
    passage = "".join(random.Random(9).choices("abcdefgh", k=80))
    rows = [
        (1, f"1{passage}+1"),
        (2, f"22{passage}+2"),
        (3, f"{passage}3{passage}4"),
        (4, "0123456789" * 20),
    ]
    groups = defaultdict(list)
    for repeat_id, length, doc_id, start in find_maximal_repeats(
        documents(spark, rows)
    ).collect():
        groups[repeat_id, length].append((doc_id, start))
    actual = sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    )
    assert actual == [(80, [(1, 1), (2, 2), (3, 0), (3, 81)]), (81, [(1, 1), (2, 2)])]


def test_finds_all_occurrences_of_passage_split_across_tasks(spark):
    rng = random.Random(10)
    base_text = random_text(rng, 40)
    boilerplate = random_text(rng, 14)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 2)) for _ in range(60)]
    texts += [
        f"{random_text(rng, 3)} {apply_random_edits(rng, boilerplate, i % 2)} {random_text(rng, 3)}"
        for i in range(120)
    ]
    contents = [text.encode() for text in texts + rng.sample(texts, 30)]
    docs = documents(
        spark, [(doc_id, content.decode()) for doc_id, content in enumerate(contents)]
    )

    occurrences_by_repeat = defaultdict(set)
    for _, length, doc_id, start in find_maximal_repeats(
        docs, RepeatSearchConfig(shard_bytes=2000)
    ).collect():
        occurrences_by_repeat[contents[doc_id][start : start + length]].add(
            (doc_id, start)
        )
    assert max(map(len, occurrences_by_repeat.values())) > 60
    for repeat, occurrences in occurrences_by_repeat.items():
        pattern = re.compile(b"(?=" + re.escape(repeat) + b")")
        assert occurrences == {
            (index, match.start())
            for index, text in enumerate(contents)
            for match in pattern.finditer(text)
        }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3)), max_size=25),
    st.integers(1, 8),
)
def test_sliced_scan_finds_all_lcp_intervals_and_merges_flags(
    interior_gaps, slice_size
):
    lengths, flags = zip((0, 0), *interior_gaps, (0, 0))
    expected = [
        (
            first,
            end,
            min(lengths[first + 1 : end]),
            np.bitwise_or.reduce(flags[first + 1 : end]),
        )
        for first, end in combinations(range(len(lengths)), 2)
        if min(lengths[first + 1 : end], default=0) > max(lengths[first], lengths[end])
    ]
    gaps = [
        LcpGap(rank, rank, *fields) for rank, fields in enumerate(zip(lengths, flags))
    ]
    closed, remaining = (
        sum(parts, []) for parts in zip(*map(scan_gaps, batched(gaps, slice_size)))
    )
    closed += scan_gaps(remaining)[0]
    assert (
        sorted((gap.first, gap.end, gap.length, gap.marks) for gap in closed)
        == expected
    )


@pytest.mark.parametrize(
    "search", [RepeatSearchConfig(), RepeatSearchConfig(**TINY_SHARD_OPTIONS)]
)
def test_maximal_repeats_match_brute_force_regardless_of_sharding(
    spark, many_slices, search
):
    rows = _make_corpus()
    rows += [*rows[:5], (None, rows[0][1]), (rows[0][0], rows[120][1])]
    docs = with_conflicting_columns(documents(spark, rows), "start", "version", "rank")
    assert sorted(
        collect_rows(find_maximal_repeats(docs, search))
    ) == _brute_force_repeats(rows)


def test_finds_repeat_spanning_many_pieces_and_containing_earlier_passage(spark):
    rng = random.Random(32)
    passage = random_text(rng, 20)
    long_text = f"{random_text(rng, 12_000)} {passage} {random_text(rng, 12_000)}"
    rows = [(1, passage), (2, f"<{long_text}>"), (3, f"[[{long_text}]]")]
    result = repeat_groups(documents(spark, rows))
    assert sorted(row.length for row in result.groups.collect()) == [
        len(passage.encode()),
        len(long_text.encode()),
    ]
    assert sorted(
        collect_rows(result.occurrences().drop("version"))
    ) == _brute_force_repeats(rows)
    assert result.suffixes.count() < 30


def test_near_duplicate_suffixes_are_compressed_for_shuffle(spark, monkeypatch):
    def scan_spy(runs_df, *args):
        payload_sizes.append(runs_df.selectExpr("sum(length(run))").first()[0])
        return original_scan(runs_df, *args)

    rng = random.Random(33)
    payload_sizes = []
    original_scan = listing._scan_slices
    base_text = random_text(rng, 120)
    rows = [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(200)]
    monkeypatch.setattr(listing, "_scan_slices", scan_spy)
    monkeypatch.setattr(listing, "_SLICES_PER_SCAN", 4)
    result = repeat_groups(documents(spark, rows), RepeatSearchConfig(shard_bytes=8000))
    assert sorted(
        collect_rows(result.occurrences().drop("version"))
    ) == _brute_force_repeats(rows)
    assert sum(payload_sizes) < 40 * result.suffixes.count()


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    dataset_dir = data_dir("sf0.001")
    expected = _brute_force_repeats(
        collect_rows(
            read_corpus_table(spark, dataset_dir, "documents").select("doc_id", "text")
        )
    )
    actual = collect_rows(repeated_passages(spark, dataset_dir))
    assert sorted((row[:2], row[2]) for row in actual) == sorted(
        Counter(row[:2] for row in expected).items()
    )
    assert actual and {(*row[:2], *row[3:]) for row in actual} <= set(expected)


def test_empty_input_produces_empty_output(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
    assert find_maximal_repeats(documents(spark, [])).isEmpty()
