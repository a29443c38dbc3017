import math
import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm.lattice import PRIOR_PSEUDOCOUNT, PieceLattice, read_lattice
from creditloom.llm.likelihood import score_documents
from creditloom.llm.queries import SENTENCEPIECE_MODEL_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_by_key

PIECE_SCORES = {
    b" ": -2.0,
    b" a": -1.0,
    b" ab": -2.5,
    b"a": -1.5,
    b"b": -1.7,
    b"ab": -2.0,
    b"ba": -3.0,
    b"aba": -4.0,
}
SMALL_LATTICE = PieceLattice(PIECE_SCORES)


@pytest.fixture(scope="module")
def lattice(spark) -> PieceLattice:
    return read_lattice(spark, SENTENCEPIECE_MODEL_FILE)


def _brute_force_likelihood(content: bytes, scores: dict[bytes, float]) -> float:
    prefixes = [
        content[:end] for end in range(1, len(content) + 1) if content[:end] in scores
    ]
    probs = (
        math.exp(scores[prefix])
        * _brute_force_likelihood(content[len(prefix) :], scores)
        for prefix in prefixes
    )
    return sum(probs) if content else 1.0


def reference_scores(
    rows: list[tuple], lattice: PieceLattice, is_training
) -> list[tuple]:
    """Compute the expected ``score_documents`` rows, running the lattice over each whole text rather than per word."""
    tokenized_texts = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    counts = Counter(
        token
        for row, doc_words in zip(rows, tokenized_texts)
        if is_training(row[0])
        for token in (*doc_words, None)
    )
    total_tokens = counts.total()
    eos_count = counts[None]
    eos_prob = (eos_count + 1) / (total_tokens + 2)
    backoff_weight = max(len(counts) - bool(eos_count), 1)

    def blended_log_prob(word: bytes) -> float:
        log_backoff = math.log(backoff_weight) + lattice.log_probability(b" " + word)
        log_weight = (
            math.log(counts[word] + math.exp(log_backoff))
            if counts[word]
            else log_backoff
        )
        return (
            log_weight - math.log(total_tokens - eos_count + backoff_weight)
        ) / math.log(10)

    expected_rows = []
    for (doc_id, _), doc_words in zip(rows, tokenized_texts):
        tokens, length_score = [*doc_words, None], len(doc_words) * math.log10(
            1 - eos_prob
        ) + math.log10(eos_prob)
        base_score = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        lattice_score = lattice.log_probability(
            b"".join(b" " + word for word in doc_words)
        ) / math.log(10)
        token_stats = (
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
        )
        scores = (
            base_score,
            length_score + lattice_score,
            length_score + sum(map(blended_log_prob, doc_words)),
        )
        expected_rows.append((doc_id, not is_training(doc_id), *token_stats, *scores))
    return expected_rows


def fit_reference_lattice(
    lattice: PieceLattice, texts: Iterable[str], em_rounds: int
) -> PieceLattice:
    """Fit the lattice to the distinct words in ``texts`` with single-process expectation maximisation."""
    distinct_words = {
        b" " + word for text in texts for word in text.encode().lower().split()
    }
    for _ in range(em_rounds):
        lattice = lattice.re_estimated(lattice.expected_uses(distinct_words))
    return lattice


def _enumerate_segmentations(content: bytes) -> list[list[bytes]]:
    prefixes = [
        content[:end]
        for end in range(1, len(content) + 1)
        if content[:end] in SMALL_LATTICE.scores
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in _enumerate_segmentations(content[len(prefix) :])
        ]
        if content
        else [[]]
    )


def test_em_step_weights_segmentations_by_posterior_probability():
    contents = [b" ababa", b" ba", " é".encode(), b""]
    expected_counts = dict.fromkeys(SMALL_LATTICE.scores, 0.0)
    for content in contents:
        for pieces in _enumerate_segmentations(content):
            posterior = math.exp(
                sum(map(SMALL_LATTICE.scores.get, pieces))
            ) / _brute_force_likelihood(content, SMALL_LATTICE.scores)
            for piece in pieces:
                expected_counts[piece] += posterior
    assert SMALL_LATTICE.expected_uses(contents) == pytest.approx(
        list(expected_counts.values())
    )

    weights = {
        piece: expected_counts[piece] + PRIOR_PSEUDOCOUNT * math.exp(score)
        for piece, score in SMALL_LATTICE.scores.items()
    }
    expected_scores = {
        piece: math.log(weight / sum(weights.values()))
        for piece, weight in weights.items()
    }
    assert SMALL_LATTICE.re_estimated(
        list(expected_counts.values())
    ).scores == pytest.approx(expected_scores)


def test_em_without_training_words_leaves_probabilities_unchanged(spark):
    rows = [(1, "a ab"), (2, None)]
    scored_df = score_documents(
        documents(spark, rows), SMALL_LATTICE, F.col("doc_id") == 2, em_rounds=1
    )
    assert_same_rows(
        scored_df, reference_scores(rows, SMALL_LATTICE, lambda doc_id: doc_id == 2)
    )
    assert score_documents(documents(spark, []), SMALL_LATTICE, em_rounds=1).isEmpty()


@settings(deadline=None)
@given(st.text("ab é\x00", max_size=12))
def test_log_probability_sums_over_all_segmentations(text):
    likelihood = _brute_force_likelihood(text.encode(), SMALL_LATTICE.scores)
    assert SMALL_LATTICE.log_probability(text.encode()) == pytest.approx(
        math.log(likelihood)
    )


def test_word_probabilities_sum_to_one():
    piece_probs = {
        b" ": 0.3,
        b" a": 0.4,
        b" ab": 0.2,
        b"a": 0.04,
        b"b": 0.04,
        b"ab": 0.02,
        b"rare": 1e-30,
    }
    lattice = PieceLattice(
        {piece: math.log(prob) for piece, prob in piece_probs.items()}
    )
    all_words = (
        b" " + bytes(letters)
        for length in range(13)
        for letters in product(b"ab", repeat=length)
    )
    assert sum(
        math.exp(lattice.log_probability(word)) for word in all_words
    ) == pytest.approx(1, abs=1e-6)


def test_pretrained_vocabulary_scores_english_above_reversed_text(spark, lattice):
    assert math.log(
        _brute_force_likelihood(b" nations", lattice.scores)
    ) == pytest.approx(lattice.log_probability(b" nations"))
    sentence = "The committee will publish its annual report before the end of the year"
    scores = collect_by_key(
        score_documents(
            documents(spark, enumerate([sentence, sentence[::-1]])), lattice
        ),
        "doc_id",
    )
    assert scores[0].score > 0.6 * scores[1].score


@pytest.mark.parametrize("common_words", [0, 25, 10**6])
def test_scores_match_reference_for_any_common_word_limit(spark, lattice, common_words):
    rng = random.Random(23)
    vocabulary = [*words(rng, 300), "</s>", "x" * 31, "x" * 32, "É" * 500, "y" * 40]
    weights = [1 / (1 + rank % 300) for rank in range(len(vocabulary))]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 90)))
        for _ in range(80)
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, random_text(rng, 30_000), "z" * 100_000])
    )
    rows += [*rows[20:25], (None, texts[0]), (21, texts[0].upper())]

    docs = with_conflicting_columns(
        documents(spark, rows), "score", "row", "held_out", "key"
    )
    scored_df = score_documents(docs, lattice, F.col("doc_id") % 3 > 0, common_words)
    assert_same_rows(
        scored_df,
        reference_scores(
            rows, lattice, lambda doc_id: doc_id is not None and doc_id % 3 > 0
        ),
    )


def test_blending_corpus_counts_improves_held_out_scores(spark, lattice):
    rng = random.Random(24)
    vocabulary = words(rng, 200)
    rows = [(doc_id, " ".join(rng.choices(vocabulary, k=50))) for doc_id in range(100)]
    scores = (
        score_documents(documents(spark, rows), lattice, F.col("doc_id") >= 20)
        .filter("held_out")
        .collect()
    )
    assert len(scores) == 20 and all(
        row.blended_score > row.score / 2 for row in scores
    )


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "a ab"), (2, None)]
    scored_df = score_documents(documents(spark, rows), SMALL_LATTICE, F.lit(False))
    assert_same_rows(
        scored_df, reference_scores(rows, SMALL_LATTICE, lambda doc_id: False)
    )
    assert score_documents(documents(spark, []), SMALL_LATTICE).isEmpty()
