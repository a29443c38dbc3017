"""Language model likelihood scores for ranking and filtering the documents of a corpus.

A text is tokenised into words (split on ASCII whitespace, with A to Z lowercased) followed by an end
token. The probability of ending before each word is estimated from the training documents. Words are
segmented into the pieces of an existing subword vocabulary. Pieces never span words, so a document's
marginal probability over all segmentations is the product of its words' marginals.

1. Count words across the corpus, optionally fit the piece probabilities to the training words, and
   compute the marginal probability of each distinct word once.
2. Broadcast a bounded number of the most common words. They account for most of the tokens and all
   of the skew.
3. Join the remaining tokens to the lexicon. The texts themselves are never shuffled.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import make_list_array, segment_ids, segment_sums
from creditloom.llm.documents import text_or_empty
from creditloom.llm.lattice import PieceLattice
from creditloom.llm.shingles import dictionary_encode_words
from creditloom.llm.workspace import Workspace, prepare_python_tasks, materialize_result
from creditloom.validation import require_columns

DEFAULT_COMMON_WORDS = 2**18

# Words of at least this many bytes are keyed by their SHA-256 digest, to keep join keys short.
_KEY_BYTES = 32

_SUM_COLUMNS = ("n_known", "base_score", "score", "blended_score")


def score_documents(
    docs: DataFrame,
    lattice: PieceLattice,
    is_training: Column | None = None,
    max_common_words: int = DEFAULT_COMMON_WORDS,
    em_rounds: int = 0,
) -> DataFrame:
    """Score each row of ``docs`` with three base-10 log probabilities of its full text.

    - ``score`` is the marginal probability under the lattice.
    - ``base_score`` is a baseline from an add-one smoothed unigram model of the training tokens.
    - ``blended_score`` interpolates the training counts with the lattice, weighting the lattice by the rate of
      new words in training. This is Witten-Bell smoothing, for corpora the vocabulary was not trained on.

    ``n_known`` is how many of the ``n_tokens`` occur among the ``train_tokens``. Counts come from the rows where
    ``is_training`` is true (all by default), and other rows are marked ``held_out``. ``max_common_words`` affects
    only the query plan. ``em_rounds`` rounds of expectation maximisation first fit the lattice to all training
    words. EM counts each distinct word once, because unseen words resemble rare words more than common ones.

    A null, empty or blank text consists of just the end token. Duplicate rows are all counted and returned,
    rows with a null ``doc_id`` are kept, other columns are ignored, and empty input produces an empty result.
    """
    require_columns(docs, ["doc_id", "text"])
    prepare_python_tasks(docs.sparkSession)
    held_out = F.lit(False) if is_training is None else ~is_training.eqNullSafe(True)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )

    with Workspace(docs.sparkSession, "likelihood") as workspace:
        word_counts = (
            workspace.store(_count_words(texts)) if em_rounds else _count_words(texts)
        )
        for _ in range(em_rounds):
            lattice = _run_em_step(lattice, word_counts.filter(F.col("count") > 0))
        lexicon = workspace.store(_build_lexicon(word_counts, lattice))
        n_train_words, vocab_size = lexicon.agg(
            F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 0)
        ).first()
        n_train_docs = texts.filter("NOT held_out").count()
        word_terms, end_terms = _build_score_terms(
            n_train_words, vocab_size, n_train_docs
        )
        word_scores = lexicon.select(
            "key", "uses", *(word_terms[name].alias(name) for name in _SUM_COLUMNS)
        )

        is_common = F.col("uses") > _find_rare_word_threshold(lexicon, max_common_words)
        common_sums = workspace.store(
            _sum_common_words(texts, word_scores.filter(is_common).toArrow())
        )
        rare_tokens = common_sums.select("row", F.explode("rare").alias("key")).join(
            word_scores.filter(~is_common), "key"
        )
        rare_sums = rare_tokens.groupBy("row").agg(
            F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("rest")
        )

        totals = {
            name: F.col(name) + F.zeroifnull(F.col("rest")[name]) + end_terms[name]
            for name in _SUM_COLUMNS
        }
        scores = common_sums.join(rare_sums, "row", "left").select(
            "doc_id",
            "held_out",
            (F.col("n_words") + 1).alias("n_tokens"),
            totals.pop("n_known").cast("long").alias("n_known"),
            F.lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
            *(total.alias(name) for name, total in totals.items()),
        )
        return materialize_result(scores, "likelihoods")


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` across all texts (``uses``) and across the training texts (``count``)."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, codes, counts = dictionary_encode_words(batch["text"])
        train_codes = codes[
            ~np.repeat(batch["held_out"].to_numpy(zero_copy_only=False), counts)
        ]
        totals = [
            np.bincount(subset, minlength=len(words)) for subset in (codes, train_codes)
        ]
        return pa.record_batch([words, *totals], ["word", "uses", "count"])

    partial_counts = texts.mapInArrow(
        lambda batches: map(count_batch, batches), "word binary, uses long, count long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _run_em_step(lattice: PieceLattice, words: DataFrame) -> PieceLattice:
    """Run one round of expectation maximisation. Only per-piece totals are collected to the driver."""
    broadcast_lattice = words.sparkSession.sparkContext.broadcast(
        lattice
    )  # Bounded by the vocabulary size

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = broadcast_lattice.value.expected_uses(
            b" " + word for batch in batches for word in batch["word"].to_pylist()
        )
        piece_ids = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            [piece_ids, expected_counts[piece_ids]], ["piece", "uses"]
        )

    totals = (
        words.select("word")
        .mapInArrow(compute_expected_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, expected_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    return lattice.re_estimated(
        np.bincount(piece_ids, expected_counts, len(lattice.scores))
    )


def _build_lexicon(word_counts: DataFrame, lattice: PieceLattice) -> DataFrame:
    """Return each word's join ``key``, counts and base-10 log probability under the lattice (``spelling``)."""
    broadcast_lattice = word_counts.sparkSession.sparkContext.broadcast(
        lattice
    )  # Bounded by the vocabulary size

    def score_words(words: pa.Array) -> pa.Array:
        log_probability = broadcast_lattice.value.log_probability
        return pa.array(
            [
                log_probability(b" " + word)
                for word in words.to_numpy(zero_copy_only=False)
            ],
            pa.float64(),
        )

    key = F.when(F.length("word") < _KEY_BYTES, F.col("word")).otherwise(
        F.unhex(F.sha2("word", 256))
    )
    lattice_score = F.arrow_udf(score_words, "double")("word") / math.log(10)
    return word_counts.select(
        key.alias("key"), "uses", "count", lattice_score.alias("spelling")
    )


def _build_score_terms(
    n_words: int, vocab_size: int, n_docs: int
) -> tuple[dict[str, Column], dict[str, float]]:
    """Return the contributions of a lexicon word and of the end token to each of ``_SUM_COLUMNS``."""
    count = F.col("count")
    lattice_score = F.col("spelling")
    smoothed_total = n_words + n_docs + vocab_size + (n_docs > 0) + 1
    log_p_continue, log_p_end = (
        math.log10((n_events + 1) / (n_words + n_docs + 2))
        for n_events in (n_words, n_docs)
    )
    backoff_weight = max(vocab_size, 1)
    blended = F.when(
        count > 0, F.log10(count + backoff_weight * 10**lattice_score)
    ).otherwise(math.log10(backoff_weight) + lattice_score)
    word_terms = (
        (count > 0).cast("double"),
        F.log10((count + 1) / smoothed_total),
        log_p_continue + lattice_score,
        log_p_continue + blended - math.log10(n_words + backoff_weight),
    )
    end_terms = (
        float(n_docs > 0),
        math.log10((n_docs + 1) / smoothed_total),
        log_p_end,
        log_p_end,
    )
    return dict(zip(_SUM_COLUMNS, word_terms)), dict(zip(_SUM_COLUMNS, end_terms))


def _find_rare_word_threshold(lexicon: DataFrame, max_common_words: int) -> int:
    """Return a frequency threshold that at most ``max_common_words`` words exceed.

    The unpartitioned window stays small, because N tokens yield at most sqrt(2N) distinct frequencies.
    """
    cumulative_words = F.sum("count").over(Window.orderBy(F.desc("uses")))
    rare_frequencies = (
        lexicon.groupBy("uses")
        .count()
        .withColumn("as_common", cumulative_words)
        .filter(F.col("as_common") > max_common_words)
    )
    return rare_frequencies.agg(F.zeroifnull(F.max("uses"))).first()[0]


def _sum_common_words(texts: DataFrame, common_scores: pa.Table) -> DataFrame:
    """Return each text's unique ``row`` id, its sums over common words, and the join keys of its ``rare`` words."""
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        common_scores.select(["key", *_SUM_COLUMNS]).combine_chunks()
    )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rare words get index -1, so append a zero for them to look up.
        terms = [
            np.append(broadcast_scores.value[name].to_numpy(), 0.0)
            for name in _SUM_COLUMNS
        ]
        for batch in batches:
            words, codes, counts = dictionary_encode_words(batch["text"])
            keys = _keys(words)
            lookup_indices = (
                pc.index_in(keys, broadcast_scores.value["key"])
                .fill_null(-1)
                .to_numpy()[codes]
            )
            row_indices, is_rare = segment_ids(counts), lookup_indices < 0
            sums = [
                np.bincount(row_indices, term[lookup_indices], len(batch)).astype(float)
                for term in terms
            ]
            rare_keys = make_list_array(
                keys.take(codes[is_rare]), segment_sums(is_rare, counts)
            )
            columns = [batch["doc_id"], batch["held_out"], counts, rare_keys, *sums]
            yield pa.record_batch(
                columns, ["doc_id", "held_out", "n_words", "rare", *_SUM_COLUMNS]
            )

    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    common_sums = texts.mapInArrow(
        sum_batches,
        f"doc_id long, held_out boolean, n_words long, rare array<binary>, {sum_fields}",
    )
    return common_sums.withColumn("row", F.monotonically_increasing_id())


def _keys(words: pa.Array) -> pa.Array:
    is_long = pc.greater_equal(pc.binary_length(words), _KEY_BYTES)
    digests = [
        hashlib.sha256(word).digest() for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
