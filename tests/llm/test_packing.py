import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from creditloom.llm.packing import (
    PackingConfig,
    pack_documents,
    pack_lengths,
    build_packed_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    apply_random_edits,
    random_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, version long, source string, cluster long, n_tokens long"
)


def _make_token_count_rows(count: int) -> list[tuple]:
    """Generate skewed rows in which one source and one cluster each account for about a third of the data."""
    rng = random.Random(14)
    sources = ["hot", "hot", "a", "b", "c", None]
    return [
        (n, 0, rng.choice(sources), rng.choice([0, n % 40, None]), rng.randint(1, 150))
        for n in range(count)
    ]


def _can_add_piece(pieces: list, piece, packing: PackingConfig) -> bool:
    same_source_count = sum(
        piece.source is not None and other.source == piece.source for other in pieces
    )
    has_duplicate = any(
        piece.cluster is not None and other.cluster == piece.cluster for other in pieces
    )
    has_capacity = (
        sum(other.n_tokens for other in pieces) + piece.n_tokens <= packing.capacity
    )
    return (
        has_capacity
        and not has_duplicate
        and (packing.per_source is None or same_source_count < packing.per_source)
    )


@pytest.mark.parametrize("per_source", [1, 2, None])
def test_assigns_each_piece_to_best_fit_eligible_bin(spark, per_source):
    packing = PackingConfig(100, per_source)
    bins = defaultdict(list)
    placements = pack_lengths(
        table(spark, TOKEN_COUNTS_SCHEMA, _make_token_count_rows(500)), packing
    ).collect()
    for piece in sorted(
        placements, key=lambda piece: (-piece.n_tokens, piece.doc_id, piece.token_start)
    ):
        bin_loads = [
            sum(other.n_tokens for other in pieces)
            for pieces in bins.values()
            if _can_add_piece(pieces, piece, packing)
        ]
        assert _can_add_piece(bins[piece.bin_id], piece, packing)
        assert (
            piece.bin_offset
            == sum(other.n_tokens for other in bins[piece.bin_id])
            == max(bin_loads, default=0)
        )
        bins[piece.bin_id].append(piece)


def test_sharded_packing_places_each_token_once_regardless_of_partitioning(spark):
    rows = _make_token_count_rows(2000)
    packing = PackingConfig(100, shard_pieces=300)
    invalid_rows = [(None, 0, "a", 1, 5), (-1, 0, "a", 1, 0), (-2, 0, "a", 1, None)]
    placements = pack_lengths(
        table(spark, TOKEN_COUNTS_SCHEMA, rows), packing
    ).collect()
    expected = [
        (row[0], start, min(100, row[4] - start))
        for row in rows
        for start in range(0, row[4], 100)
    ]
    assert (
        sorted(
            (piece.doc_id, piece.token_start, piece.n_tokens) for piece in placements
        )
        == expected
    )
    assert max(Counter(piece.bin_id >> 32 for piece in placements).values()) < 400

    dirty_df = with_conflicting_columns(
        table(spark, TOKEN_COUNTS_SCHEMA, rows[::-1] + rows[:50] + invalid_rows),
        "shard",
        "bin_id",
    )
    assert_same_rows(pack_lengths(dirty_df.repartition(3), packing), placements)


def test_sequences_preserve_all_tokens_and_separate_duplicates(
    spark, definition, library_ids
):
    rng = random.Random(15)
    texts = [
        *EDGE_CASE_TEXTS,
        "twin",
        "twin",
        random_text(rng, 20_000),
        *(random_text(rng, rng.randint(1, 40)) for _ in range(40)),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows + rows[-3:]),
        "cluster",
        "ids",
    )
    placements_df = pack_documents(docs, definition, PackingConfig(64))
    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(
            docs, placements_df, definition, 1, 64
        ).collect()
    }

    tokens_by_doc = defaultdict(list)
    for piece in placements_df.orderBy("token_start").collect():
        sequence = sequences[piece.bin_id]
        assert (
            sequence.doc_ids[sequence.offsets.index(piece.bin_offset)] == piece.doc_id
        )
        tokens_by_doc[piece.doc_id] += sequence.token_ids[piece.bin_offset :][
            : piece.n_tokens
        ]
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    for sequence in sequences.values():
        assert (
            len(sequence.token_ids) <= 64
            and [texts[doc_id] for doc_id in sequence.doc_ids].count("twin") < 2
        )


def test_separates_near_duplicates_with_high_bin_utilisation(spark, definition):
    rng = random.Random(32)
    originals = [random_text(rng, rng.randint(5, 90)) for _ in range(40)]
    texts = dict(
        enumerate(
            apply_random_edits(rng, text, rng.randint(0, 1))
            for text in originals
            for _ in range(8)
        )
    )
    docs = table(
        spark,
        "doc_id long, text string, source string",
        [(*row, None) for row in texts.items()],
    )
    placements = pack_documents(docs, definition).collect()
    bin_by_doc = {piece.doc_id: piece.bin_id for piece in placements}
    similar_pairs = brute_force_similar_pairs(
        {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    )
    assert sum(texts[left] != texts[right] for left, right in similar_pairs) > 100
    assert all(bin_by_doc[left] != bin_by_doc[right] for left, right in similar_pairs)
    assert sum(piece.n_tokens for piece in placements) > 0.8 * 2048 * len(
        set(bin_by_doc.values())
    )

    custom_cluster_placements = pack_documents(
        docs, definition, cluster=docs.doc_id % 2
    ).collect()
    assert len(
        {(piece.bin_id, piece.doc_id % 2) for piece in custom_cluster_placements}
    ) == len(texts)


def test_building_sequences_fails_on_mismatched_text_or_capacity(spark, definition):
    docs = table(
        spark,
        "doc_id long, text string, source string",
        [(7, random_text(random.Random(16), 80), None)],
    )
    placements_df = pack_documents(docs, definition, PackingConfig(64))
    for input_df, capacity in (
        (docs, 32),
        (docs.selectExpr("doc_id", "reverse(text) AS text"), 64),
    ):
        with pytest.raises(SparkRuntimeException, match="document 7"):
            build_packed_sequences(
                input_df, placements_df, definition, 1, capacity
            ).collect()


def test_empty_input_produces_no_bins(spark, definition):
    assert pack_documents(
        table(spark, "doc_id long, text string, source string", []), definition
    ).isEmpty()
