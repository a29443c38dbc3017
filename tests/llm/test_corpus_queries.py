"""Tests for the predefined corpus queries, run on the supplied tables with production settings."""

import hashlib
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate, groupby

import duckdb
import pytest
from tokenizers import Tokenizer

from creditloom.llm import queries
from creditloom.llm.lattice import read_lattice
from tests.llm.corpus import documents, reference_repeated_spans, remove_spans
from tests.llm.test_chat import rendered
from tests.llm.test_credentials import reference_strong_matches
from tests.llm.test_likelihood import reference_scores, fit_reference_lattice
from tests.support import assert_same_rows, collect_by_key, pairwise_auc, table


def _sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def ask(folder):
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings", "conversations"):
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(ask):
    return dict(ask("SELECT doc_id, text FROM documents ORDER BY doc_id"))


@pytest.fixture(scope="module")
def ids(texts, library_ids):
    return {doc_id: library_ids(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.duplicate_groups, queries.DUPLICATE_GROUPS_SQL),
        (queries.embedding_neighbours, queries.EMBEDDING_NEIGHBOURS_SQL),
        (queries.embedding_top_scores, queries.EMBEDDING_TOP_SCORES_SQL),
    ],
    ids=["duplicate_groups", "embedding_neighbours", "embedding_top_scores"],
)
def test_query_matches_reference_sql(spark, folder, ask, query, statement):
    assert_same_rows(query(spark, folder), ask(statement))


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, folder, ask, texts, tmp_path
):
    scores = collect_by_key(queries.quality_scores(spark, folder), "doc_id")
    assert set(scores) == set(texts)
    for doc_id, row in scores.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and row.predicted == (row.score >= 0.7)
    held_out = [
        (scores[doc_id], label)
        for doc_id, label, _ in ask("FROM labels")
        if scores[doc_id].held_out
    ]
    assert sum(row.predicted == label for row, label in held_out) >= 0.95 * len(
        held_out
    )
    assert (
        pairwise_auc(
            [row.score for row, _ in held_out], [label for _, label in held_out]
        )
        > 0.9
    )

    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flipped_labels = [
        (doc_id, label ^ scores[doc_id].held_out)
        for doc_id, label, _ in ask("FROM labels")
    ]
    table(spark, "doc_id long, quality int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores.values())


def test_token_round_trip_digests_match_tokenizers_library(
    spark, folder, definition, ids
):
    tokenizer = Tokenizer.from_str(definition)
    expected = [
        (
            doc_id,
            len(tokens),
            _sha256(" ".join(map(str, tokens))),
            _sha256(tokenizer.decode(tokens, skip_special_tokens=False)),
        )
        for doc_id, tokens in ids.items()
    ]
    assert_same_rows(queries.token_round_trip(spark, folder), expected)


def test_credential_report_counts_and_lists_strong_matches(spark, folder, texts):
    report = collect_by_key(queries.credential_report(spark, folder), "doc_id")
    assert set(report) == set(texts) and any(row.spans for row in report.values())
    for doc_id, row in report.items():
        matches = reference_strong_matches(texts[doc_id], group=0)
        counts = Counter(match[0] for match in matches)
        spans = ",".join(":".join(map(str, match)) for match in matches)
        assert row[1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            _sha256(spans),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("linked_")
            )
            == spans
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    # These secrets are fake test data.
    rows = [(1, "😀 Token = '0123456789abcdef'"), (2, "passwd=too-short"), (3, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:27,hex:11:27"
    expected = [
        (1, 1, 0, 1, _sha256(spans), spans),
        *((doc_id, 0, 0, 0, _sha256(""), "") for doc_id in (2, 3)),
    ]
    assert_same_rows(queries.credential_report(spark, str(tmp_path)), expected)


def test_stored_tokens_are_contiguous(spark, folder, ids):
    counts = [len(tokens) + 1 for tokens in ids.values()]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(tokens) + 1}I", *tokens, 1))
        for tokens in ids.values()
    ]
    assert_same_rows(
        queries.stored_tokens(spark, folder),
        zip(ids, accumulate(counts, initial=0), counts, checksums),
    )


def test_sequence_placements_pack_all_tokens_densely_without_conflicts(
    spark, folder, ask, ids
):
    tokens_per_doc = Counter()
    tokens_per_bin = Counter()
    placements = queries.sequence_placements(spark, folder).collect()
    components = {
        doc_id: component for doc_id, _, component in ask(queries.DUPLICATE_GROUPS_SQL)
    }
    for group_by_doc in (components, dict(ask("SELECT doc_id, source FROM documents"))):
        assert len(
            {
                (placement.bin_id, group_by_doc[placement.doc_id])
                for placement in placements
            }
        ) == len(placements)
    for placement in placements:
        tokens_per_doc[placement.doc_id] += placement.n_tokens
        tokens_per_bin[placement.bin_id] += placement.n_tokens
    assert tokens_per_doc == {doc_id: len(tokens) + 1 for doc_id, tokens in ids.items()}
    assert max(
        tokens_per_bin.values()
    ) <= 2048 and tokens_per_bin.total() > 0.98 * 2048 * len(tokens_per_bin)


def test_repeat_removal_matches_brute_force_reference(spark, folder, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), reference_repeated_spans(list(texts.items()))
    ):
        num_bytes = len(text.encode())
        deduplicated = remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(deduplicated),
                len(spans),
                _sha256(deduplicated),
            )
        )
    assert_same_rows(queries.repeat_removal(spark, folder), expected)


def test_training_chats_exclude_duplicates_and_prefixes(spark, folder, ask):
    messages = ask(
        "SELECT conv_id, role, text FROM conversations ORDER BY conv_id DESC, turn"
    )
    conversations = groupby(messages, lambda row: row[0])
    min_ids = {
        rendered(row[1:] for row in rows): conv_id for conv_id, rows in conversations
    }
    expected = [
        (conv_id, text)
        for text, conv_id in min_ids.items()
        if sum(other.startswith(text) for other in min_ids) == 1
    ]
    assert_same_rows(
        queries.training_chats(spark, folder).select("conv_id", "text"), expected
    )


def test_likelihoods_match_per_document_reference_scores(spark, folder, texts):
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    lattice = fit_reference_lattice(
        read_lattice(spark, queries.SENTENCEPIECE_MODEL_FILE),
        train_texts.values(),
        queries.PIECE_EM_ROUNDS,
    )
    reference_rows = reference_scores(
        list(texts.items()), lattice, lambda doc_id: doc_id in train_texts
    )
    expected = [
        (*fields, blended_score, blended_score, spelling_score)
        for *fields, spelling_score, blended_score in reference_rows
    ]
    assert_same_rows(queries.document_likelihoods(spark, folder), expected)


def test_held_out_scores_are_comparable_to_baseline(spark, tmp_path):
    # The language is synthetic. A fifth of its words are long, and most of those occur only once.
    rng = random.Random(25)
    syllables = ["qu", "zo", "ky", "vé", "xa", "ju"]
    lengths = [1, 1, 2, 2, 5] * 12
    rows = [
        (doc_id, " ".join("".join(rng.choices(syllables, k=k)) for k in lengths))
        for doc_id in range(200)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = (
        queries.document_likelihoods(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert len(held_out) > 20 and all(row.n_known < row.n_tokens for row in held_out)
    assert all(1.5 * row.base_score < row.score < 0 for row in held_out)
