import json
import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from creditloom.llm import bpe
from creditloom.llm.token_store import StorageLayout, TokenStore, ids_crc32
from creditloom.llm.tokenizing import LibraryEncoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, table

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\u0301",
    "e",
    "É",
    "ΟΣ",
    "İ",
    "'s",
    "'",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "12",
    "²",
    "aaaaaaa",
    "a" * 70,
    "😀",
    ".",
    ",",
]
EDGE_CASE_FRAGMENTS += ["\ud55c", "\u1112", "\u1161", "\u0344", "\u0958", "\u0323"]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=14
    ).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def any_definition(request, spark):
    return read_tokenizer(spark, request.param)


@pytest.mark.parametrize("kind", [bpe.RankArrayEncoder, LibraryEncoder])
def test_chunked_encoding_with_small_cache_matches_reference_tokenizer(
    any_definition, kind
):
    tokenizer = Tokenizer.from_str(any_definition)
    encoder = kind(any_definition, memo_bytes=5000)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_reference()


def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    spark, any_definition
):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        random_text(rng, 100_000),
        "".join(rng.choices("thean", k=200_000)),
        "a" * 100_001,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    tokenizer = Tokenizer.from_str(any_definition)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]

    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows), "token_ids", "decoded"),
        any_definition,
    )
    expected = [
        (*row, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, expected_ids)
    ]
    assert collect_rows(bpe.decode(encoded_df, any_definition)) == expected
    assert bpe.decode(
        bpe.encode(documents(spark, []), any_definition), any_definition
    ).isEmpty()


def test_decode_skips_null_and_out_of_range_ids(spark, any_definition):
    token_ids_df = table(
        spark, "token_ids array<int>", [(None,), ([],), ([None, -1, 127, 10**6, 500],)]
    )
    expected_text = Tokenizer.from_str(any_definition).decode([127, 500])
    assert collect_rows(bpe.decode(token_ids_df, any_definition).select("decoded")) == [
        ("",),
        ("",),
        (expected_text,),
    ]


@pytest.mark.parametrize(
    "change", [{"pre_tokenizer": None}, {"normalizer": {"type": "Strip"}}]
)
def test_rejects_tokenizer_that_operates_across_word_boundaries(definition, change):
    with pytest.raises(ValueError, match="not supported"):
        LibraryEncoder(json.dumps(json.loads(definition) | change))


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_store_round_trips_token_ids_in_order(
    spark, definition, library_ids, tmp_path, many_slices, encoding
):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 50_000),
        *(random_text(rng, rng.randint(1, 300)) for _ in range(400)),
    ]
    rows = [
        *enumerate(texts, start=-5),
        (900, "a"),
        (900, "b"),
        (900, "b"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "shard", "token_ids", "start"
    )
    layout = StorageLayout(encoding, row_group_bytes=16_000, page_bytes=2000)
    TokenStore.write(docs, str(tmp_path), definition, 1, layout)

    store = TokenStore(spark, str(tmp_path))
    expected_ids = [[*library_ids(text), 1] for _, text in rows]
    starts = [0, *accumulate(map(len, expected_ids))]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in expected_ids]
    stored_df = (
        store.documents()
        .withColumn("crc", ids_crc32(spark, "token_ids"))
        .orderBy("start")
    )
    assert collect_rows(stored_df) == list(
        zip(
            (doc_id for doc_id, _ in rows),
            starts,
            map(len, expected_ids),
            expected_ids,
            checksums,
        )
    )

    token_stream = [token for ids in expected_ids for token in ids]
    for start, end in [
        (0, 3),
        (5000, 5010),
        (starts[20], starts[300] + 1),
        (starts[-1] - 2, starts[-1] + 9),
        (7, 7),
    ]:
        range_rows = collect_rows(store.token_range(start, end).orderBy("start"))
        assert [token for row in range_rows for token in row[3]] == token_stream[
            start:end
        ]
        assert all(
            token_stream[offset : offset + count] == tokens
            for _, offset, count, tokens in range_rows
        )

    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    parquet_encoding = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        encoding
    ]
    column_chunks = [footer.row_group(0).column(4) for footer in footers]
    assert any(parquet_encoding in chunk.encodings for chunk in column_chunks) and all(
        chunk.has_offset_index for chunk in column_chunks
    )
    assert all(footer.row_group(0).column(0).has_column_index for footer in footers)


def test_metadata_query_pushes_down_filter_and_prunes_token_ids(
    spark, definition, tmp_path, capsys
):
    store = TokenStore.write(
        documents(spark, [(1, "a b"), (2, "c")]), str(tmp_path), definition, 1
    )
    metadata_df = store.documents().filter("doc_id = 2").drop("token_ids")
    metadata_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,2)" in plan and "token_ids" not in plan
    assert_same_rows(metadata_df, [(2, 3, 2)])


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, definition, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path), definition, 1)
    assert store.documents().isEmpty() and store.token_range(0, 9).isEmpty()
    with pytest.raises(AnalysisException):
        TokenStore.write(documents(spark, [(1, "a")]), str(tmp_path), definition, 1)
