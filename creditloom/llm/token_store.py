"""Parquet storage for token ids, laid out for predicate pushdown and column pruning.

A store is a directory with two tables::

    tokens     one file per shard, sorted by doc_id: doc_id, shard, offset, n_tokens, token_ids
    manifest   one row per shard: document and token counts, and shard_start, the token count of all earlier shards

The ids are stored in a list column with small pages. Parquet's page index records each page's ``doc_id`` and
``offset`` range, so reads filtered by document or position skip the other pages, and reads that omit
``token_ids`` decode no ids. The manifest is written last, and a store without one cannot be opened.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import get_list_lengths, make_list_array, lengths_to_offsets
from creditloom.llm.tokenizing import LibraryEncoder
from creditloom.llm.workspace import prepare_python_tasks
from creditloom.sources.sinks import write_table
from creditloom.validation import require_columns

_TOKEN_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and size settings for the token files.

    Attributes:
        encoding: ``dictionary`` bit-packs each id into the fewest bits needed for the distinct ids in use. ``delta``
            stores differences, so a page can be decoded without the row group's dictionary.
        row_group_bytes: Size of a row group, the unit of read parallelism and the most a writer buffers.
        page_bytes: Size of a page, the unit of data skipping. A page holds at most ``page_rows`` documents.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be dictionary or delta, got {self.encoding}"
            )

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options. Parquet v2 delta-encodes integers that are not dictionary-encoded."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much to estimate page sizes 100 rows ahead.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenStore:
    """A persisted token store. Reads return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the global position of a row's first token in the store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.manifest = spark.read.parquet(f"{path}/manifest")
        self._tokens = spark.read.schema(_TOKEN_SCHEMA).parquet(f"{path}/tokens")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_json: str,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize each ``text`` without truncation, append ``end_id``, and write a new store. Other columns are ignored.

        A null or empty text is stored as ``end_id`` alone. Rows with a duplicate ``doc_id`` are all kept, ordered by
        text, and rows with a null ``doc_id`` sort last. An empty input produces an empty store. There are at most as
        many shards as shuffle partitions. Texts are sorted before tokenization to avoid shuffling token ids.
        """
        require_columns(docs, ["doc_id", "text"])
        spark = docs.sparkSession
        broadcast_encoder = LibraryEncoder(tokenizer_json).share(spark)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in batches:
                ids = broadcast_encoder.value.encode(batch["text"])
                counts = get_list_lengths(ids).astype(np.int64) + 1
                terminated_ids = np.insert(
                    ids.flatten().to_numpy(), np.cumsum(counts - 1), end_id
                )
                shard_ids = np.full(
                    len(batch), TaskContext.get().partitionId(), np.int32
                )
                columns = [
                    batch["doc_id"],
                    shard_ids,
                    tokens_written + lengths_to_offsets(counts)[:-1],
                    counts,
                    make_list_array(terminated_ids, counts),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens", "token_ids"]
                )
                tokens_written += len(terminated_ids)

        sort_order = F.asc_nulls_last("doc_id")
        shards = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
            sort_order
        )
        encoded = shards.sortWithinPartitions(sort_order, "text").mapInArrow(
            encode_shard, _TOKEN_SCHEMA
        )
        encoded.write.options(**layout.options()).parquet(f"{path}/tokens")
        write_table(
            _build_manifest(spark.read.schema(_TOKEN_SCHEMA).parquet(f"{path}/tokens")),
            f"{path}/manifest",
        )
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return all documents. Filters on ``doc_id`` and column selections are pushed down to the Parquet scan."""
        return self._placed(self._tokens)

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens at global positions ``[start, end)``, as one slice per overlapping document."""
        overlapping_shards = self.manifest.filter(
            f"shard_start < {end} AND shard_start + n_tokens > {start} AND {start} < {end}"
        )
        shard_info = F.struct("shard", "shard_start", "longest")
        first, last = overlapping_shards.agg(
            F.min(shard_info), F.max(shard_info)
        ).first()
        if first is None:
            return self.documents().limit(0)

        # Filter on the stored columns so that the predicates can be pushed down to the page index.
        start_predicate = f"shard > {first.shard} OR offset > {start - first.shard_start - first.longest}"
        end_predicate = f"shard < {last.shard} OR offset < {end - last.shard_start}"
        candidates = self._tokens.filter(
            f"shard BETWEEN {first.shard} AND {last.shard} AND ({start_predicate}) AND ({end_predicate})"
        )
        lower = f"greatest(start, {start})"
        upper = f"least(start + n_tokens, {end})"
        return (
            self._placed(candidates)
            .filter(f"{lower} < {upper}")
            .withColumns(
                {
                    "start": F.expr(lower),
                    "n_tokens": F.expr(f"{upper} - {lower}"),
                    "token_ids": F.expr(
                        f"slice(token_ids, int({lower} - start) + 1, int({upper} - {lower}))"
                    ),
                }
            )
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        joined = tokens.join(
            F.broadcast(self.manifest.select("shard", "shard_start")), "shard"
        )  # Safe to broadcast: one row per shard
        return joined.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "token_ids"
        )


def ids_crc32(spark: SparkSession, ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a list of ids, serialized as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(get_list_lengths(id_lists)).tolist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    prepare_python_tasks(spark)
    return F.arrow_udf(compute_checksums, "long")(ids)


def _build_manifest(tokens: DataFrame) -> DataFrame:
    shard_stats = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
    return shard_stats.withColumn(
        "shard_start",
        F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"),
    )
