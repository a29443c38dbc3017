"""Helpers for starting checkpointed streaming queries that can be stopped and resumed.

Duplicates are dropped no matter how late they arrive, so no stream has a watermark and state grows with
the number of distinct rows. The state holds one digest per row, is evenly distributed regardless of data
skew, and is stored on disk by RocksDB.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.functions.amounts import nullify_non_finite_amounts
from creditloom.operators.upserts import UpsertTable

# Compact the changes into a snapshot at this interval to keep summary table reads fast.
BATCHES_PER_COMPACTION = 100

# Applied to each streaming query unless already set on the session.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit the first occurrence of each distinct row. This is the streaming equivalent of ``distinct_rows``."""

    # Streaming dropDuplicates does no partial aggregation before its shuffle, so all copies of a heavily
    # duplicated row would go to one task. Deduplicate each Arrow batch map-side first to limit that skew.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["_digest"].unique(), batch["_digest"]))

    hashed_df = nullify_non_finite_amounts(stream_df).withColumn(
        "_digest", F.expr("unhex(sha2(to_json(struct(*)), 256))")
    )
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def append_to_folder(
    rows: DataFrame, output_path: str, every: str | None, *partition_by: str
) -> StreamingQuery:
    """Append each row exactly once to Parquet files in ``get_table_path(output_path)``."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", get_table_path(output_path))
        .partitionBy(*partition_by)
    )
    return _start_query(rows, writer, output_path, every)


def upsert_into_table(
    agg_df: DataFrame, table: UpsertTable, output_path: str, every: str | None
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregate into ``table``.

    Rows hold full totals rather than increments, so replaying a batch after a restart is idempotent.
    The table's versions are listed only at query start and around a compaction.
    """
    latest_version = None

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest_version
        latest_version = table.upsert(batch_df, after=latest_version)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            table.compact()
            latest_version = None

    return _start_query(
        agg_df,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_path,
        every,
    )


def get_table_path(output_path: str) -> str:
    """Return the path of a stream's output table. Offsets and state are in the sibling ``checkpoint`` directory."""
    return f"{output_path}/table"


def _start_query(
    stream_df: DataFrame, writer: DataStreamWriter, output_path: str, every: str | None
) -> StreamingQuery:
    """Start the query with a trigger interval such as ``"1 minute"``. Without one, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    conf = stream_df.sparkSession.conf
    defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    # A query copies the session config when it starts, so the config can be restored immediately.
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        return (
            writer.option("checkpointLocation", f"{output_path}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in defaults:
            conf.unset(key)
