"""Shared helpers for keying documents, joining results back to them and replacing spans of their text.

A document table has an integer ``doc_id`` and a ``text``. IDs are expected to be unique. In case they
are not, results that contain text offsets also carry ``version``, a hash of the text, so that they
are never applied to a different text with the same ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.validation import require_columns


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null ID, replacing null text with an empty string."""
    require_columns(docs, ["doc_id", "text"])
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def text_version() -> Column:
    """Return the content hash that distinguishes different texts with the same ID."""
    return F.xxhash64(text_or_empty()).alias("version")


def document_key() -> tuple[Column, Column]:
    """Return the non-null key columns ``doc_id`` and ``version``. A null ID falls back to the version."""
    return (
        F.coalesce(F.col("doc_id").cast("long"), text_version()).alias("doc_id"),
        text_version(),
    )


def attach_list_column(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left-join array column ``name`` from ``results``, defaulting to empty and replacing any column of that name."""
    lookup = results.select(
        F.struct("doc_id", "version", F.col(name).alias("items")).alias(name)
    )
    doc_id, version = document_key()
    join_condition = (doc_id == F.col(name)["doc_id"]) & (
        version == F.col(name)["version"]
    )
    return (
        docs.drop(name)
        .join(lookup, join_condition, "left")
        .withColumn(name, F.coalesce(F.col(name)["items"], F.array()))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``end``) spans within each group of ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_starts = spans.withColumn(
        "opening",
        F.when(prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")),
    )
    forward_filled = with_run_starts.withColumn(
        "start", F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return forward_filled.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def collect_span_lists(spans: DataFrame, name: str) -> DataFrame:
    """Collect the merged spans of each ``doc_id`` and ``version`` into a sorted array column ``name``."""
    keys = ["doc_id", "version"]
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merge_spans(spans, keys).groupBy(*keys).agg(sorted_spans.alias(name))


def replace_spans(
    text: Column, spans: Column, replacement: str = "", whole_characters: bool = False
) -> Column:
    """Return ``text`` as UTF-8 bytes, substituting ``replacement`` for each of the sorted, disjoint byte ``spans``.

    With ``whole_characters``, partially covered characters are also removed, so the result is valid UTF-8.
    """

    def align_to_char_boundary(
        content: Column, offset: Column, direction: int
    ) -> Column:
        """Return the nearest character boundary in ``direction``. A UTF-8 character has at most four bytes."""
        is_continuation = [
            F.substring(content, offset + direction * distance + 1, 1).between(
                b"\x80", b"\xbf"
            )
            for distance in range(3)
        ]
        return offset + direction * F.when(~is_continuation[0], 0).when(
            ~is_continuation[1], 1
        ).when(~is_continuation[2], 2).otherwise(3)

    def extract_segment(content: Column, start: Column, end: Column) -> Column:
        if whole_characters:
            start = align_to_char_boundary(content, start, 1)
            end = align_to_char_boundary(content, end, -1)
        return F.substring(content, start + 1, end - start).cast("string")

    def join_segments(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        return F.array_join(
            F.zip_with(
                starts, ends, lambda start, end: extract_segment(content, start, end)
            ),
            replacement,
        )

    # Bind the bytes to a lambda argument so they are read once per row; a column reference would be copied per span.
    return F.transform(F.array(text.cast("binary")), join_segments)[0].cast("binary")
