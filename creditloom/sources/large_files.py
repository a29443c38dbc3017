"""Read raw CSV and JSON files of any size into file tables.

A file is normally one row, parsed by a single task. A file larger than ``spark.creditloom.maxWholeFileBytes``
is split into many small documents instead, which the same parsers process in parallel across the cluster. Its
records and status are the same either way.

- CSV is streamed through Spark's built-in reader, which handles multiline quoted fields.
- Flat JSON, where every record ends at its first closing brace, is read in splits.
- Any other valid JSON is also read in splits, using ``nested_json`` to find record boundaries.
- JSON that is invalid before its last record, or ends with a brace, is loaded by a single task to determine the
  rejection reason. If such a file exceeds Spark's 2 GB limit, the job fails with an error naming the file.
"""

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.csv_files import (
    HEADER_NAMES,
    audit_application_files,
    leaves_quote_open,
)
from creditloom.sources.files import (
    STATUS_OK,
    get_file_sizes,
    read_files,
    read_nonempty_files,
)
from creditloom.sources.json_files import audit_json_files, split_documents
from creditloom.sources.nested_json import record_runs
from creditloom.sources.scratch import scratch_table

MAX_WHOLE_BYTES_SETTING = "spark.creditloom.maxWholeFileBytes"
DEFAULT_MAX_WHOLE_BYTES = 32 * 2**20

# Puts a JSON parser in the same state as after any record in a list of lists, so it can replace all preceding text.
_RECORD_PREFIX = "[[{}"

_CSV_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_BLANK_LINE_PATTERN = "^\N{BYTE ORDER MARK}?\r?\\z"
_LINES_PER_DOCUMENT = 1000


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files at a path, directory or glob. Large accepted files yield one row per record or run of records."""
    is_large = _is_large_file(spark)
    chunks = _read_chunks(spark, path, "}", is_large)
    if chunks.isEmpty():
        return read_files(spark, path)

    # Parsing non-record chunks is slow, so detect nested files first: most of their chunks do not start like a record.
    non_record_counts = (
        chunks.filter(~F.col("piece").rlike(r"^[\s\[\],]*+\{"))
        .groupBy("file_id")
        .count()
    )
    is_nested = _is_in_files(non_record_counts.filter("count > 1"))
    flat_docs, split_audit = _split_json(
        _read_chunks(spark, path, "}", is_large & ~is_nested)
    )
    files = read_files(spark, path, ~is_large).unionByName(flat_docs)
    is_unsplit = is_large & ~_is_in_files(split_audit.filter("is_cut"))
    if (remaining_chunks := _read_chunks(spark, path, "}", is_unsplit)).isEmpty():
        return files
    nested_docs, split_audit = _split_nested_json(
        remaining_chunks, get_file_sizes(spark, path)
    )
    fallback_docs = split_documents(
        read_nonempty_files(
            spark, path, is_unsplit & ~_is_in_files(split_audit.filter("is_cut"))
        )
    )
    return files.unionByName(nested_docs).unionByName(
        fallback_docs, allowMissingColumns=True
    )


def read_application_files(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read CSV files at a path, directory or glob. Large accepted files yield one row per thousand lines.

    A field with an unclosed quote is read as is in a small file, but can fail the job in a large file.
    With ``strict``, it always either fails the job or marks the file as ``malformed``.
    """
    is_large = F.lit(True) if strict else _is_large_file(spark)
    lines = _read_chunks(spark, path, "\n", is_large)
    if lines.isEmpty():
        return read_files(spark, path)

    files = scratch_table(_inspect_csv_files(lines), "large-files")
    is_malformed = F.expr("is_text AND ends_open AND quotes % 2 = 1") & strict
    is_chunkable = F.expr(
        "is_text AND NOT ends_open AND first_line IS NOT NULL"
    ) & ~leaves_quote_open(F.col("first_line"))
    by_header = (
        files.filter(is_chunkable & (F.col("status") == STATUS_OK))
        .groupBy("first_line")
        .agg(F.collect_list("file_id"))
    )
    file_tables = [
        read_files(
            spark,
            path,
            ~is_large | _is_in_files(files.filter(~is_chunkable & ~is_malformed)),
        ),
        files.filter(is_malformed).selectExpr("file_id", "'malformed' AS fault"),
        files.filter(is_chunkable & (F.col("status") != STATUS_OK)).selectExpr(
            "file_id", "first_line AS body"
        ),
        *(
            _read_csv_in_chunks(spark, header, file_ids)
            for header, file_ids in by_header.collect()
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), file_tables
    )


def _is_large_file(spark: SparkSession) -> Column:
    return F.col("_metadata.file_size") > int(
        spark.conf.get(MAX_WHOLE_BYTES_SETTING, str(DEFAULT_MAX_WHOLE_BYTES))
    )


def _is_in_files(files: DataFrame) -> Column:
    """Build a file-pruning predicate. Collecting the paths is safe, as the driver already listed them for the scan."""
    return F.col("_metadata.file_path").isin(
        [row.file_id for row in files.select("file_id").collect()]
    )


def _read_chunks(
    spark: SparkSession, path: str, separator: str, file_filter: Column
) -> DataFrame:
    """Read files in splits, one row per separator-delimited chunk. ``piece`` is null if it is not valid UTF-8."""
    return (
        spark.read.text(path, lineSep=separator)
        .filter(file_filter)
        .selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_size",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position",
            "try_validate_utf8(value) AS piece",
        )
    )


def _split_json(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flat JSON files into small documents, and return them with a per-file audit.

    Every chunk but the last must add exactly one record. The last chunk then determines the file's status.
    """
    is_opening = F.col("piece").rlike(r"^\s*\[")
    wrapped_chunk = F.concat(
        F.when(is_opening, "").otherwise(_RECORD_PREFIX), "piece", F.lit("}]]")
    )
    chunk_audit = audit_json_files(chunks.withColumn("body", wrapped_chunk))

    first_pos = F.min("position")
    last_pos = F.max("position")
    opens_once = F.max(F.when(is_opening, F.col("position"))) == first_pos
    is_prefix_valid = (
        F.coalesce(
            F.min(F.when(F.col("status") != STATUS_OK, F.col("position"))), last_pos
        )
        == last_pos
    )
    is_fully_read = _bytes_read() == F.max("file_size")
    file_tails = chunk_audit.groupBy("file_id").agg(
        (opens_once & is_prefix_valid & is_fully_read & (first_pos < last_pos))
        .eqNullSafe(True)
        .alias("is_cut"),
        F.concat(F.lit(_RECORD_PREFIX), F.max_by("piece", "position")).alias("ending"),
    )
    file_audit = scratch_table(
        audit_json_files(file_tails.withColumn("body", F.col("ending"))), "large-files"
    )

    split_files = file_audit.filter("is_cut")
    is_accepted = F.col("status") == STATUS_OK
    records = chunks.join(
        split_files.filter(is_accepted).select("file_id"), "file_id"
    ).filter("contains(piece, '{')")
    documents = records.selectExpr(
        "file_id", "'[[' || substr(piece, instr(piece, '{')) || '}]]' AS body"
    )
    return (
        documents.unionByName(
            split_files.filter(~is_accepted).selectExpr("file_id", "ending AS body")
        ),
        file_audit,
    )


def _split_nested_json(
    chunks: DataFrame, file_sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split nested JSON files into small documents, and return them with a per-file audit.

    Every run but the last must add only complete records. The last run then determines the file's status.
    """
    runs = record_runs(chunks.withColumn("split", F.col("position.file_block_start")))
    position = F.col("position")
    is_accepted = F.col("status") == STATUS_OK
    prefixed_text = F.concat(
        F.when(F.col("is_first"), "").otherwise(_RECORD_PREFIX), "text"
    )
    run_audit = audit_json_files(
        runs.withColumn("body", F.concat(prefixed_text, F.lit("]]")))
    )
    file_tails = run_audit.groupBy("file_id").agg(
        (
            F.coalesce(F.min(F.when(~is_accepted, position)), F.max(position))
            == F.max(position)
        ).alias("all_fit"),
        F.sum(F.octet_length("text")).alias("bytes_read"),
        F.max_by(prefixed_text, position).alias("ending"),
    )
    tails_with_sizes = file_tails.join(file_sizes, "file_id").withColumn(
        "is_cut", F.expr("all_fit AND bytes_read = bytes")
    )
    file_audit = scratch_table(
        audit_json_files(tails_with_sizes.withColumn("body", F.col("ending"))),
        "large-files",
    )

    split_files = file_audit.filter("is_cut")
    accepted_ids = F.broadcast(
        split_files.filter(is_accepted).select("file_id")
    )  # Only one row per large file
    records = runs.join(accepted_ids, "file_id").filter("contains(text, '{')")
    documents = records.selectExpr(
        "file_id", "'[[' || substr(text, instr(text, '{')) || ']]' AS body"
    )
    status_docs = split_files.select(
        "file_id", F.when(is_accepted, "[]").otherwise(F.col("ending")).alias("body")
    )
    return documents.unionByName(status_docs), file_audit


def _inspect_csv_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``first_line``, header ``status`` and quote checks.

    ``ends_open`` is true if the last line with an odd number of quotes leaves a quote unclosed.
    """
    line = F.col("piece")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    files = lines.groupBy("file_id").agg(
        (F.every(line.isNotNull()) & (_bytes_read() <= F.max("file_size"))).alias(
            "is_text"
        ),
        F.min_by(
            line, F.when(~line.rlike(_BLANK_LINE_PATTERN), F.col("position"))
        ).alias("first_line"),
        leaves_quote_open(
            F.max_by(line, F.when(quote_count % 2 == 1, F.col("position")))
        ).alias("ends_open"),
        F.sum(quote_count).alias("quotes"),
    )
    return audit_application_files(files.withColumn("body", F.col("first_line")))


def _read_csv_in_chunks(
    spark: SparkSession, header: str, file_ids: list[str]
) -> DataFrame:
    """Read the known columns of files that share a header, and regroup the rows into small CSV documents."""
    (header_names,) = csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")])
    fields = [f"_{index}" for index in range(len(header_names))]
    # With an extra column that is never read, Spark accepts rows with any number of fields without error.
    schema = ", ".join(f"{field} string" for field in (*fields, "_surplus"))
    rows = spark.read.csv(list(map(_to_literal_glob, file_ids)), schema, **_CSV_OPTIONS)

    def get_field_value(index: int) -> Column:
        is_last = F.coalesce(F.lit(None), *fields[index + 1 :]).isNull()
        return F.when(is_last, F.regexp_replace(fields[index], r"\r\z", "")).otherwise(
            F.col(fields[index])
        )

    known_cols = {
        name: get_field_value(header_names.index(name))
        for name in HEADER_NAMES.values()
        if name in header_names
    }
    unquoted_values = F.array(
        *(F.translate(col, '\N{BYTE ORDER MARK}"', "") for col in known_cols.values())
    )
    quoted_values = F.array(
        *(
            F.concat(F.lit('"'), F.regexp_replace(col, '"', '""'), F.lit('"'))
            for col in known_cols.values()
        )
    )
    is_blank = (
        F.col(fields[0]).rlike(_BLANK_LINE_PATTERN).eqNullSafe(True)
        & F.coalesce(*fields[1:]).isNull()
    )

    # Lines that match the header are grouped into one document, where the first serves as the header.
    is_header = unquoted_values == F.lit(list(known_cols))
    output_header = F.lit(",".join(known_cols))
    lines = rows.filter(~is_blank).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.when(
            ~is_header,
            F.expr(f"monotonically_increasing_id() div {_LINES_PER_DOCUMENT}"),
        ).alias("document"),
        F.when(is_header, output_header)
        .otherwise(F.array_join(quoted_values, ",", ""))
        .alias("line"),
    )
    body = F.concat_ws(
        "\n",
        F.when(F.col("document").isNotNull(), output_header),
        F.collect_list("line"),
    )
    return lines.groupBy("file_id", "document").agg(body.alias("body")).drop("document")


def _to_literal_glob(file_id: str) -> str:
    """Decode a file URI and escape its glob characters so that it matches only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(file_id))


def _bytes_read() -> Column:
    """Sum the byte lengths of a file's chunks and the separators between them."""
    return F.sum(F.octet_length("piece") + 1) - 1
