"""Parse and validate delivered JSON documents, each a list of lists of records.

A file's ``status`` is the first of these that applies:

* ``unreadable``: the body is null. If the file has a ``fault``, that is used as the status instead.
* ``malformed``: the body is not exactly one JSON document. Unquoted NaN and Infinity are allowed.
* ``wrong_shape``: the document is not a list of lists of objects.
* ``ok``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.amounts import nullify_non_finite_amounts
from creditloom.functions.names import quoted
from creditloom.sources.files import STATUS_OK, Ingested, missing_body_status
from creditloom.sources.scratch import checkpoint
from creditloom.validation import require_columns

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "error",
}

# Adjacent records are similar, so they compress better when shuffled in chunks than individually.
_RECORDS_PER_CHUNK = 256


def ingest_json_files(
    files: DataFrame, schema: StructType, strict: bool = False
) -> Ingested:
    """Parse JSON files into records and rejected files. In strict mode, raise if any file is rejected."""
    return Ingested.of(parse_json_files(files, schema), strict)


def parse_json_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Return parsed rows with the fields of ``schema``. ``files`` may be a streaming DataFrame.

    Unknown fields are ignored. Missing fields, non-finite amounts and values that cannot be cast
    to the column's type become null.
    """
    string_fields_ddl = ", ".join(f"{quoted(name)}: string" for name in schema.names)
    documents = _documents(files, f"struct<{string_fields_ddl}>")
    exploded = documents.withColumn(
        "record", F.expr("explode(coalesce(flatten(lists), array(null)))")
    )
    typed = exploded.select(
        *documents.drop("lists").columns,
        F.expr("record IS NOT NULL AS is_record"),
        *(
            F.expr(
                f"try_cast(record.{quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in schema
        ),
    )
    return nullify_non_finite_amounts(typed)


def audit_json_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``status`` and, if accepted, its list and record counts."""
    count_exprs = {
        "inner_lists": "array_size(lists)",
        "empty_lists": "array_size(filter(lists, inner_list -> array_size(inner_list) = 0))",
        "records": "array_size(flatten(lists))",
    }
    documents = _documents(files, "struct<>")
    return documents.withColumns(
        {name: F.expr(f"bigint({expr})") for name, expr in count_exprs.items()}
    ).drop("lists")


def split_documents(files: DataFrame) -> DataFrame:
    """Split files into one ``file_id`` and ``body`` row per record. A rejected file has a ``fault`` and no body.

    The task reading a file only validates it and extracts its records as text. The records are then
    repartitioned so that parsing is distributed across the cluster.
    """
    validated = _with_status(files, "struct<>").withColumn(
        "fault", F.nullif("status", F.lit(STATUS_OK))
    )
    records = F.when(
        F.isnull("fault"),
        F.flatten(F.from_json("body", "array<array<string>>", _JSON_OPTIONS)),
    )
    exploded = validated.select(
        "file_id", "fault", F.posexplode_outer(records).alias("place", "record")
    )
    repartitioned = exploded.repartition(
        "file_id", F.expr(f"place div {_RECORDS_PER_CHUNK}")
    )
    return repartitioned.selectExpr(
        "file_id",
        "fault",
        "IF(fault IS NULL, concat_ws('', '[[', record, ']]'), NULL) AS body",
    )


def profile_fields(files: DataFrame, expected_fields: Sequence[str]) -> DataFrame:
    """Count the records and accepted files with and without each observed or expected field."""
    documents = _documents(files.select("file_id", "body"), "map<string, string>")
    records = documents.selectExpr("file_id", "explode(flatten(lists)) AS record")
    field_list_counts = records.groupBy(
        "file_id", F.expr("map_keys(record) AS fields")
    ).count()

    # Append a null field name to every record, so the null group holds the totals.
    fields = field_list_counts.selectExpr(
        "file_id",
        "count",
        "explode(array_append(array_distinct(fields), null)) AS field",
    )
    per_file = fields.groupBy("file_id", "field").agg(F.sum("count").alias("records"))
    baseline = files.sparkSession.range(1).select(
        F.explode(F.lit([*expected_fields, None])).alias("field")
    )
    counts = (
        per_file.selectExpr("field", "records", "1L AS files")
        .unionByName(baseline.selectExpr("field", "0L AS records", "0L AS files"))
        .groupBy("field")
        .agg(F.sum("records").alias("records_with"), F.sum("files").alias("files_with"))
    )
    counts = checkpoint(counts)
    totals = counts.filter("field IS NULL").first()
    return counts.filter("field IS NOT NULL").select(
        "field",
        F.col("field").isin(*expected_fields).alias("expected"),
        "records_with",
        (totals.records_with - F.col("records_with")).alias("records_without"),
        "files_with",
        (totals.files_with - F.col("files_with")).alias("files_without"),
    )


def _documents(files: DataFrame, record_type: str) -> DataFrame:
    """Replace ``body`` with ``status`` and the parsed ``lists``, which is null for rejected files."""
    validated = _with_status(files, record_type).drop("body", "fault")
    return validated.withColumn(
        "lists", F.when(F.col("status") == STATUS_OK, F.col("lists"))
    )


def _with_status(files: DataFrame, record_type: str) -> DataFrame:
    require_columns(files, ["file_id", "body"])
    parsed = files.withColumn(
        "lists",
        _parse_full_document(f"array<array<{record_type}>>").getField("document"),
    )
    status = (
        F.when(F.isnull("body"), missing_body_status(files))
        .when(_has_invalid_infinity_literal(), "malformed")
        .when(F.expr("forall(flatten(lists), record -> record IS NOT NULL)"), STATUS_OK)
        .when(_parse_full_document("string").isNull(), "malformed")
        .otherwise("wrong_shape")
    )
    return parsed.withColumn("status", status)


def _has_invalid_infinity_literal() -> Column:
    """Check for ``+INF``, ``-INF`` or ``+Infinity`` outside a string, which Spark's parser would accept."""
    is_candidate = F.col("body").contains("+I") | F.col("body").contains("-INF")
    return is_candidate & F.regexp_replace("body", r'"(?:[^"\\]++|\\.)*+"', "").rlike(
        r"\+I|-INF"
    )


def _parse_full_document(document_type: str) -> Column:
    """Parse the body as ``struct<document>``, or null unless it is exactly one JSON value of the given type.

    ``from_json`` stops after the first value and ignores trailing text. To detect that, the body is
    wrapped in an envelope object, followed by a sentinel key derived from its hash. The parsed envelope
    has exactly those two keys if and only if the body is a single value.
    """
    sentinel_key = F.expr("string(xxhash64(body))")
    envelope = F.concat(
        F.lit('{"envelope":{"document":'),
        "body",
        F.lit(',"'),
        sentinel_key,
        F.lit('":null}}'),
    )
    parsed = F.from_json(
        envelope, f"envelope map<string, {document_type}>, error string", _JSON_OPTIONS
    )

    def unwrap_envelope(result: Column) -> Column:
        is_valid = result["error"].isNull() & (
            F.map_keys(result["envelope"]) == F.array(F.lit("document"), sentinel_key)
        )
        return F.when(
            is_valid, F.struct(result["envelope"]["document"].alias("document"))
        )

    # Bind the result to a lambda variable so the text is parsed once, however often it is referenced.
    return F.get(F.transform(F.array(parsed), unwrap_envelope), 0)
