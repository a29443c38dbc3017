"""Pipeline that turns raw documents into packed token sequences for training.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet, so
losing an executor recomputes at most part of one stage. All stages but the last preserve their input
schema, including any extra columns, and recompute ``n_chars`` for rows whose text they modify.
Every stage accepts an empty table. Texts are never truncated.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.credentials import redact_credentials
from creditloom.llm.documents import text_version, unique_column_name
from creditloom.llm.jaccard import drop_near_duplicates
from creditloom.llm.packing import PackingConfig, pack_documents, build_packed_sequences
from creditloom.llm.queries import TOKENIZER_FILE, fit_quality_model, read_corpus_table
from creditloom.llm.repeats import remove_repeats
from creditloom.llm.tokenizing import read_tokenizer
from creditloom.session import session_builder
from creditloom.sources.scratch import create_scoped_temp_dir, scratch_scope
from creditloom.sources.sinks import write_table
from creditloom.sources.versions import new_version

# Token id of the tokenizer's <|endoftext|>.
END_OF_TEXT_ID = 49407


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including null and blank texts. Identical texts get the same result."""
    return fit_quality_model(docs, sf_dir).keep_good(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate group. Rows with no words or no id are kept.

    Rows that share an id count as one document, so they are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop rows left blank as a result.

    Null texts stay null. Duplicate rows get the same edits and are not deduplicated against each other.
    """
    is_changed_col = unique_column_name(docs, "is_changed")
    edited_df = _apply_text_edit(docs, remove_repeats, is_changed_col)
    return edited_df.filter(~F.col(is_changed_col) | F.col("text").rlike(r"\S")).drop(
        is_changed_col
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, including duplicates, and null texts stay null."""
    is_changed_col = unique_column_name(docs, "is_changed")
    return _apply_text_edit(docs, redact_credentials, is_changed_col).drop(
        is_changed_col
    )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack each document with a non-null id into token sequences exactly once, even if its row is duplicated.

    Each sequence has ``token_ids``, plus the ``doc_ids`` and ``offsets`` of its chunks. A null text becomes an end-of-text token.
    """
    tokenizer_spec = read_tokenizer(spark, TOKENIZER_FILE)
    return build_packed_sequences(
        docs,
        pack_documents(docs, tokenizer_spec, packing),
        tokenizer_spec,
        END_OF_TEXT_ID,
        packing.capacity,
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_first_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Writes one table per stage to a single new version under ``output_path``, or under a temp directory by
    default. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    stages = dict(STAGES) | {
        "best_fit_packing": partial(pack_sequences, packing=packing)
    }
    with new_version(
        spark, output_path or create_scoped_temp_dir(spark, "corpus")
    ) as version_dir:
        for name, stage in stages.items():
            with scratch_scope():
                docs = write_table(stage(spark, docs, sf_dir), f"{version_dir}/{name}")
    return docs


def _apply_text_edit(
    docs: DataFrame, edit_fn: Callable[[DataFrame], DataFrame], is_changed_col: str
) -> DataFrame:
    """Apply ``edit_fn``, flag modified rows in ``is_changed_col``, and update their ``n_chars`` if present."""
    edited_df = edit_fn(docs.withColumn(is_changed_col, text_version())).withColumn(
        is_changed_col, F.col(is_changed_col) != text_version()
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        edited_df = edited_df.withColumn(
            "n_chars",
            F.when(F.col(is_changed_col), text_length).otherwise(F.col("n_chars")),
        )
    return edited_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets a new version with every stage's result"
    )
    parser.add_argument(
        "--length",
        type=int,
        default=PackingConfig.capacity,
        help="the most tokens in a sequence",
    )
    parser.add_argument(
        "--per-source",
        type=int,
        default=PackingConfig.per_source,
        help="the most pieces of a source in a sequence (0: any)",
    )
    arguments = parser.parse_args()
    limits = PackingConfig(arguments.length, arguments.per_source or None)
    run(
        session_builder("corpus pipeline").getOrCreate(),
        arguments.data,
        arguments.output,
        limits,
    )
