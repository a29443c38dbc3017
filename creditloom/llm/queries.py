"""Queries that run this package's operators on the stored corpus tables with production settings.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each stored as
``<table>.parquet``. Queries for operators with large outputs return counts and digests instead.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import bpe
from creditloom.llm.bit_slices import top_inner_products
from creditloom.llm.chat import format_chats
from creditloom.llm.credentials import find_credentials
from creditloom.llm.documents import document_key, replace_spans, text_or_empty
from creditloom.llm.jaccard import find_near_duplicate_groups
from creditloom.llm.lattice import read_lattice
from creditloom.llm.likelihood import score_documents
from creditloom.llm.neighbours import nearest_neighbours
from creditloom.llm.packing import pack_documents
from creditloom.llm.quality import DEFAULT_CUTOFF, RuleEnsemble, RuleLearner
from creditloom.llm.repeat_groups import repeat_groups
from creditloom.llm.repeats import with_repeated_spans
from creditloom.llm.token_store import TokenStore, ids_crc32
from creditloom.llm.tokenizing import read_tokenizer
from creditloom.sources.scratch import create_scoped_temp_dir

TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PIECE_EM_ROUNDS = 2
EOS_TOKEN_ID = 1

# Equivalent DuckDB queries, which expect the tables to be registered as views.
EMBEDDING_NEIGHBOURS_SQL = (
    files(__package__).joinpath("embedding_neighbours.sql").read_text()
)
EMBEDDING_TOP_SCORES_SQL = (
    files(__package__).joinpath("embedding_top_scores.sql").read_text()
)
DUPLICATE_GROUPS_SQL = files(__package__).joinpath("duplicate_groups.sql").read_text()


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the stored labels, excluding the holdout split."""
    return RuleLearner().fit(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the default cutoff."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= DEFAULT_CUTOFF).cast("int")
    scored = fit_quality_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = read_tokenizer(spark, TOKENIZER_FILE)
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, with counts and a digest of the direct matches.

    A direct match (``is_sure``) needs no link and spans the whole match, so an assignment's span starts at its
    name. A linked span covers only the credential part.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    finding = F.struct(
        "start",
        "number",
        "is_sure",
        F.concat_ws(":", "kind", "start", "end").alias("span"),
    )
    counts = {
        f"n_{kind}": F.count_if(F.col("kind") == kind)
        for kind in ("assign", "access", "hex")
    }
    findings_by_doc = (
        find_credentials(docs)
        .withColumn("start", F.expr("IF(is_sure, match_start, start)"))
        .groupBy(F.struct("doc_id", "version").alias("key"))
        .agg(
            F.sort_array(F.collect_list(finding)).alias("parts"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    joined = docs.select("doc_id", F.struct(*document_key()).alias("key")).join(
        findings_by_doc, "key", "left"
    )
    return joined.select(
        "doc_id",
        *(F.zeroifnull(name).alias(name) for name in counts),
        F.sha2(
            F.concat_ws(",", F.filter("parts", lambda part: part["is_sure"])["span"]),
            256,
        ).alias("base_sha256"),
        F.concat_ws(",", "parts.span").alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = read_tokenizer(spark, TOKENIZER_FILE)
    store = TokenStore.write(
        docs, create_scoped_temp_dir(spark, "token-store"), tokenizer, EOS_TOKEN_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32(spark, "token_ids").alias("ids_crc32")
    )


def sequence_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in packed 2,048-token sequences that separate sources and near duplicates."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        read_tokenizer(spark, TOKENIZER_FILE),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes repeated from earlier documents, and hash the remaining text."""
    with_spans = with_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_spans.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(replace_spans(text_or_empty(), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cross-document maximal repeat of 50+ bytes, with its occurrence count and one example location."""
    groups, suffixes = repeat_groups(read_corpus_table(spark, data_dir, "documents"))
    with_location = groups.join(suffixes, F.col("first") == F.col("rank"))
    return with_location.selectExpr(
        "repeat_id", "length", "end - first AS n_occurrences", "doc_id", "start"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours among all vectors, for each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 100 = 0"), embeddings, k=10)


def embedding_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five quantised inner products over all vectors, for each vector whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, dropping any that is a snapshot of another."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability over all segmentations, under a model trained on 6/7 of the documents.

    ``score`` is the ``blended_score``, which models each word as either a whole training word or a sequence of
    subword pieces. ``lattice_score`` uses subword pieces only.
    """
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_documents(
        docs,
        read_lattice(spark, SENTENCEPIECE_MODEL_FILE),
        is_training,
        em_rounds=PIECE_EM_ROUNDS,
    )
    return scores.withColumn("lattice_score", F.col("score")).withColumn(
        "score", F.col("blended_score")
    )
