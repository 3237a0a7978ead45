"""Queries that run each operator with its production settings, given a SparkSession and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.chat import format_chats
from ordermart.llm.decontamination import find_leaks
from ordermart.llm.documents import is_held_out
from ordermart.llm.language_id import identify_languages, train_language_model
from ordermart.llm.line_frequency import evaluate_documents
from ordermart.llm.pii import PII_KINDS, find_pii
from ordermart.llm.quality_classifier import score_quality, train_quality_model
from ordermart.llm.rule_ensemble import RuleEnsemble
from ordermart.llm.sentence_pieces import encode_documents, load_tokenizer
from ordermart.llm.simhash import near_duplicate_groups
from ordermart.llm.suffix_dedup import remove_duplicate_substrings
from ordermart.llm.token_files import read_token_files, write_token_files
from ordermart.llm.unigram import UnigramTokenizer
from ordermart.sources.scratch import scratch_dir

BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"

LINE_FREQUENCY_VERDICTS_SQL = (
    Path(__file__).with_name("line_frequency_verdicts.sql").read_text(encoding="utf-8")
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file, defaulting to the local directory in the ``TOKENIZER_DIR`` env var."""
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def load_piece_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> UnigramTokenizer:
    return load_tokenizer(spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def build_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, using each text as the ``question`` with a null ``answer``."""
    items = read_table(spark, data_dir, "benchmark")
    return items.select(
        "item_id", F.col("text").alias("question"), F.lit(None).alias("answer")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = scratch_dir(spark)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, END_ID
    )
    stored_tokens = read_token_files(spark, output_dir, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it is retained after removing its source's frequent lines."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlaps."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_benchmark_items(spark, data_dir))
    overlap_columns = ("question_overlap", "answer_overlap")
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        *(F.max(name).alias(name) for name in overlap_columns),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left")
        .select(
            "doc_id",
            F.isnotnull("items").alias("contaminated"),
            F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.concat_ws(",", F.col("items").cast("array<string>")).alias(
                "leaked_items"
            ),
            *overlap_columns,
        )
        .fillna(0.0, overlap_columns)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the maximal conversations as ChatML and return them with their training spans."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"),
        load_piece_tokenizer(spark, tokenizer_dir),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII spans, plus all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
