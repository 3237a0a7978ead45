"""Corpus pipeline: quality filtering, near deduplication, decontamination, PII redaction and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <tables> <output>

The tables directory contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads
the full output of the previous one and is materialized before the next one starts, so losing an
executor recomputes at most part of one stage.

In every stage, texts are never truncated, a null id is treated as a regular id, and empty input
produces empty output. Duplicate rows are kept or dropped together, except that deduplication keeps one.
All stages but the last pass extra columns through unchanged, regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.pii import redact_pii
from ordermart.llm.quality_classifier import drop_low_quality
from ordermart.llm.queries import (
    read_benchmark_items,
    load_piece_tokenizer,
    build_quality_model,
    read_table,
)
from ordermart.llm.sentence_pieces import encode_documents
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.session import build_session
from ordermart.sources.scratch import materialize_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on ``labels``. Null text is treated as empty."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept; null text stays null."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they round-trip to its text. Null text has no token ids."""
    return encode_documents(docs, load_piece_tokenizer(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("sentencepiece_encoding", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
