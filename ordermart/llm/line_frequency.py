"""Quality filters: remove per-host boilerplate lines and reject documents with too little content left.

Menus, cookie notices and licence lines recur across a site's documents. Only line hashes are shuffled
to find them; counts are pre-aggregated in each task, and the join is salted for hot keys.
Only Spark built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.documents import row_key, text_or_empty
from ordermart.llm.text_statistics import (
    COUNT_COLUMNS,
    WORD_PATTERN,
    compute_text_counts,
)
from ordermart.operators.joins import broadcast_if_small, skew_join
from ordermart.sources.scratch import materialize_to_parquet


@dataclass(frozen=True)
class LineFilterConfig:
    """Thresholds for line and document filtering.

    A line is removed if it occurs in more than ``max_line_docs`` documents of a host, regardless of
    host size. Setting ``max_line_share`` also keeps lines that occur in at most that fraction of the
    host's documents, counting only documents with a letter or digit. A document that loses words is
    flagged as depleted if fewer than ``min_kept_words``, or less than ``min_kept_share`` of them, remain.
    Independently of line removal, it fails if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are in repeated windows.
    """

    host: str = "source"
    max_line_docs: int = 10
    max_line_share: float = 0.0
    min_kept_words: int = 20
    min_kept_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_documents(
    docs: DataFrame, config: LineFilterConfig = LineFilterConfig()
) -> DataFrame:
    """Return ``doc_id``, text statistics, removal counts and filter flags for each input row.

    ``base_failed`` applies to the original text and ``depleted`` to what remains after removing
    ``n_removed_lines`` lines with ``n_removed_words`` words; ``kept`` is true if neither is set. Null or
    empty texts have no words and fail. Documents with a null host are grouped as one host. Rows with
    the same id, text and host count as one document and get the same result; null ids are treated like
    any other id. Texts are never truncated, and values equal to a threshold pass. Other columns are
    ignored, and empty input produces empty output.
    """
    return _apply_filter_rules(docs, config, F.col("doc_id").cast("long")).select(
        F.col("carried.value").alias("doc_id"),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
        "depleted",
    )


def clean_documents(
    docs: DataFrame, config: LineFilterConfig = LineFilterConfig()
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with frequent lines removed and all columns preserved."""
    lines = F.col("lines")
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
    )
    cleaned_text = F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")
    return (
        _apply_filter_rules(docs, config, F.struct("*"))
        .where("kept")
        .withColumn("lines", F.split("carried.value.text", "\n"))
        .select(F.col("carried.value").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def normalize_line(line: Column | str) -> Column:
    """Lowercase a line, replace each number with 0 and collapse word separators to a single space."""
    collapsed = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.trim(F.regexp_replace(collapsed, r"\p{N}+", "0"))


def _apply_filter_rules(
    docs: DataFrame, config: LineFilterConfig, passthrough: Column
) -> DataFrame:
    doc_key = row_key().withField("host", F.xxhash64(config.host))
    counts_df = compute_text_counts(
        docs, F.struct(doc_key.alias("key"), passthrough.alias("value"))
    )
    removals_df = materialize_to_parquet(_find_lines_to_remove(docs, config, doc_key))
    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    too_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * n_words
    min_remaining = F.greatest(
        F.lit(config.min_kept_words), config.min_kept_share * n_words
    )
    return (
        counts_df.join(removals_df, F.col("carried.key") == F.col("key"), "left")
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
        .withColumn("n_removed_words", F.coalesce(n_removed, F.lit(0)))
        .withColumn("base_failed", (n_words < config.min_words) | too_repetitive)
        .withColumn("depleted", (n_removed > 0) & (n_words - n_removed < min_remaining))
        .withColumn("kept", ~(F.col("base_failed") | F.col("depleted")))
    )


def _find_lines_to_remove(
    docs: DataFrame, config: LineFilterConfig, doc_key: Column
) -> DataFrame:
    """For each document with frequent lines, return its ``key``, their indices and their total word count."""
    lines_df = materialize_to_parquet(
        docs.select(doc_key.alias("key"), F.split(text_or_empty(), "\n").alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("number", "line"))
        # Blank lines and horizontal rules are formatting, so they are never removed.
        .where(F.col("line").rlike(r"[\p{L}\p{N}]"))
        .select(
            "key",
            "number",
            F.xxhash64("key.host", normalize_line("line")).alias("line_hash"),
            F.regexp_count("line", F.lit(WORD_PATTERN)).alias("n_words"),
        )
    )
    frequent_lines_df = (
        lines_df.select("line_hash", "key")
        .distinct()
        .groupBy("key.host", "line_hash")
        .agg(F.count("*").alias("line_docs"))
        .where(F.col("line_docs") > config.max_line_docs)
    )
    if config.max_line_share:
        host_counts_df = (
            lines_df.select("key")
            .distinct()
            .groupBy("key.host")
            .agg(F.count("*").alias("host_docs"))
        )
        exceeds_share = F.col("line_docs") > config.max_line_share * F.col("host_docs")
        frequent_lines_df = skew_join(
            materialize_to_parquet(frequent_lines_df), host_counts_df, "host"
        ).where(exceeds_share)
    frequent_hashes_df = materialize_to_parquet(frequent_lines_df.select("line_hash"))
    return (
        skew_join(
            lines_df, broadcast_if_small(frequent_hashes_df), "line_hash", "inner"
        )
        .distinct()
        .groupBy("key")
        .agg(
            F.collect_list("number").alias("removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )
