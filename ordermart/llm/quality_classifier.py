"""Supervised document quality classifier using a sparse rule ensemble over text features.

Training collects only the features of a bounded sample to the driver. Scoring is a single scan with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.documents import deterministic_uniform
from ordermart.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from ordermart.llm.text_statistics import compute_text_features
from ordermart.operators.projection import select_once
from ordermart.sources.scratch import materialize_to_parquet

SAMPLE_ROWS = 20_000
MIN_SCORE = 0.7


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` on a hash-based sample of at most ``sample_rows`` documents.

    Labels other than 0 and 1, or with no matching document, are ignored. Conflicting labels for an id resolve
    to the minimum, and duplicate documents count once. With no valid labels, every text scores 0.99.
    """
    valid_labels = materialize_to_parquet(
        labels.select(
            F.col("doc_id").cast("long"),
            F.col("quality").try_cast("int").alias("quality"),
        )
        .where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Each task emits its own top-N rows for the limit, so prefilter rows that won't make the global top N.
    sample_key = deterministic_uniform("doc_id")
    fraction = (2 * sample_rows + 100) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.where(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(sample_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = compute_text_features(
        labelled_docs, F.struct("doc_id", "quality")
    ).distinct()
    table = examples.orderBy(*examples.columns).limit(sample_rows).toArrow()
    features = {name: table[name].to_numpy() for name in table.column_names[1:]}
    return fit_rule_ensemble(features, table.flatten()["carried.quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= min_score``) for each row.

    The score depends only on the full, untruncated text, so duplicate rows get the same score. Null
    text is treated as empty text, whose features are all zero. Null ids are preserved, and empty input
    returns no rows.
    """
    scored = _score_documents(
        docs, model, F.col("doc_id").cast("long")
    ).withColumnRenamed("carried", "doc_id")
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return (
        _score_documents(docs, model, F.struct("*"))
        .where(F.col("score") >= min_score)
        .select("carried.*")
    )


def _score_documents(
    docs: DataFrame, model: RuleEnsemble, passthrough: Column
) -> DataFrame:
    return select_once(
        compute_text_features(docs, passthrough),
        ["carried"],
        [model.probability().alias("score")],
    )
