"""Document language identification.

The classifier is trained on a bounded sample of passages and takes about 1 MB per language, regardless
of corpus size. Full texts are then classified in a single scan, without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import SLICE_BYTES, slice_batches
from ordermart.llm.documents import select_id_and_text, deterministic_uniform
from ordermart.llm.language_model import LanguageModel, fit_language_model

UNDETERMINED = "und"
SAMPLE_PASSAGES = 6000
PASSAGE_CHARS = 400
MAX_LANGUAGES = 300


def train_language_model(
    docs: DataFrame, sample_passages: int = SAMPLE_PASSAGES
) -> LanguageModel:
    """Train a ``lang`` classifier on up to ``sample_passages`` passages of ``PASSAGE_CHARS`` characters.

    Passages are sampled by hash from anywhere in ``text``, roughly balanced across languages, and
    deduplicated. Rows with a null language or no letters are excluded from training.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"),
        "text",
        F.ceil(F.length("text") / PASSAGE_CHARS).alias("n_passages"),
    ).where("lang IS NOT NULL AND text <> ''")
    passage_counts = (
        labelled_df.groupBy("lang").agg(F.sum("n_passages")).take(MAX_LANGUAGES + 1)
    )
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rate_entries = [
        F.lit(value)
        for lang, total in passage_counts
        for value in (lang, sample_passages / len(passage_counts) / total)
    ]
    sampling_rate = (
        F.create_map(*rate_entries)[F.col("lang")] if rate_entries else F.lit(0)
    )
    sample = (
        labelled_df.withColumns(
            {"text_hash": F.xxhash64("text"), "rate": sampling_rate}
        )
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("n_passages") - 1)))
        .where(deterministic_uniform("text_hash", "number") < F.col("rate"))
        .select(
            "lang",
            F.substr(
                "text", F.col("number") * PASSAGE_CHARS + 1, F.lit(PASSAGE_CHARS)
            ).alias("text"),
        )
        .distinct()
        .where(F.col("text").rlike(r"\p{L}"))
        .orderBy(F.xxhash64("text"), "lang")
        .limit(sample_passages)
        .toArrow()
    )
    return fit_language_model(
        sample["text"].combine_chunks(), sample["lang"].combine_chunks()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted ``language``, its ``score`` and a ``rejected`` flag for each row.

    The score is a calibrated probability. A prediction is rejected if its confidence is too low or
    the text is out of distribution. Ties are broken alphabetically by language. Texts that are null
    or contain no letters are labelled ``und``, scored 0 and rejected, as are all texts if the model
    had no training data. Predictions use the full text, without truncation, and no other column, so
    duplicate rows get the same result. Null ids are preserved, and empty input produces empty
    output.
    """
    language_labels = pa.array([*model.languages, UNDETERMINED])

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=SLICE_BYTES // 2):
            language_ids = np.full(batch.num_rows, len(model.languages))
            scores = np.zeros(batch.num_rows)
            rejected = np.ones(batch.num_rows, bool)
            has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            if model.languages and has_letter.any():
                predictions = model.classify(batch["text"].filter(has_letter))
                language_ids[has_letter], scores[has_letter], rejected[has_letter] = (
                    predictions
                )
            columns = [
                batch["doc_id"],
                language_labels.take(language_ids),
                scores,
                rejected,
            ]
            yield pa.record_batch(columns, ["doc_id", "language", "score", "rejected"])

    return select_id_and_text(docs).mapInArrow(
        classify_batches, "doc_id long, language string, score double, rejected boolean"
    )
