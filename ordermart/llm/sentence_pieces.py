"""Encode and decode documents with SentencePiece. Rows are processed independently, so no shuffle is needed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.arrays import to_list_array, slice_batches
from ordermart.llm.documents import select_id_and_text
from ordermart.llm.piece_model import PieceModel
from ordermart.llm.unigram import UnigramTokenizer
from ordermart.sources.files import Location

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>, n_tokens long, n_fallback long, round_trips boolean"


def load_tokenizer(spark: SparkSession, model_path: str) -> UnigramTokenizer:
    return UnigramTokenizer(PieceModel.parse(Location(spark, model_path).read_bytes()))


def encode_documents(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Tokenize each input row and return its ``doc_id``, ``token_ids`` and ``n_tokens``.

    ``n_fallback`` counts byte-fallback and unknown tokens, and ``round_trips`` is true if the ids decode
    to exactly the original text. Null or empty text has no tokens, and long text is never truncated.
    Segmentation ties are broken by the longer final piece, so duplicate rows get the same token ids.
    Null document ids are preserved, other columns are ignored, and empty input returns no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, offsets = tokenizer.encode(batch["text"])
            decoded = tokenizer.decode(token_ids, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": to_list_array(token_ids, offsets),
                    "n_tokens": np.diff(offsets),
                    "n_fallback": np.diff(
                        np.searchsorted(
                            np.flatnonzero(tokenizer.is_fallback[token_ids]), offsets
                        )
                    ),
                    "round_trips": pc.equal(decoded, batch["text"].cast(decoded.type)),
                }
            )

    return select_id_and_text(docs).mapInArrow(encode_batches, _ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode each input row's ``token_ids`` and return its ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. Null or out-of-range token ids are treated as the
    unknown token, and invalid UTF-8 bytes become the Unicode replacement character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            offsets = batch["token_ids"].offsets.to_numpy()
            decoded = tokenizer.decode(
                batch["token_ids"].flatten().fill_null(-1).to_numpy(),
                offsets - offsets[0],
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoded.cast(pa.binary())}
            )

    token_ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    texts = encoded.select(F.col("doc_id").cast("long"), token_ids).mapInArrow(
        decode_batches, "doc_id long, text binary"
    )
    return texts.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
