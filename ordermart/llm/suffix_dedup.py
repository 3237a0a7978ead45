"""Exact substring deduplication (Lee et al., "Deduplicating training data makes language models better").

A suffix array over the full corpus would need eight bytes per byte of text on a single machine. Instead,
only the suffixes at anchors are sorted, separately for each anchor (see ``anchored_windows``):

1. Count the anchors. An anchor that occurs once has no duplicate window, which filters out most text.
2. Extract the segments of the remaining anchors and deduplicate them locally within each task.
3. Shuffle the remaining segments by anchor and sort again. A hot anchor's windows are split across shards.
4. Join the duplicate spans back to their documents and remove them.

Exact duplicate documents are handled before step 2, since all of their bytes are removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.anchored_windows import (
    SEGMENT_ORDER,
    SEGMENT_SCHEMA,
    AnchoredWindows,
)
from ordermart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    slice_batches,
)
from ordermart.llm.documents import select_id_and_text, text_hash
from ordermart.operators.joins import broadcast_if_small, skew_join
from ordermart.sources.scratch import materialize_to_parquet

MIN_BYTES = 100
# Target number of occurrences of an anchor per shard.
SHARD_OCCURRENCES = 2048

_SEGMENT_BATCH_SIZE = 1 << 14
_SPAN_COLUMNS = ("doc", "text_hash", "start", "end")
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_occurrences: int = SHARD_OCCURRENCES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the ``kept`` bytes. Removing a
    span may split a multi-byte character.

    Null text is treated as empty. A row without an id is ordered by its text hash, which also breaks ties
    between rows that share an id. Duplicate rows count as one document and each get its result. Texts are
    never truncated, other columns are ignored, and an empty input returns no rows.
    """
    windows = AnchoredWindows(min_bytes)
    texts = select_id_and_text(docs, text_hash().alias("text_hash")).withColumn(
        "doc", F.coalesce("doc_id", "text_hash")
    )
    duplicate_docs = materialize_to_parquet(
        _duplicate_document_spans(texts.where(F.octet_length("text") >= min_bytes))
    )
    candidates = (
        _find_duplicate_anchors(texts, windows, shard_occurrences)
        .select("doc", F.struct("key", "shards").alias("anchor"))
        .unionByName(
            duplicate_docs.select("doc", "text_hash"), allowMissingColumns=True
        )
        .repartition("doc")
        .groupBy("doc")
        .agg(
            F.collect_list("anchor").alias("anchors"),
            F.collect_set("text_hash").alias("copied"),
        )
    )
    spans = (
        texts.join(candidates, "doc")
        .where(~F.array_contains("copied", F.col("text_hash")))
        .mapInArrow(
            partial(_deduplicate_local_segments, windows=windows), SEGMENT_SCHEMA
        )
        .repartition("key", "shard")
        .sortWithinPartitions(*SEGMENT_ORDER)
        .mapInArrow(
            partial(_find_duplicate_spans, windows=windows), duplicate_docs.schema
        )
        .unionByName(duplicate_docs)
        .groupBy("doc")
        .agg(F.collect_list(F.struct(*_SPAN_COLUMNS[1:])).alias("spans"))
    )
    # Both joins read the same columns of the texts, so Spark shuffles them only once.
    return texts.join(spans, "doc", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _duplicate_document_spans(texts: DataFrame) -> DataFrame:
    """Return a full-length span for each document whose text duplicates an earlier document."""
    digests = materialize_to_parquet(
        texts.select(
            "doc",
            "text_hash",
            F.lit(0).cast("long").alias("start"),
            F.octet_length("text").cast("long").alias("end"),
            F.sha2("text", 256).alias("digest"),
        ).distinct()
    )
    first_docs = digests.groupBy("digest").agg(
        F.min("doc").alias("first"), F.count("*").alias("copies")
    )
    return (
        skew_join(digests, first_docs.where("copies > 1"), "digest")
        .where("doc > first")
        .select(*_SPAN_COLUMNS)
    )


def _find_duplicate_anchors(
    texts: DataFrame, windows: AnchoredWindows, shard_occurrences: int
) -> DataFrame:
    """Return ``doc``, ``key`` and the shard count ``shards`` for anchor keys that occur more than once."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count keys per batch slice, assigning the count to the key's first document and zero to the others."""
        for batch in slice_batches(batches):
            if runs := [
                np.stack(run[:2])
                for run in windows.anchors(*flatten_bytes(batch["text"]))
            ]:
                row, key = np.hstack(runs)
                order = np.argsort(key, kind="stable")
                key = key[order]
                doc = batch["doc"].to_numpy()[row[order]]
                counts = np.zeros(len(key), np.int64)
                is_key_start = run_start_mask(key)
                counts[is_key_start] = np.diff(
                    np.flatnonzero(np.append(is_key_start, True))
                )
                yield pa.record_batch({"key": key, "doc": doc, "count": counts}).filter(
                    run_start_mask(key, doc)
                )

    # Zero-count rows are known duplicates and are salted, so a hot key's partition gets only one row per slice.
    key_window = Window.partitionBy("key", F.when(F.col("count") == 0, F.col("doc")))
    anchors = texts.select("doc", "text").mapInArrow(
        count_anchors, "key long, doc long, count long"
    )
    duplicates = materialize_to_parquet(
        anchors.select(
            "key", "doc", F.sum("count").over(key_window).alias("total")
        ).where("total <> 1")
    )
    shard_counts = duplicates.select(
        "key", F.ceil(F.col("total") / shard_occurrences).alias("shards")
    )
    hot_keys = materialize_to_parquet(shard_counts.where("shards > 1").distinct())
    return skew_join(
        duplicates.drop("total"), broadcast_if_small(hot_keys), "key"
    ).fillna(1, "shards")


def _deduplicate_local_segments(
    batches: Iterator[pa.RecordBatch], windows: AnchoredWindows
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of duplicate anchors, omitting the context bytes of duplicates found within the task."""
    for segments in _rebatch_segments(_extract_segments(batches, windows)):
        first_occurrences, duplicates = windows.split_repeats(segments)
        duplicates["key"], duplicates["shard"] = duplicates["doc"], 0
        yield windows.to_arrow(duplicates, with_context=False)
        shard_counts, first_occurrences["shard"] = first_occurrences["shard"].copy(), 0
        for chunk in windows.sharded(first_occurrences, shard_counts):
            yield windows.to_arrow(chunk, with_context=True)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], windows: AnchoredWindows
) -> Iterator[np.ndarray]:
    """Yield segments for the keys listed in ``anchors``. Until they are sharded, ``shard`` holds the shard count."""
    for batch in slice_batches(batches):
        keys, shard_counts = (
            field.to_numpy() for field in batch["anchors"].flatten().flatten()
        )
        keys, first_indices = np.unique(keys, return_index=True)
        data, offsets = flatten_bytes(batch["text"])
        for run in windows.anchors(data, offsets) if len(keys) else ():
            key_indices = np.searchsorted(keys, run[1]) % len(keys)
            row, key, anchor, first, last, key_indices = np.stack([*run, key_indices])[
                :, keys[key_indices] == run[1]
            ]
            segments = windows.segments(data, anchor, first, last)
            segments["key"], segments["shard"] = (
                key,
                shard_counts[first_indices[key_indices]],
            )
            segments["doc"], segments["text_hash"] = (
                batch[name].to_numpy()[row] for name in ("doc", "text_hash")
            )
            segments["anchor"] = anchor - offsets[row]
            yield segments


def _rebatch_segments(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch segments into arrays of up to about twice ``_SEGMENT_BATCH_SIZE``."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (count := count + len(chunk)) >= _SEGMENT_BATCH_SIZE:
            yield from np.array_split(
                np.concatenate(buffer), count // _SEGMENT_BATCH_SIZE
            )
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], windows: AnchoredWindows
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows from segments sorted by ``SEGMENT_ORDER``.

    When a group continues into the next batch, only its first occurrences need to be carried over.
    """
    carryover = np.zeros(0, windows.dtype)
    for batch in batches:
        segments, local_duplicates = windows.from_arrow(batch)
        first_occurrences, duplicates = windows.split_repeats(
            np.concatenate([carryover, segments])
        )
        (last_row,) = batch[-1:].to_pylist()
        carryover = first_occurrences[
            (first_occurrences["key"] == last_row["key"])
            & (first_occurrences["shard"] == last_row["shard"])
        ]
        duplicates = np.concatenate([duplicates, local_duplicates])
        duplicates = duplicates.take(
            np.lexsort((duplicates["text_hash"], duplicates["doc"]))
        )
        is_text_start = run_start_mask(duplicates["doc"], duplicates["text_hash"])
        text_index, *bounds = _merge_spans(
            np.cumsum(is_text_start) - 1,
            *(duplicates["anchor"] + windows.extents(duplicates)),
        )
        key_columns = (
            duplicates[name][is_text_start][text_index] for name in ("doc", "text_hash")
        )
        yield pa.record_batch([*key_columns, *bounds], _SPAN_COLUMNS)


def _merge_spans(
    text_index: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each text's overlapping or adjacent spans and return them sorted. Assumes texts are under 4 GB."""
    starts = np.sort(text_index << 32 | start)
    ends = np.sort(text_index << 32 | end)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_span_start] >> 32,
        starts[is_span_start] & 0xFFFFFFFF,
        ends[np.roll(is_span_start, -1)] & 0xFFFFFFFF,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        row = np.repeat(
            np.arange(batch.num_rows), batch["spans"].value_lengths().fill_null(0)
        )
        span_text_hash, start, end = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        hash_matches = span_text_hash == batch["text_hash"].to_numpy()[row]
        row, start, end = _merge_spans(
            row[hash_matches], start[hash_matches], end[hash_matches]
        )

        bounds = np.column_stack([offsets[row] + start, offsets[row] + end]).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(data)),
        )
        span_offsets = np.searchsorted(row, np.arange(batch.num_rows + 1))
        cumulative_removed = lengths_to_offsets(end - start)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(cumulative_removed),
                "spans": to_list_array(
                    pa.StructArray.from_arrays([start, end], ["start", "end"]),
                    span_offsets,
                ),
                "kept": to_binary_array(
                    data[keep_mask], offsets - cumulative_removed
                ).cast(pa.binary()),
            }
        )
