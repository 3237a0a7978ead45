"""Near-duplicate detection using SimHash and pigeonhole blocking.

Fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit blocks,
so only fingerprints that share a block are compared (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", 2007). Fingerprints are deduplicated first. Buckets that are still
oversized, because the corpus is large or a page has many variants, are split recursively on the bits
that vary within them. No pair within the distance is missed, and no task processes an oversized bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermart.llm.arrays import run_start_mask, slice_batches
from ordermart.llm.documents import select_id_and_text, row_key, text_hash
from ordermart.operators.components import connected_components, label_components
from ordermart.operators.joins import broadcast_if_small, skew_join
from ordermart.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# Up to this size, pairwise comparison within a bucket is cheaper than another shuffle.
MAX_BUCKET_SIZE = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_COLUMNS = ["mask", "block"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is
    identified by its minimum ``doc_id``. Null or blank text has fingerprint zero and is linked as usual.
    Rows with null ids are also linked; a component containing only such rows has a null id. All shingles
    are used regardless of text length, and tied bits are set to zero. Duplicate rows get the same
    result, other columns are ignored, and empty input returns no rows.
    """
    groups = _with_canonical_keys(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate component, preserving all columns.

    Ties between equal or null ids are broken by text hash. Exact duplicate rows are kept once.
    """
    # The join keys must match in nullability, or Spark casts the document-side key and shuffles the texts again.
    doc_key = F.struct("doc_id", F.coalesce("text_hash", F.lit(0)).alias("text_hash"))
    groups = _with_canonical_keys(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.where(doc_key == F.col("keeper")).select(doc_key.alias("key")).distinct()
    )
    keyed_docs = docs.select(
        row_key().alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_docs.join(canonical_keys, "key").select("row.*")


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long, setting each bit that is set in over half the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int(np.packbits(bit_votes > 0, bitorder="little").view("<i8")[0])


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that span the components formed by distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_limit"
        )
    n_blocks = max_distance + 1
    bucketed = _assign_buckets(fingerprints, F.lit(-1).cast("long"), n_blocks)
    finalized_buckets = []
    while True:
        varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"), varying_mask.alias("varying")
        )
        oversized = materialize_to_parquet(
            bucket_stats.where(F.col("size") > bucket_limit)
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        finalized_buckets.append(bucketed.join(oversized, _BUCKET_COLUMNS, "left_anti"))
        bucketed = materialize_to_parquet(
            _assign_buckets(
                bucketed.join(oversized, _BUCKET_COLUMNS), F.col("varying"), n_blocks
            ).distinct()
        )
    partitioned = reduce(
        DataFrame.unionByName, finalized_buckets, bucketed
    ).repartition(*_BUCKET_COLUMNS)
    find_edges = partial(
        _link_within_buckets, max_distance=max_distance, bucket_limit=bucket_limit
    )
    return (
        partitioned.distinct()
        .sortWithinPartitions(*_BUCKET_COLUMNS)
        .mapInArrow(find_edges, "a long, b long")
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, plus its component's canonical row key as ``keeper``."""
    doc_fingerprints = materialize_to_parquet(
        _compute_fingerprints(docs, shingle_words)
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.struct("doc_id", "text_hash").alias("key"),
    )
    deduped = materialize_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_spanning_edges(deduped, max_distance)).toDF(
        "fingerprint", "component"
    )
    min_keys = (
        components.join(deduped, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("least"))
    )
    canonical_keys = deduped.join(
        skew_join(components, min_keys, "component"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("least", "first")["key"].alias("keeper"))
    return skew_join(doc_fingerprints, canonical_keys, "fingerprint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [compute_simhash(text, shingle_words) for text in texts], pa.int64()
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = select_id_and_text(docs, text_hash().alias("text_hash"))
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def _assign_buckets(
    fingerprints: DataFrame, varying_mask: Column, n_blocks: int
) -> DataFrame:
    """Split the varying bits round-robin into ``n_blocks`` blocks and assign each fingerprint one bucket per block.

    A bucket contains all fingerprints where ``fingerprint & mask == block``.
    """
    single_bits = F.lit([*(1 << bit for bit in range(63)), -(1 << 63)])
    varying_bits = F.filter(single_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(block_idx: Column) -> Column:
        block_bits = F.filter(
            "varying_bits", lambda _, idx: idx % n_blocks == block_idx
        )
        return F.aggregate(block_bits, "fixed", lambda acc, bit: acc.bitwiseOR(bit))

    return (
        fingerprints.select(
            "fingerprint",
            varying_bits.alias("varying_bits"),
            F.bitwise_not(varying_mask).alias("fixed"),
        )
        .select(
            "fingerprint",
            F.explode(F.transform(F.lit(list(range(n_blocks))), build_mask)).alias(
                "mask"
            ),
        )
        .withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int, bucket_limit: int
) -> Iterator[pa.RecordBatch]:
    """Self-join the sorted buckets with a merge join and filter candidate pairs by Hamming distance.

    Rather than emit all matching pairs, emit one edge from each fingerprint to the minimum in its local component.
    """
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        # Carry over the tail of the previous batch, since a bucket can span a batch boundary.
        rows = np.hstack(
            [
                rows[:, -bucket_limit:],
                [batch[name] for name in (*_BUCKET_COLUMNS, "fingerprint")],
            ]
        )
        bucket_ids = np.cumsum(run_start_mask(rows[0], rows[1]))
        fingerprints = rows[2]
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        left, pairs = np.arange(len(fingerprints)), []
        for offset in count(1):
            left = left[left + offset < len(fingerprints)]
            left = left[bucket_ids[left] == bucket_ids[left + offset]]
            distance = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            matches = left[distance <= max_distance]
            pairs.append(node_ids[np.stack([matches, matches + offset])])
            if not len(left):
                break
        roots = nodes[label_components(len(nodes), *np.hstack(pairs))]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
