"""Read and write a corpus as files of bit-packed token ids, sorted by ascending ``doc_id``.

Documents are range-partitioned by id, and each task encodes its partition directly into one file (see
``token_shard``). Every task attempt writes to a unique file name. A Parquet manifest, which Spark
commits last, lists the valid files, so losing an executor causes no missing or duplicate data.
"""

import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    slice_bounds,
    slice_batches,
)
from ordermart.llm.bit_packing import min_bit_width
from ordermart.llm.documents import select_id_and_text, text_hash
from ordermart.llm.text_encoder import TextEncoder
from ordermart.llm.token_shard import ShardReader, ShardWriter
from ordermart.operators.joins import shuffle_partitions
from ordermart.sources.files import Location
from ordermart.sources.scratch import staged

MANIFEST_DIR = "manifest"

_MANIFEST_NUMERIC_COLUMNS = (
    "shard",
    "first_doc_id",
    "last_doc_id",
    "n_docs",
    "n_tokens",
)


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Encode every text, append ``end_id``, write the token ids to ``output_dir`` and return the manifest.

    The manifest has one row per ``file``: its ``shard`` index, its first and last document id,
    ``n_docs``, ``n_tokens``, and ``start``, the total number of tokens in all preceding files.

    Every row is a document, including duplicates. Null or empty text is encoded as just ``end_id``. Rows
    without an id sort first, and rows with the same id are ordered by text hash. An empty input
    produces an empty manifest. Texts are never truncated or split across files, and other columns
    are ignored. Raises ``FileExistsError`` if the directory already has a manifest.
    """
    spark = docs.sparkSession
    target = Location(spark, output_dir)
    if (target / MANIFEST_DIR).exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    tokenizer_json = Location(spark, tokenizer_path).read_text()
    bit_width = min_bit_width(
        max(TextEncoder(tokenizer_json).vocabulary_size, end_id + 1)
    )
    output_uri = _to_arrow_uri(target)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_json)
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.ids"
        file_system, path = FileSystem.from_uri(output_uri)
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{file_name}") as stream:
            writer = ShardWriter(stream, bit_width)
            for batch in slice_batches(chain([first_batch], batches)):
                ids, offsets = encoder.encode(batch["text"])
                writer.add(
                    batch["doc_id"].to_pylist(),
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
            writer.finish()
        stats = (
            shard_id,
            writer.doc_ids[0],
            writer.doc_ids[-1],
            len(writer.doc_ids),
            writer.n_tokens,
        )
        yield pa.record_batch(
            [[file_name], *(pa.array([n], pa.int64()) for n in stats)],
            ["file", *_MANIFEST_NUMERIC_COLUMNS],
        )

    # Salt with the input partition id: it lets range boundaries split duplicate rows and is stable across task retries.
    salted_docs = select_id_and_text(
        docs, text_hash().alias("tie"), F.spark_partition_id().alias("salt")
    )
    sorted_docs = salted_docs.repartitionByRange(
        "doc_id", "tie", "salt"
    ).sortWithinPartitions("doc_id", "tie")
    schema = ", ".join(
        ["file string", *(f"{name} long" for name in _MANIFEST_NUMERIC_COLUMNS)]
    )
    with staged(sorted_docs.mapInArrow(write_shard, schema)) as shards:
        # This unpartitioned window holds only one row per shuffle partition.
        cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
        shards.withColumn("start", cumulative_tokens - F.col("n_tokens")).write.parquet(
            (target / MANIFEST_DIR).path
        )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{MANIFEST_DIR}")


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or binary little-endian uint32 values if ``as_bytes`` is set.
    """
    input_uri = _to_arrow_uri(Location(spark, input_dir))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = FileSystem.from_uri(input_uri)
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_document_batches(
                    ShardReader(file), entry["start"], as_bytes
                )

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    manifest = read_manifest(spark, input_dir).repartitionById(
        shuffle_partitions(spark), F.col("shard").cast("int")
    )
    return manifest.mapInArrow(read_shards, schema)


def _to_arrow_uri(location: Location) -> str:
    """Rewrite the ``s3a`` and ``s3n`` URI schemes to ``s3``, since tasks access the files through Arrow."""
    return re.sub("^s3[an]:", "s3:", location.uri())


def _read_document_batches(
    reader: ShardReader, shard_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for first, stop in slice_bounds(reader.offsets, SLICE_BYTES // 4):
        offsets = reader.offsets[first : stop + 1]
        ids = reader.read(offsets[0], offsets[-1])
        relative_offsets = offsets - offsets[0]
        if as_bytes:
            token_ids = to_binary_array(ids.view(np.uint8), 4 * relative_offsets).cast(
                pa.binary()
            )
        else:
            token_ids = to_list_array(ids.view(np.int32), relative_offsets)
        columns = [
            reader.doc_ids[first:stop],
            shard_offset + offsets[:-1],
            np.diff(offsets),
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
