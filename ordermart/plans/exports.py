"""Parse historical JSON-array exports into raw events, rejected records and load metrics."""

import codecs
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.functions.json_text import (
    JsonScanner,
    json_value_to_text,
    parse_json_members,
)
from ordermart.functions.json_values import quoted
from ordermart.functions.times import to_utc
from ordermart.operators.dedupe import keep_first
from ordermart.operators.joins import broadcast_if_small
from ordermart.operators.union import union_by_name
from ordermart.plans.ingest import ACCEPTED, is_accepted, is_rejected, load_metrics
from ordermart.schemas import EXPORT_REJECTS
from ordermart.sources.scratch import materialize_to_parquet
from ordermart.sources.vendor_files import EXPORT_EVENT_TYPES

# Record keys that supply the event time and vendor, in priority order.
EXPORT_TIME_KEYS = (
    "created_at",
    "order_date",
    "payment_date",
    "shipped_at",
    "refund_date",
)
EXPORT_VENDOR_KEYS = ("vendor_id", "vendor")
UNKNOWN_VENDOR = "unknown"

EXPORT_ORDER = ("file_path", "element_no")

# Approximate size, in characters, of each output batch and each part of a quarantined file.
PART_CHARS = 4 << 20

# JSON values treated as a missing vendor: null, false, zero, and empty strings, arrays and objects.
_EMPTY_VALUE = r'^(null|false|""|-?0(\.0+)?([eE].*)?|\[\s*\]|\{\s*\})\z'
# Matches the surrogates that "surrogateescape" produces for invalid UTF-8 bytes.
_UNDECODABLE = re.compile(f"[{chr(0xDC80)}-{chr(0xDCFF)}]")

_SPLIT_COLUMNS = {
    "file_path": pa.string(),
    "part_no": pa.int32(),
    "position": pa.int32(),
    "gap": pa.string(),
    "payload": pa.string(),
    "is_broken": pa.bool_(),
}


def validate_exports(files: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per array element of each export, with a ``verdict`` and the event columns.

    ``files`` holds the ``file_text`` of each ``file_path``, in one row or in consecutive rows of one
    partition. Files of any size are split into elements incrementally. Each element is validated
    independently, so an invalid record does not affect the others. Payloads keep the raw record text.

    Exports have no ids, so the event id is a hash of the file name and the record's canonical JSON.
    It is stable across folders and runs, regardless of whitespace or key order. Records with
    duplicate keys or more than 1,000 levels of nesting are hashed from their raw text instead.

    A file that is not a single UTF-8 JSON array counts as one rejected record. Rows with a null
    verdict are not counted: they are file-level placeholders or later parts of a rejected file.
    """
    file_name = F.substring_index("file_path", "/", -1)
    exports = files.where(file_name.isin(*EXPORT_EVENT_TYPES)).select(
        "file_path", F.col("file_text").cast("binary")
    )
    elements = exports.mapInArrow(
        _split_files, from_arrow_schema(pa.schema(_SPLIT_COLUMNS))
    ).hint("rebalance")
    event_types = ", ".join(
        f"'{name}', '{event_type}'" for name, event_type in EXPORT_EVENT_TYPES.items()
    )
    parsed = materialize_to_parquet(
        elements.withColumns(
            {"file_name": file_name, "members": parse_json_members("payload")}
        ).selectExpr(
            *_SPLIT_COLUMNS,
            "sha2(concat(file_name, ':', coalesce(to_json(try_parse_json(payload)), payload)), 256) AS event_id",
            f"map({event_types})[file_name] AS event_type",
            f"{_event_time(run_time)} AS event_time",
            f"{_vendor()} AS vendor",
        )
    )

    malformed_files = broadcast_if_small(parsed.where("is_broken").select("file_path"))
    is_object = F.col("payload").startswith("{")
    records = parsed.join(malformed_files, "file_path", "left_anti").withColumns(
        {
            "element_no": F.col("position"),
            "verdict": F.when(is_object, ACCEPTED).when(~is_object, "not_object"),
            "rejected_text": F.when(~is_object, F.col("payload")),
        }
    )
    fragments = F.sort_array(
        F.collect_list(
            F.struct("position", F.concat_ws("", "gap", "payload").alias("text"))
        )
    )
    quarantined = (
        parsed.join(malformed_files, "file_path", "left_semi")
        .groupBy("file_path", "part_no")
        .agg(F.array_join(fragments["text"], "").alias("rejected_text"))
        .withColumn("verdict", F.when(F.col("part_no") == 0, "not_array"))
    )
    return union_by_name(
        records.drop("part_no", "position", "gap", "is_broken"), quarantined
    )


def first_records(judged_records: DataFrame) -> DataFrame:
    """Deduplicate accepted records by event id, keeping the first by file path and position."""
    accepted = judged_records.where(is_accepted() & F.isnotnull("event_id"))
    return keep_first(
        accepted.drop("verdict", "part_no", "rejected_text"), ["event_id"], EXPORT_ORDER
    )


def rejected_records(judged_records: DataFrame) -> DataFrame:
    rejected = judged_records.where(is_rejected() | F.isnotnull("part_no"))
    return rejected.withColumn(
        "reason", F.coalesce("verdict", F.lit("not_array"))
    ).select(*EXPORT_REJECTS.column_names)


def export_metrics(judged_records: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count rejected, inserted and duplicate records per export file."""
    return load_metrics(
        judged_records, inserted, "export", F.col("file_path"), "file_path"
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split files into ``_SPLIT_COLUMNS`` rows whose ``gap`` and ``payload`` concatenate to the file text."""
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    rows, buffered_chars = [], 0
    for path, file_chunks in groupby(chunks, key=itemgetter(0)):
        offset = 0
        for position, (gap, element, is_malformed) in enumerate(
            JsonScanner().elements(_decode_chunks(file_chunks))
        ):
            text = gap + (element or "")
            if not text.isascii() and _UNDECODABLE.search(text):
                gap = _UNDECODABLE.sub("?", text)
                element = None
                is_malformed = True
            rows.append(
                (path, offset // PART_CHARS, position, gap, element, is_malformed)
            )
            offset += len(text)
            if (buffered_chars := buffered_chars + len(path) + len(text)) > PART_CHARS:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_SPLIT_COLUMNS))
                )
                rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SPLIT_COLUMNS)))


def _decode_chunks(chunks: Iterable[tuple[str, bytes]]) -> Iterator[str]:
    return codecs.iterdecode(map(itemgetter(1), chunks), "utf-8", "surrogateescape")


def _event_time(run_time: datetime) -> str:
    """Build SQL for the text of the first time key present (even if null), defaulting to the run time."""
    raw_time = (
        f"coalesce({', '.join(f'members[{quoted(key)}]' for key in EXPORT_TIME_KEYS)})"
    )
    return f"if({raw_time} IS NULL, {quoted(to_utc(run_time).isoformat())}, {json_value_to_text(raw_time)})"


def _vendor() -> str:
    values = (f"members[{quoted(key)}]" for key in EXPORT_VENDOR_KEYS)
    cases = (
        f"WHEN {value} NOT RLIKE {quoted(_EMPTY_VALUE)} THEN {json_value_to_text(value)}"
        for value in values
    )
    return f"CASE {' '.join(cases)} ELSE '{UNKNOWN_VENDOR}' END"
