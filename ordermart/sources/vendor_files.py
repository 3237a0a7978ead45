"""Readers for vendor files: daily JSONL feeds and historical JSON-array exports.

Both are read as text so that malformed JSON can be quarantined verbatim.
"""

import re
from collections.abc import Collection
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.union import union_by_name
from ordermart.sources.files import Location

# Export files to load, mapped to the event type of their records.
EXPORT_EVENT_TYPES = {
    "orders_2023.json": "historical_order",
    "payments_2023.json": "historical_payment",
    "shipments_2023.json": "historical_shipment",
    "refunds_2023.json": "historical_refund",
}

# Sorting feed lines by these columns restores delivery order. A large file is split into blocks
# that are read by separate tasks, and ``line_id`` increases within each block.
LINE_ORDER = ("feed_date", "source_file", "block_start", "line_id")

# A daily feed is either one file or numbered parts such as ``events-00001.jsonl``.
_FEED_OPTIONS = {
    "pathGlobFilter": "{events.jsonl,events-[0-9]*.jsonl}",
    "recursiveFileLookup": "true",
    "lineSep": "\n",
}
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_FOLDER = f"/({_DATE})/[^/]+$"

# An export may be one long line, so it is read in chunks delimited by this character.
_CHUNK_DELIMITER = "}"


def read_feed(
    spark: SparkSession, feed_dir: str, since: date | None = None
) -> DataFrame:
    """The lines of ``<feed_dir>/YYYY-MM-DD/events.jsonl``; other files and folders are skipped."""
    lines = _with_file_metadata(spark.read.options(**_FEED_OPTIONS).text(str(feed_dir)))
    return number_lines(lines.where(F.col("feed_date") >= since) if since else lines)


def feed_folder_sizes(spark: SparkSession, feed_dir: str) -> dict[str, int]:
    """Map each date directory's name to its size in bytes. An increase indicates a new delivery."""
    root = Location(spark, feed_dir)
    return {
        name: (root / name).size()
        for name in root.glob("*")
        if re.fullmatch(_DATE, name)
    }


def read_feed_folders(
    spark: SparkSession, feed_dir: str, dir_names: Collection[str]
) -> DataFrame:
    """Read feed lines from the given date directories without listing any others."""
    patterns = [(Location(spark, feed_dir) / name).pattern for name in dir_names]
    return number_lines(
        _with_file_metadata(spark.read.options(**_FEED_OPTIONS).text(patterns))
    )


def stream_feed(spark: SparkSession, feed_dir: str, **options: str) -> DataFrame:
    """Read feed lines as a stream. Call ``number_lines`` on each micro-batch to add ``line_id``."""
    raw_lines = spark.readStream.options(**_FEED_OPTIONS, **options).text(str(feed_dir))
    return _with_file_metadata(raw_lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the missing ``LINE_ORDER`` columns to lines read directly from files or from a table."""
    defaults = {
        "source_file": F.lit("events.jsonl"),
        "block_start": F.lit(0).cast("long"),
        "line_id": F.monotonically_increasing_id(),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in lines.columns
    }
    return lines.withColumns(missing_columns)


def read_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Recursively read export files into rows of ``file_path`` and a ``file_text`` chunk.

    A file's chunks are consecutive rows in one partition, so no task holds a whole file in memory. Spark's
    file listing skips empty files and directories such as ``_old``, so the files are listed explicitly.
    """
    root = Location(spark, export_dir)
    entries = list(root.walk())
    dirs = {entry.rpartition("/")[0] for entry in entries}
    names = [
        entry
        for entry in entries
        if entry.rpartition("/")[2] in EXPORT_EVENT_TYPES and entry not in dirs
    ]
    hidden_dirs = [
        root / directory
        for directory in dirs
        if directory.rpartition("/")[2].startswith(("_", "."))
    ]
    chunks = spark.read.text(
        [directory.pattern for directory in (root, *hidden_dirs)],
        lineSep=_CHUNK_DELIMITER,
        recursiveFileLookup=True,
        pathGlobFilter="{" + ",".join(EXPORT_EVENT_TYPES) + "}",
    ).selectExpr(
        "replace(url_decode(replace(_metadata.file_path, '+', '%2B')), ':///', ':/') AS file_path",
        "_metadata.file_size",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value",
    )
    prefix = unquote(root.uri()).replace(":///", ":/")
    paths = spark.createDataFrame(
        pa.table(
            {"file_path": pa.array([f"{prefix}/{name}" for name in names], pa.utf8())}
        )
    )

    # The reader strips delimiters and any byte order mark. Use the file size to tell if the last chunk had a delimiter.
    file_window = Window.partitionBy("file_path").orderBy("place")
    bytes_read = F.sum(F.octet_length("value") + 1).over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    has_delimiter = F.lead("place").over(file_window).isNotNull() | (
        F.col("file_size") - bytes_read
    ).isin(0, 3)
    text = F.concat("value", F.when(has_delimiter, _CHUNK_DELIMITER).otherwise(""))
    return union_by_name(chunks, paths).select(
        "file_path", F.coalesce(text, F.lit("")).alias("file_text")
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    feed_date = F.regexp_extract("_metadata.file_path", _DATE_FOLDER, 1).try_cast(
        "date"
    )
    return raw_lines.where(feed_date.isNotNull()).select(
        feed_date.alias("feed_date"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
