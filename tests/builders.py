"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.schemas import EVENTS_RAW, TableSpec


class Stop(Exception):
    """Simulates a job being killed."""


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_df(spark: SparkSession, spec: TableSpec, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(arrow_table(spec, rows), spec.schema)


def event(event_type: str, payload: object, **envelope: object) -> dict:
    """Build a raw event. A string or ``None`` payload is used as is; anything else is serialized to JSON."""
    payload_text = (
        payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    )
    return {"event_type": event_type, "payload": payload_text, **envelope}


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a raw events DataFrame. Event order follows argument order unless the rows override it."""
    defaults = {"vendor": "sender", "ingested_at": utc_datetime("2025-01-01")}
    rows_with_ids = (
        {"event_id": f"e{index:04}", **defaults, **row}
        for index, row in enumerate(rows)
    )
    return make_df(spark, EVENTS_RAW, *rows_with_ids)


def feed_line(
    event_id: object, event_type: str = "order_created", **fields: object
) -> str:
    return json.dumps({"event_id": event_id, "event_type": event_type, **fields})


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")


def list_files(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def fail_once(
    monkeypatch, cls: type, method_name: str, predicate=lambda instance: True
) -> None:
    """Patch a method to raise ``Stop`` the first time it is called on an instance matching ``predicate``."""
    original = getattr(cls, method_name)
    failed_instances = []

    def wrapper(instance, *args, **kwargs):
        if not failed_instances and predicate(instance):
            failed_instances.append(instance)
            raise Stop
        return original(instance, *args, **kwargs)

    monkeypatch.setattr(cls, method_name, wrapper)
