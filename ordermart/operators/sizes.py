"""How much memory the columns of a DataFrame would take in a broadcast."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTES_PER_VALUE = 24

_size_cache: WeakKeyDictionary[DataFrame, dict[str, int | None]] = WeakKeyDictionary()


def column_sizes(rows: DataFrame) -> list[Column]:
    """Aggregates: the bytes of each column, under its name. Nested values count four times their JSON."""

    def size(name: str, kind: str) -> Column:
        content = "0"
        if kind in ("string", "binary"):
            content = f"octet_length(`{name}`)"
        elif kind.startswith(("array", "map", "struct")):
            content = f"4L * octet_length(to_json(`{name}`))"
        return F.expr(f"sum({_BYTES_PER_VALUE}L + coalesce({content}, 0)) AS `{name}`")

    return [size(*column) for column in rows.dtypes]


def cache_column_sizes(stored: DataFrame, sizes: dict[str, int | None]) -> None:
    """Remember the ``column_sizes`` that were observed while rows were being stored."""
    _size_cache[stored] = sizes


def measure_size(rows: DataFrame, columns: Sequence[str]) -> int:
    """The bytes of some columns. Unless they were noted, this runs a job."""
    sizes = _size_cache.get(rows, {})
    if not sizes.keys() >= set(columns):
        sizes = rows.agg(*column_sizes(rows.select(*columns))).first()
    return sum(sizes[name] or 0 for name in columns)
