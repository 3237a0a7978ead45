import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart.jobs.loads import insert_new_rows
from ordermart.operators.union import union_by_name
from ordermart.schemas import FACT_ORDERS, LONG, STAR_SCHEMA, STRING, TableSpec, columns
from ordermart.sources.files import Location
from ordermart.sources.table import BatchRejectedError, Table
from tests.builders import list_files, make_df
from tests.compare import assert_same_rows

STOCK = TableSpec("stock", columns(key=STRING, value=LONG), key=("key",))
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table(STOCK)


@pytest.fixture
def stock(spark):
    return lambda **values: make_df(
        spark, STOCK, *({"key": k, "value": v} for k, v in values.items())
    )


def test_loads_are_applied_in_order(table, stock):
    assert table.read().collect() == []
    table.append(stock(a=1, b=1, c=1))
    table.append(stock(a=2))
    snapshot_df = table.read()
    assert table.upsert(stock(a=3, d=None), clear=stock(b=0, d=0)) == 2
    table.append(stock(b=4))
    assert_same_rows(table.read(), [("a", 3), ("b", 4), ("c", 1), ("d", None)])
    table.overwrite(table.read().where("value > 3"))
    assert_same_rows(table.read(), [("b", 4)])
    assert_same_rows(snapshot_df, [("a", 1), ("a", 2), ("b", 1), ("c", 1)])
    assert len(table.superseded_folders()) == 4


@pytest.mark.parametrize("base_rows", [0, 30_000])
def test_compacting_many_upserts_preserves_rows(
    spark, table, stock, monkeypatch, base_rows
):
    monkeypatch.setattr("ordermart.sources.table.MAX_LIVE_LOADS", 3)
    table.append(
        spark.range(base_rows).selectExpr("md5(string(id)) AS key", "id AS value")
    )
    table.append(stock(a=0, b=0, c=0, d=0))
    expected, rng = [(key, 0) for key in "abcd"], random.Random(5)
    for step in range(1, 7):
        upsert_key, delete_key, append_key = rng.sample("abcde", 3)
        table.upsert(stock(**{upsert_key: step}), clear=stock(**{delete_key: None}))
        table.append(stock(**{append_key: -step}))
        expected = [row for row in expected if row[0] not in (upsert_key, delete_key)]
        expected += [(upsert_key, step), (append_key, -step)]
    assert_same_rows(table.read().where("length(key) = 1"), expected)
    assert table.read().count() == base_rows + len(expected)
    assert any("load_no=1/" in path for path in table.read().inputFiles()) == bool(
        base_rows
    )


def test_read_cost_stays_bounded_as_loads_accumulate(table, stock, monkeypatch):
    monkeypatch.setattr("ordermart.sources.table.MAX_LIVE_LOADS", 4)
    monkeypatch.delattr(Location, "glob")
    for step in range(20):
        table.append(stock(a=step))
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 4
    assert_same_rows(table.read(), [("a", step) for step in range(20)])


def test_large_upserts_are_compacted_immediately(table, stock, monkeypatch):
    monkeypatch.setattr("ordermart.sources.table.LARGE_UPSERT_BYTES", 1)
    table.append(stock(a=1, b=1))
    table.upsert(stock(a=2, c=2))
    assert all("load_kind=full" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 2)])


@pytest.mark.parametrize(("changed", "is_broadcast"), [(10, True), (60_000, False)])
def test_read_broadcasts_keys_only_for_small_upserts(
    spark, table, capsys, changed, is_broadcast
):
    table.append(
        spark.range(80_000).selectExpr("md5(string(id)) AS key", "0L AS value")
    )
    table.upsert(
        spark.range(changed).selectExpr("md5(string(id)) AS key", "1L AS value")
    )
    counts = table.read().groupBy("value").count()
    assert dict(counts.collect()) == {0: 80_000 - changed, 1: changed}
    counts.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_relatively_small_upserts_do_not_shuffle_table(
    spark, table, stock, capsys, monkeypatch, tmp_path
):
    monkeypatch.setattr("ordermart.sources.table.SMALL_UPSERT_BYTES", 1)
    origin_path = str(tmp_path / "origin")
    spark.range(30_000).selectExpr(
        "md5(string(id)) AS key", "id AS value"
    ).write.parquet(origin_path)
    table.create(origin=origin_path)
    table.upsert(stock(a=1))
    table.read().explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_load_writes_each_day_to_one_file_with_timestamp_statistics(
    spark, warehouse, as_if_large
):
    hourly_df = (
        spark.range(24 * 20)
        .repartition(6)
        .selectExpr("string(id) order_id", "timestamp(id * 3600) created_at")
    )
    warehouse.table(FACT_ORDERS).append(
        union_by_name(make_df(spark, FACT_ORDERS), hourly_df)
    )
    files = [pq.ParquetFile(path) for path in Path(warehouse.path).rglob("*.parquet")]
    dates_per_file = [
        {time.date() for time in file.read()["created_at"].to_pylist()}
        for file in files
    ]
    assert len(files) > 1 and sum(map(len, dates_per_file)) == 20
    col_index = FACT_ORDERS.column_names.index("created_at")
    assert all(
        file.metadata.row_group(0).column(col_index).statistics
        for file in files
        if file.metadata.num_rows
    )
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


@pytest.mark.parametrize("write", [Table.append, Table.overwrite, Table.upsert])
def test_partial_write_failure_preserves_existing_rows(spark, table, stock, write):
    table.append(stock(a=1))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "'a' AS key", "if(id = 99, raise_error('executor lost'), id) AS value"
    )
    with pytest.raises(SPARK_ERRORS):
        write(table, failing_df)
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(stock(a=2))
    assert_same_rows(table.read(), [("a", 2)])


def test_rejected_and_empty_batches_do_not_modify_files(warehouse, table, stock):
    table.append(stock(a=1))
    files_before = list_files(warehouse.path)
    valid_df = stock(b=2)
    for invalid_df in (
        valid_df.union(valid_df.withColumn("key", F.lit(None))),
        valid_df.drop("value"),
        valid_df.withColumn("extra", F.lit(1)),
        valid_df.withColumn("value", F.lit("2")),
    ):
        with pytest.raises(BatchRejectedError):
            table.append(invalid_df)
    assert table.append(stock()) == table.upsert(stock()) == 0
    assert list_files(warehouse.path) == files_before


def test_origin_is_read_only(spark, warehouse, table, stock, tmp_path):
    origin_path = str(tmp_path / "origin")
    stock(a=1, b=1).write.parquet(origin_path)
    files_before = list_files(origin_path)
    table.create(origin=origin_path)
    table.upsert(stock(b=2))
    assert_same_rows(
        Table.open(spark, f"{warehouse.path}/stock").read(), [("a", 1), ("b", 2)]
    )
    assert list_files(origin_path) == files_before


def test_corrupt_table_fails_load_instead_of_reading_as_empty(
    warehouse, table, stock, configure
):
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    table.append(stock(a=1))
    for path in Path(warehouse.path).rglob("*.parquet"):
        path.write_text("damaged on purpose for the test")
    with pytest.raises(SPARK_ERRORS):
        insert_new_rows(table, stock(a=2))


def test_star_schema_is_created_once_and_queryable_with_sql(spark, warehouse):
    assert warehouse.create_tables() == [spec.name for spec in STAR_SCHEMA]
    warehouse.register_views()
    warehouse.table(FACT_ORDERS).append(make_df(spark, FACT_ORDERS, {"order_id": "a"}))
    assert warehouse.create_tables() == []
    assert_same_rows(spark.sql("SELECT order_id FROM fact_orders"), [("a",)])
    assert all(spark.table(spec.name).schema == spec.schema for spec in STAR_SCHEMA)
