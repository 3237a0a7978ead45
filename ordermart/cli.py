"""Command-line interface with one subcommand per job. Options are derived from each function's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ordermart.entities import ENTITIES, ORDER, PAYMENT, REFUND, SHIPMENT, Entity
from ordermart.jobs import (
    dimensions,
    full,
    gated,
    incremental,
    ingest,
    loads,
    maintenance,
    sketches,
    summary,
)
from ordermart.jobs.key_change import apply_key_mapping_change
from ordermart.jobs.nightly import release_batches, run_nightly
from ordermart.jobs.quality import write_quality_report
from ordermart.models.outcomes import OUTCOME_MODELS
from ordermart.plans.currency import RateCalendar
from ordermart.plans.dimensions import customers
from ordermart.plans.orders import get_latest_staged_orders
from ordermart.queries.catalogue import QUERIES
from ordermart.schemas import FACT_ORDERS, STAGED_ORDERS
from ordermart.session import build_session
from ordermart.sources.csv_files import read_rate_sheet
from ordermart.sources.parquet import read_parquet, stream_parquet
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import checkpointed
from ordermart.sources.vendor_files import read_feed, stream_feed
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming import feed as feed_streams
from ordermart.streaming import orders as order_streams
from ordermart.streaming import payments as payment_streams
from ordermart.streaming.runner import StreamRun
from ordermart.streaming.summary import start_daily_summary

# Streaming jobs that read the raw log, with the entities each one consumes.
LOG_STREAM_JOBS = {
    "order-state": (order_streams.start_order_state, [ORDER]),
    "shipment-tracking": (order_streams.start_shipment_tracking, [SHIPMENT]),
    "daily-summary": (start_daily_summary, [ORDER, PAYMENT, REFUND]),
    "payment-windows": (payment_streams.start_failure_windows, [PAYMENT]),
    "payment-matching": (payment_streams.start_payment_matching, [ORDER, PAYMENT]),
    "orphan-refunds": (payment_streams.start_orphan_refunds, [ORDER, REFUND]),
}

OPTIONS = {
    "exports": {"help": "folder of historical JSON exports"},
    "feed": {"help": "folder of YYYY-MM-DD/events.jsonl files"},
    "log": {"help": "folder of the raw log"},
    "warehouse": {"help": "folder of the warehouse"},
    "staged": {"help": "Parquet data of staged order versions"},
    "rates": {"help": "CSV sheet of NGN per USD"},
    "csv": {"help": "folder for CSV output"},
    "reports": {"help": "folder for quality reports"},
    "target": {"help": "folder to write to"},
    "output": {
        "help": "new folder for the result as Parquet; without it, some rows are shown"
    },
    "data": {"help": "folder of <table>.parquet data sets, or a warehouse"},
    "table": {"help": "name of a warehouse table"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run; default: now",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day after the one to summarise",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "first date folder to read; default: all",
    },
    "until": {"type": datetime.fromisoformat, "help": "last ingestion time to take"},
    "before": {
        "type": datetime.fromisoformat,
        "help": "learn from what happened before this",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "report dates; default: yesterday",
    },
    "all_dates": {"action": "store_true", "help": "summarise the whole history"},
    "core_keys": {
        "action": "store_true",
        "help": "read only the long-standing payload keys",
    },
    "drop_repeats": {
        "action": "store_true",
        "help": "keep only the latest load of each id",
    },
    "threshold": {"type": Fraction, "help": "greatest share of anomalies that passes"},
    "batches": {
        "nargs": "+",
        "metavar": "ENTITY:DATE",
        "help": "halted batches, such as order:2025-01-09, or all",
    },
    "keys": {
        "type": json.loads,
        "help": 'new key lists as JSON, such as {"order": {"currency": ["ccy", "cur"]}}',
    },
    "rebuild": {
        "action": "store_true",
        "help": "store the summary anew instead of using the stored one",
    },
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "interval": {
        "help": "such as '1 minute'; without it, the stream ends once it has caught up"
    },
    "batch_bytes": {"help": "bytes of input per micro-batch"},
    "stream": {"choices": LOG_STREAM_JOBS},
    "model": {"choices": OUTCOME_MODELS},
    "model_dir": {"help": "folder of the saved model"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "Spark SQL over the warehouse's tables"},
}


def create_tables(spark: SparkSession, warehouse: str) -> None:
    """Create any missing star schema tables."""
    _print_json({"created": Warehouse(spark, warehouse).create_tables()})


def load_history(
    spark: SparkSession,
    exports: str,
    log: str,
    run_time: datetime | None = None,
    output: str | None = None,
) -> None:
    """Load historical exports into the raw log."""
    _write_or_show(
        ingest.load_history(spark, exports, log, run_time).orderBy("source_name"),
        output,
    )


def ingest_feed(
    spark: SparkSession,
    feed: str,
    log: str,
    run_time: datetime | None = None,
    since: date | None = None,
    output: str | None = None,
) -> None:
    """Ingest the daily feed files into the raw log."""
    _write_or_show(
        ingest.ingest_feed(spark, feed, log, run_time, since).orderBy("source_name"),
        output,
    )


def transform(
    spark: SparkSession,
    log: str,
    warehouse: str,
    csv: str,
    until: datetime | None = None,
    run_time: datetime | None = None,
    core_keys: bool = False,
) -> None:
    """Normalise and load the events ingested since the last run."""
    stores = RawLog(spark, log), Warehouse(spark, warehouse)
    _print_counts(
        incremental.run_incremental(
            *stores, csv, until, run_time, _resolve_entities(core_keys)
        )
    )


def reprocess(
    spark: SparkSession,
    log: str,
    warehouse: str,
    reports: str,
    dates: Sequence[date] | None = None,
    all_dates: bool = False,
    run_time: datetime | None = None,
    core_keys: bool = False,
) -> None:
    """Load the full raw log into the fact tables, then write the summary and the quality report."""
    stores = RawLog(spark, log), Warehouse(spark, warehouse)
    report_dates = "all" if all_dates else dates or "yesterday"
    _print_counts(
        full.reprocess_log(
            *stores, reports, report_dates, run_time, _resolve_entities(core_keys)
        )
    )


def gated_load(
    spark: SparkSession,
    log: str,
    warehouse: str,
    threshold: Fraction = gated.ANOMALY_THRESHOLD,
    run_time: datetime | None = None,
    output: str | None = None,
) -> None:
    """Load the raw log, halting and reporting batches that exceed the anomaly threshold."""
    stores = RawLog(spark, log), Warehouse(spark, warehouse)
    audit_df = gated.run_gated_load(*stores, threshold, run_time)
    _write_or_show(audit_df.where("halted").orderBy("entity", "ingest_date"), output)


def nightly(
    spark: SparkSession,
    feed: str,
    log: str,
    warehouse: str,
    reports: str,
    run_time: datetime | None = None,
    threshold: Fraction = gated.ANOMALY_THRESHOLD,
) -> None:
    """Ingest new feed files, run the quality-gated load, restate the summary and write the quality report."""
    _print_json(
        run_nightly(
            feed,
            RawLog(spark, log),
            Warehouse(spark, warehouse),
            reports,
            run_time,
            threshold,
        )
    )


def release(
    spark: SparkSession,
    log: str,
    warehouse: str,
    batches: Sequence[str],
    run_time: datetime | None = None,
    output: str | None = None,
) -> None:
    """Load batches halted by a nightly run and report the outcome of each record."""
    batch_keys = None
    if list(batches) != ["all"]:
        batch_keys = [
            (entity, date.fromisoformat(day))
            for entity, day in (batch.split(":") for batch in batches)
        ]
    _write_or_show(
        release_batches(
            RawLog(spark, log), Warehouse(spark, warehouse), batch_keys, run_time
        ),
        output,
    )


def change_keys(
    spark: SparkSession,
    log: str,
    warehouse: str,
    keys: Mapping[str, Mapping[str, Sequence[str]]] | None = None,
    run_time: datetime | None = None,
    output: str | None = None,
) -> None:
    """Update facts and summary to match a full rebuild with the current or given key mapping; report corrections."""
    entities = {entity.name: entity for entity in ENTITIES}
    entities |= {
        name: entities[name].with_keys(keys_by_field)
        for name, keys_by_field in (keys or {}).items()
    }
    stores = RawLog(spark, log), Warehouse(spark, warehouse)
    _write_or_show(
        apply_key_mapping_change(*stores, list(entities.values()), run_time), output
    )


def build(
    spark: SparkSession,
    exports: str,
    feed: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> None:
    """Build a warehouse end to end from exports and feed files."""
    full.build_warehouse(spark, exports, feed, warehouse, run_time)


def merge_orders(spark: SparkSession, staged: str, warehouse: str) -> None:
    """Merge staged orders into the orders fact table, and their customers into the customer dimension."""
    target = Warehouse(spark, warehouse)
    staged_df = read_parquet(spark, STAGED_ORDERS.schema, staged)
    _print_counts({FACT_ORDERS.name: loads.merge_staged_orders(target, staged_df)})
    dimensions.merge_customers(target, customers(staged_df))


def upsert_orders(spark: SparkSession, staged: str, warehouse: str) -> None:
    """Upsert staged orders into the normalised orders table, overwriting every field."""
    batch_df = checkpointed(
        get_latest_staged_orders(read_parquet(spark, STAGED_ORDERS.schema, staged))
    )
    table = Warehouse(spark, warehouse).table(ORDER.normalized)
    _print_counts({table.spec.name: loads.upsert_rows(table, batch_df)})


def restate(
    spark: SparkSession, staged: str, warehouse: str, run_time: datetime | None = None
) -> None:
    """Upsert staged order corrections and rebuild the summary for the affected dates."""
    batch_df = checkpointed(
        get_latest_staged_orders(read_parquet(spark, STAGED_ORDERS.schema, staged))
    )
    dates = summary.upsert_and_restate(
        Warehouse(spark, warehouse), {ORDER: batch_df}, run_time
    )
    _print_json({"restated": list(map(str, dates))})


def summarize(
    spark: SparkSession,
    warehouse: str,
    run_date: date | None = None,
    all_dates: bool = False,
    run_time: datetime | None = None,
) -> None:
    """Write the daily summary for yesterday or for all dates."""
    target = Warehouse(spark, warehouse)
    if all_dates:
        _print_json({"rows": summary.summarize(target, None, run_time)})
    else:
        _print_json({"rows": summary.summarize_yesterday(target, run_date, run_time)})


def check_quality(
    spark: SparkSession,
    log: str,
    warehouse: str,
    reports: str,
    run_time: datetime | None = None,
) -> None:
    """Run the data quality checks and write the daily report."""
    _print_json(
        write_quality_report(
            RawLog(spark, log), Warehouse(spark, warehouse), reports, run_time
        )
    )


def refresh_dimensions(spark: SparkSession, warehouse: str, csv: str) -> None:
    """Rebuild the four dimensions and export them as CSV."""
    _print_json(dimensions.refresh_dimensions(Warehouse(spark, warehouse), csv))


def enrich_dimensions(spark: SparkSession, log: str, warehouse: str) -> None:
    """Populate customer emails and the product dimension from order payloads."""
    stores = Warehouse(spark, warehouse), RawLog(spark, log)
    dimensions.enrich_customers(*stores)
    dimensions.rebuild_products(*stores)


def convert_orders(
    spark: SparkSession, warehouse: str, rates: str, output: str | None = None
) -> None:
    """Convert order amounts to naira (NGN)."""
    calendar = RateCalendar.of(read_rate_sheet(spark, rates))
    orders_df = Warehouse(spark, warehouse).read(FACT_ORDERS)
    _write_or_show(calendar.convert(orders_df, "gross_amount", "created_at"), output)


def count_customers(
    spark: SparkSession,
    warehouse: str,
    rebuild: bool = False,
    output: str | None = None,
) -> None:
    """Estimate distinct customers per vendor and month from sketches stored in the warehouse."""
    target = Warehouse(spark, warehouse)
    if rebuild or not target.table(sketches.CUSTOMER_SKETCHES).exists():
        sketches.rebuild_customer_sketches(target)
    _write_or_show(sketches.estimate_active_customers(target), output)


def screen_feed(
    spark: SparkSession,
    feed: str,
    log: str,
    warehouse: str,
    rebuild: bool = False,
    output: str | None = None,
) -> None:
    """Check which feed event ids may already be in the raw log, using a Bloom filter stored in the warehouse."""
    target = Warehouse(spark, warehouse)
    if rebuild or not target.table(sketches.EVENT_ID_FILTER).exists():
        sketches.rebuild_event_id_filter(target, RawLog(spark, log))
    _write_or_show(
        sketches.probe_event_id_filter(target, read_feed(spark, feed)), output
    )


def dedupe_log(spark: SparkSession, log: str, target: str) -> None:
    """Write a deduplicated copy of the raw log."""
    maintenance.write_deduplicated_log(RawLog(spark, log), target)


def compact(
    spark: SparkSession, warehouse: str, table: str, drop_repeats: bool = False
) -> None:
    """Compact a table into a single load and list the superseded directories."""
    target = Warehouse(spark, warehouse).existing_tables()[table]
    if drop_repeats:
        maintenance.drop_repeats(target)
    else:
        target.compact()
    _print_json({"superseded": target.superseded_folders()})


def stream_ingest(
    spark: SparkSession,
    feed: str,
    log: str,
    checkpoint: str,
    interval: str | None = None,
    batch_bytes: str | None = None,
) -> None:
    """Ingest feed files into the raw log as they land."""
    feed_df = stream_feed(spark, feed, **_rate_limit_options(batch_bytes))
    config = StreamRun(checkpoint, interval)
    feed_streams.start_ingest(feed_df, RawLog(spark, log), config).awaitTermination()


def stream_dedupe(
    spark: SparkSession,
    feed: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    batch_bytes: str | None = None,
) -> None:
    """Stream feed events to the target, dropping duplicates of recently seen events."""
    feed_df = stream_feed(spark, feed, **_rate_limit_options(batch_bytes))
    config = StreamRun(checkpoint, interval)
    feed_streams.start_bounded_dedupe(feed_df, target, config).awaitTermination()


def stream_monitor(
    spark: SparkSession,
    feed: str,
    warehouse: str,
    checkpoint: str,
    interval: str | None = None,
    threshold: Fraction = gated.ANOMALY_THRESHOLD,
) -> None:
    """Monitor the feed's daily anomaly rate."""
    target = Warehouse(spark, warehouse)
    config = StreamRun(checkpoint, interval)
    monitor = feed_streams.start_quality_monitor(
        stream_feed(spark, feed), target, config, threshold
    )
    monitor.awaitTermination()


def stream_merge(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    checkpoint: str,
    interval: str | None = None,
    batch_bytes: str | None = None,
) -> None:
    """Merge staged orders into the orders fact table as their files land."""
    staged_df = stream_parquet(
        spark, STAGED_ORDERS.schema, staged, **_rate_limit_options(batch_bytes)
    )
    target = Warehouse(spark, warehouse)
    config = StreamRun(checkpoint, interval)
    order_streams.start_order_merge(staged_df, target, config).awaitTermination()


def stream_log(
    spark: SparkSession,
    stream: str,
    log: str,
    warehouse: str,
    checkpoint: str,
    interval: str | None = None,
    batch_bytes: str | None = None,
) -> None:
    """Run a streaming job that updates warehouse tables from the raw log."""
    start_stream, entities = LOG_STREAM_JOBS[stream]
    events_df = RawLog(spark, log).stream(entities, **_rate_limit_options(batch_bytes))
    start_stream(
        events_df, Warehouse(spark, warehouse), StreamRun(checkpoint, interval)
    ).awaitTermination()


def train(
    spark: SparkSession, model: str, warehouse: str, model_dir: str, before: datetime
) -> None:
    """Train a model on the fact tables and save it."""
    outcome_model = OUTCOME_MODELS[model]
    examples_df = outcome_model.examples(
        *map(Warehouse(spark, warehouse).read, outcome_model.facts)
    )
    outcome_model.train(examples_df, before, model_dir)


def score(
    spark: SparkSession,
    model: str,
    warehouse: str,
    model_dir: str,
    output: str | None = None,
) -> None:
    """Score the rows of a fact table with a saved model."""
    outcome_model = OUTCOME_MODELS[model]
    fact_df = Warehouse(spark, warehouse).read(outcome_model.facts[0])
    _write_or_show(outcome_model.score(PipelineModel.load(model_dir), fact_df), output)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined report or trial run from the query catalogue."""
    _write_or_show(QUERIES[name](spark, data), output)


def sql(
    spark: SparkSession, warehouse: str, statement: str, output: str | None = None
) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    Warehouse(spark, warehouse).register_views()
    _write_or_show(spark.sql(statement), output)


COMMANDS: tuple[Callable[..., None], ...] = (
    create_tables,
    load_history,
    ingest_feed,
    transform,
    reprocess,
    gated_load,
    nightly,
    release,
    change_keys,
    build,
    merge_orders,
    upsert_orders,
    restate,
    summarize,
    check_quality,
    refresh_dimensions,
    enrich_dimensions,
    convert_orders,
    count_customers,
    screen_feed,
    dedupe_log,
    compact,
    stream_ingest,
    stream_dedupe,
    stream_monitor,
    stream_merge,
    stream_log,
    train,
    score,
    query,
    sql,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    command = options.pop("command")
    master = options.pop("master")
    command(spark or build_session(master), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermart", description="Run a warehouse job."
    )
    parser.add_argument(
        "--master", help="Spark master; default: the one spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **OPTIONS[parameter.name],
            )
    return parser


def _resolve_entities(core_keys: bool) -> Sequence[Entity]:
    return [entity.with_core_keys() for entity in ENTITIES] if core_keys else ENTITIES


def _rate_limit_options(batch_bytes: str | None) -> dict[str, str]:
    return {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(100, truncate=False)


def _print_counts(counts: Mapping[str, loads.LoadCounts]) -> None:
    _print_json({table: count._asdict() for table, count in counts.items()})


def _print_json(result: Mapping) -> None:
    print(json.dumps(result, indent=2))
