"""Parse feed lines into raw events, rejected lines and load metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.json_text import json_value_to_text, parse_json_members
from ordermart.functions.json_values import quoted
from ordermart.operators.dedupe import keep_first
from ordermart.operators.projection import select_once
from ordermart.operators.union import union_by_name
from ordermart.schemas import FEED_ENVELOPE, FEED_REJECTS
from ordermart.sources.vendor_files import LINE_ORDER

# Any ``verdict`` other than these two is a rejection reason.
ACCEPTED, BLANK = "accepted", "blank"


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def is_rejected() -> Column:
    return ~F.col("verdict").isin(ACCEPTED, BLANK)


def validate_feed_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each feed line and extract the event columns from accepted lines.

    A line is rejected only if its event cannot be stored. Payloads are not validated, because the
    event log must retain data that can't be interpreted yet. The payload is preserved verbatim, as
    are members outside the envelope schema, which are collected in the JSON object
    ``other_members``. ``line_text`` is kept only for rejected lines.
    """
    verdict = rf"""CASE WHEN members['event_id'] LIKE '"_%"' THEN '{ACCEPTED}'
                        WHEN members IS NOT NULL
                        THEN if(line_text RLIKE '^\\s*\\{{', 'no_event_id', 'not_object')
                        WHEN line_text RLIKE '(?U)\\S' THEN 'malformed'
                        ELSE '{BLANK}' END"""
    other_members = f"map_filter(members, (key, _) -> key NOT IN ({', '.join(map(quoted, FEED_ENVELOPE))}))"
    serialized = f"transform(map_entries({other_members}), m -> concat(to_json(CAST(m.key AS variant)), ':', m.value))"
    return (
        select_once(
            lines, lines.columns, [parse_json_members("line_text").alias("members")]
        )
        .withColumn("verdict", F.expr(verdict))
        .withColumn("members", F.when(is_accepted(), F.col("members")))
        .withColumn("line_text", F.when(is_rejected(), F.col("line_text")))
        .selectExpr(
            *lines.columns,
            "verdict",
            *(
                f"{_json_field_text(key)} AS {key}"
                for key in ("event_id", "event_type", "event_time", "vendor")
            ),
            "nullif(members['payload'], 'null') AS payload",
            f"{_json_field_text('ingested_at')} AS source_ingested_at",
            f"nullif(concat('{{', array_join({serialized}, ','), '}}'), '{{}}') AS other_members",
        )
    )


def first_lines(judged_lines: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by event id, keeping the first even if later ones differ."""
    accepted = judged_lines.where(is_accepted()).drop("verdict", "line_text")
    return keep_first(accepted, ["event_id"], LINE_ORDER)


def rejected_lines(judged_lines: DataFrame) -> DataFrame:
    rejected = judged_lines.where(is_rejected()).withColumnRenamed("verdict", "reason")
    return rejected.select(*FEED_REJECTS.column_names)


def feed_metrics(judged_lines: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count blank, rejected, inserted and duplicate lines per feed date."""
    return load_metrics(
        judged_lines, inserted, "feed", F.col("feed_date").cast("string"), "source_file"
    )


def load_metrics(
    validated: DataFrame,
    inserted: DataFrame,
    kind: str,
    source: Column,
    file_column: str,
) -> DataFrame:
    """Count load outcomes per ``source``. Accepted records that were not ``inserted`` are duplicates.

    Inserted rows are excluded if their file (``file_column``) does not appear in ``validated``.
    """
    source = source.alias("source_name")
    outcomes = union_by_name(
        validated.select(source, file_column, "verdict"),
        inserted.select(source, file_column, F.lit(True).alias("inserted")),
    )
    counts = {
        "total_count": F.count("verdict"),
        "blank_count": F.count_if(F.col("verdict") == BLANK),
        "rejected_count": F.count_if(is_rejected()),
        "inserted_count": F.count("inserted"),
        "duplicate_count": F.count_if(is_accepted()) - F.count("inserted"),
    }
    return (
        outcomes.groupBy("source_name", file_column)
        .agg(
            F.bool_or(F.isnull("inserted")).alias("is_judged"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
        .where("is_judged")
        .groupBy(F.lit(kind).alias("source_kind"), "source_name")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def _json_field_text(key: str) -> str:
    return json_value_to_text(f"members[{quoted(key)}]")
