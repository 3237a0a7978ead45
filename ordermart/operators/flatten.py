"""Flatten JSON objects of unknown schema and depth into one row per leaf."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.json_values import DOCUMENT, JsonValue, with_parsed_json
from ordermart.operators.projection import select_once
from ordermart.sources.scratch import checkpointed

# Number of nesting levels exploded in one pass over the data.
LEVELS_PER_PASS = 4

_VALUE = JsonValue("_value")


def flatten_json(
    df: DataFrame,
    json_column: str,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
    with_roots: bool = False,
) -> DataFrame:
    """Return one row per key with a non-object value, preserving the other input columns.

    Adds the dotted ``key_path``, the ``value_kind``, and the value as ``text_value``,
    ``number_value`` or ``array_length``. Arrays are not exploded. Input that is not a single JSON
    object yields no leaves. If ``with_roots`` is set, each root object also gets a row with a null
    path. ``deduplicate`` drops duplicate rows; it is applied here so that the scan for deeply nested
    documents shuffles only those documents.
    """
    passthrough_columns = [name for name in df.columns if name != json_column]

    def parse_and_explode(documents: DataFrame, with_roots: bool) -> DataFrame:
        as_object = F.expr(
            f"CASE WHEN {DOCUMENT.is_object} THEN {DOCUMENT.variant} END AS _object"
        )
        roots = with_parsed_json(deduplicate(documents), json_column).select(
            *passthrough_columns, as_object
        )
        if with_roots:
            root = "CASE WHEN _object IS NOT NULL THEN parse_json('null') END"
            roots = roots.selectExpr(
                *passthrough_columns,
                f"stack(2, _object, NULL, NULL, {root}) AS (_object, _value)",
            )
        else:
            roots = roots.withColumn("_value", F.lit(None).cast("variant"))
        return _explode_levels(
            roots.withColumn("key_path", F.lit(None).cast("string")),
            passthrough_columns,
        )

    nodes = parse_and_explode(df, with_roots)
    # Only documents with at least this many nested objects can need another pass, so re-read just those.
    nested_object_count = F.regexp_count(json_column, F.lit(r":\s*\{"))
    deep_nodes = parse_and_explode(
        df.where(nested_object_count >= LEVELS_PER_PASS), with_roots=False
    )
    while not (
        pending_objects := checkpointed(deep_nodes.where(F.isnotnull("_object")))
    ).isEmpty():
        deep_nodes = _explode_levels(pending_objects, passthrough_columns)
        nodes = nodes.unionByName(deep_nodes)

    leaves = (
        nodes.where(F.isnotnull("_value"))
        .withColumn("array_length", F.expr(_VALUE.array_length))
        .withColumn(
            "value_kind",
            F.expr(f"if(array_length IS NULL, {_VALUE.scalar_kind}, 'array')"),
        )
    )
    value_columns = (
        "value_kind",
        F.expr(
            f"CASE WHEN value_kind IN ('string', 'boolean') THEN {_VALUE.text} END AS text_value"
        ),
        F.expr(
            f"CASE WHEN value_kind = 'number' THEN {_VALUE.cast('double')} END AS number_value"
        ),
        "array_length",
    )
    return select_once(leaves, [*passthrough_columns, "key_path"], value_columns)


def _explode_levels(nodes: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Explode ``LEVELS_PER_PASS`` levels of each ``_object``; a leaf ``_value`` passes through."""
    member = JsonValue("_member")
    for _ in range(LEVELS_PER_PASS):
        members = nodes.sparkSession.tvf.variant_explode_outer(F.col("_object").outer())
        nodes = (
            nodes.lateralJoin(members.toDF("_position", "_key", "_member"))
            .withColumn("_is_object", F.expr(member.is_object))
            .selectExpr(
                *passthrough_columns,
                "if(_key IS NULL, key_path, concat_ws('.', key_path, _key)) AS key_path",
                "CASE WHEN NOT _is_object THEN coalesce(_member, _value) END AS _value",
                "CASE WHEN _is_object THEN _member END AS _object",
            )
        )
    return nodes
