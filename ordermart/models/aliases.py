"""Suggest which standard field an unmapped payload key is an alias for.

Already mapped keys serve as the training data. Three signals are combined:

* values: the key's values have the same patterns as the field's;
* gaps: the field is missing from the events that contain the key;
* name: the key shares character trigrams with the field's known aliases.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.entities import ENTITIES, Entity
from ordermart.functions.fields import raw_column_name
from ordermart.functions.json_values import quoted
from ordermart.operators.dedupe import keep_first
from ordermart.operators.flatten import flatten_json
from ordermart.plans.events import read_per_entity
from ordermart.sources.scratch import checkpointed

# Suggestions with at least this confidence are marked as worth adding to the alias lists.
MIN_CONFIDENCE = 0.5

# Weight of name similarity in the confidence. Kept low because vendors often abbreviate.
NAME_WEIGHT = 0.25

# Numbers in this range are treated as timestamps in epoch seconds (years 2001 to 2096).
_EPOCH_RANGE = (1e9, 4e9)

_KEY_COLUMNS = ["entity", "key_path"]
_FIELD_COLUMNS = ["entity", "field_name"]
_CANDIDATE_COLUMNS = [*_KEY_COLUMNS, "field_name"]


def suggest_aliases(
    events: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the most likely field and its scores for each entity's unmapped keys.

    Keys whose values match no field are included with a null field and confidence 0.
    """
    profile = checkpointed(_profile_keys(events, entities))
    mapped = profile.where("field_name IS NOT NULL")
    unmapped = profile.where("NOT is_known")

    value_similarities = (
        _pattern_distribution(unmapped, _KEY_COLUMNS, "key_share")
        .join(
            _pattern_distribution(mapped, _FIELD_COLUMNS, "field_share"),
            ["entity", "outline"],
        )
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(
            F.sum(F.sqrt(F.col("key_share") * F.col("field_share"))).alias(
                "value_similarity"
            )
        )
    )
    gap_counts = (
        unmapped.select(
            *_KEY_COLUMNS, F.explode("missing").alias("field_name"), "count"
        )
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.sum("count").alias("gaps_filled"))
    )
    name_factor = 1 - NAME_WEIGHT + NAME_WEIGHT * F.col("name_similarity")
    confidence = F.col("value_similarity") * F.col("gap_share") * name_factor
    scored = (
        unmapped.groupBy(*_KEY_COLUMNS)
        .agg(F.sum("count").alias("event_count"))
        .join(
            value_similarities.join(gap_counts, _CANDIDATE_COLUMNS),
            _KEY_COLUMNS,
            "left",
        )
        .withColumn("gap_share", F.col("gaps_filled") / F.col("event_count"))
        .withColumn("name_similarity", _name_similarity(entities))
        .withColumn("confidence", F.round(F.coalesce(confidence, F.lit(0.0)), 4))
    )
    return keep_first(
        scored, _KEY_COLUMNS, [F.desc("confidence"), "field_name"]
    ).select(
        *_KEY_COLUMNS,
        "event_count",
        F.col("field_name").alias("suggested_field"),
        *(
            F.round(name, 4).alias(name)
            for name in ("value_similarity", "gap_share", "name_similarity")
        ),
        "confidence",
        (F.col("confidence") >= MIN_CONFIDENCE).alias("is_suggested"),
    )


def _profile_keys(events: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Count numbers and non-empty strings by entity, key, value pattern and missing fields.

    ``field_name`` is the key's field in this entity. A key ``is_known`` if any entity of its event
    maps it, so the refund keys in an ``order_refunded`` event are not suggested as order aliases.
    """

    def missing_fields(entity: Entity) -> list[Column]:
        names = (
            F.when(F.isnull(raw_column_name(field.name)), field.name)
            for field in entity.fields
        )
        return [F.concat_ws(" ", *names).alias("missing")]

    entity_records = read_per_entity(
        events.selectExpr("event_type", "payload", "payload AS sent"),
        entities,
        missing_fields,
    ).selectExpr("sent", "readings.entity AS entities", "inline(readings)")
    field_map_sql = _map_literal(
        {
            entity.name: {
                key: field.name for field in entity.fields for key in field.all_keys
            }
            for entity in entities
        }
    )
    return (
        flatten_json(entity_records, "sent")
        .where("value_kind = 'number' OR (value_kind = 'string' AND text_value <> '')")
        .groupBy(
            *_KEY_COLUMNS, "entities", "missing", _value_pattern().alias("outline")
        )
        .count()
        .selectExpr(
            *_KEY_COLUMNS,
            "outline",
            "count",
            "split(missing, ' ') AS missing",
            f"{field_map_sql}[entity][key_path] AS field_name",
            f"exists(entities, name -> {field_map_sql}[name][key_path] IS NOT NULL) AS is_known",
        )
    )


def _value_pattern() -> Column:
    """Map a value to a coarse pattern that ignores vendor-specific punctuation.

    Timestamps share one pattern, numbers map to their order of magnitude, and other strings to
    their character classes and length bucket. This keeps cardinality low however varied the values.
    """
    text = F.col("text_value")
    number = F.col("number_value")
    is_timestamp = number.between(*_EPOCH_RANGE) | text.rlike(
        r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}"
    )
    char_classes = (
        F.when(text.rlike(regex), regex)
        for regex in (r"\p{Lu}", r"\p{Ll}", "[0-9]", "@", " ")
    )
    return (
        F.when(is_timestamp, "time")
        .when(number.isNotNull(), F.round(F.log10(F.abs(number) + 1)).cast("string"))
        .otherwise(F.concat_ws("|", *char_classes, F.floor(F.log2(F.length(text)))))
    )


def _pattern_distribution(
    profile: DataFrame, group_columns: Sequence[str], output_column: str
) -> DataFrame:
    counts = profile.groupBy(*group_columns, "outline").agg(
        F.sum("count").alias("count")
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*group_columns))
    return counts.select(*group_columns, "outline", share.alias(output_column))


def _name_similarity(entities: Sequence[Entity]) -> Column:
    """Return the fraction of the key's trigrams that occur in the field's name or aliases."""
    alias_map_sql = _map_literal(
        {
            entity.name: {
                field.name: " ".join((field.name, *field.keys))
                for field in entity.fields
            }
            for entity in entities
        }
    )
    key_trigrams = _char_trigrams(F.col("key_path"))
    field_trigrams = _char_trigrams(F.expr(f"{alias_map_sql}[entity][field_name]"))
    return F.try_divide(
        F.array_size(F.array_intersect(key_trigrams, field_trigrams)),
        F.array_size(key_trigrams),
    )


def _char_trigrams(names: Column) -> Column:
    """Return the distinct character trigrams of ``names``, tokenized on camelCase and punctuation."""
    words = F.lower(F.regexp_replace(names, r"(?<=\p{Ll})(?=\p{Lu})|[\W_]+", " "))
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(r"(?=(.\S.))"), 1))


def _map_literal(value: Mapping | str) -> str:
    if isinstance(value, str):
        return quoted(value)
    entries = (f"{quoted(key)}, {_map_literal(inner)}" for key, inner in value.items())
    return f"map({', '.join(entries)})"
