"""Extract canonical fields from a parsed payload, resolving vendor-specific key aliases.

A field takes its value from the first of its keys that holds a number or a non-empty string. If that
value cannot be parsed, the field is null and later keys are not tried.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ordermart.entities import Field, FieldType
from ordermart.functions.json_values import JsonValue, quoted
from ordermart.functions.times import parse_timestamp

_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def raw_column_name(field_name: str) -> str:
    """Return the name of the column where ``with_fields`` stores a field's raw text before casting."""
    return f"_sent_{field_name}"


def normalize_status(status_expr: str) -> str:
    """Return SQL that trims and lowercases a status."""
    return f"lower(trim({status_expr}))"


def first_valid_value(document: JsonValue, keys: Sequence[str]) -> JsonValue:
    """Return the first value under ``keys`` that is a number or a non-empty string."""
    candidates = ", ".join(document[key].variant for key in keys)
    value = JsonValue("candidate")
    is_valid = f"{value.scalar_kind} IN ('string', 'number') AND {value.text} <> ''"
    return JsonValue(f"get(filter(array({candidates}), candidate -> {is_valid}), 0)")


def extract_keys_as_struct(
    document: JsonValue, keys: Sequence[str], sql_type: str
) -> str:
    """Return SQL that extracts top-level keys in a single pass into struct fields ``k0``, ``k1``, ...

    Fields are named by position because JSON keys are case-sensitive and column names are not.
    """
    named_schema = ", ".join(f"`{key}`: {sql_type}" for key in keys)
    positional_schema = ", ".join(f"k{index}: {sql_type}" for index in range(len(keys)))
    return f"CAST({document.cast(f'struct<{named_schema}>')} AS struct<{positional_schema}>)"


def with_fields(
    df: DataFrame,
    document: JsonValue,
    fields: Sequence[Field],
    conditions: Mapping[Field, str] | None = None,
) -> DataFrame:
    """Add a typed column and a raw text column (see ``raw_column_name``) for each field.

    A field is null in rows that fail its SQL predicate in ``conditions``.

    All keys are first extracted as text in a single pass over the document, which resolves nearly every
    value. Checking JSON types costs several times more, so it is done only where the text is ambiguous.
    """
    source_keys = [key for field in fields for key in field.all_keys]
    top_level_keys = [key for key in dict.fromkeys(source_keys) if "." not in key]
    text_exprs = {key: document[key].text for key in source_keys}
    text_exprs.update(
        {key: f"_texts.k{index}" for index, key in enumerate(top_level_keys)}
    )

    coalesced_exprs = [
        f"coalesce({', '.join(text_exprs[key] for key in field.keys)})"
        for field in fields
    ]
    if conditions:
        coalesced_exprs = [
            f"if({conditions[field]}, {expr}, NULL)"
            for field, expr in zip(fields, coalesced_exprs)
        ]
    raw_columns = [raw_column_name(field.name) for field in fields]
    resolved_exprs = [
        _resolve_field_text(document, field, text_exprs.get(field.shared_key))
        for field in fields
    ]
    input_columns = [f"`{name}`" for name in df.columns]
    return (
        df.selectExpr(
            "*",
            f"{extract_keys_as_struct(document, top_level_keys, 'string')} AS _texts",
        )
        .selectExpr(
            "*",
            *(f"{expr} AS {name}" for expr, name in zip(coalesced_exprs, raw_columns)),
        )
        .selectExpr(
            *input_columns,
            *(f"{expr} AS {name}" for expr, name in zip(resolved_exprs, raw_columns)),
        )
        .selectExpr(
            "*",
            *(f"{_cast_field(document, field)} AS {field.name}" for field in fields),
        )
    )


def _resolve_field_text(
    document: JsonValue, field: Field, fallback_expr: str | None
) -> str:
    """Return SQL that keeps the first non-null text, unless it is empty or may be an object, array or boolean."""
    raw_column = raw_column_name(field.name)
    is_ambiguous = (
        f"left({raw_column}, 1) IN ('', '{{', '[') OR {raw_column} IN ('true', 'false')"
    )
    text_expr = f"if({is_ambiguous}, {first_valid_value(document, field.keys).text}, {raw_column})"
    if fallback_expr is None:
        return text_expr
    is_known_status = f"{normalize_status(fallback_expr)} IN ({', '.join(map(quoted, field.vocabulary))})"
    return (
        f"coalesce({text_expr}, CASE WHEN {is_known_status} THEN {fallback_expr} END)"
    )


def _cast_field(document: JsonValue, field: Field) -> str:
    raw_column = raw_column_name(field.name)
    match field.kind:
        case FieldType.TEXT:
            return raw_column
        case FieldType.STATUS:
            return normalize_status(raw_column)
        case FieldType.TIME:
            return parse_timestamp(raw_column)
        case FieldType.NUMBER:
            # Scientific notation is accepted in JSON numbers, but not in numeric strings.
            is_number = f"NOT {first_valid_value(document, field.keys).is_string}"
            return f"""CASE WHEN if(contains({raw_column}, 'E'), {is_number},
                                    {raw_column} RLIKE {quoted(_NUMBER_PATTERN)})
                            THEN try_cast({raw_column} AS double) END"""
