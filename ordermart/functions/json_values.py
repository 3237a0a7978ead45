"""Strict JSON parsing and typed access to the parsed values.

Accessors return SQL strings rather than ``Column`` objects. Payload expressions are generated for
dozens of keys, and sending one string to the JVM is far faster than a call per expression node.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class JsonValue:
    """The value at ``path`` within the variant returned by the SQL expression ``source``."""

    source: str
    path: str = "$"

    def __getitem__(self, key: str) -> "JsonValue":
        """Return the value at ``key``; dots denote nested keys."""
        return JsonValue(
            self.source, self.path + "".join(f'["{part}"]' for part in key.split("."))
        )

    def cast(self, sql_type: str) -> str:
        """Cast the value to ``sql_type``; null if it is missing, null or cannot be cast."""
        return (
            f"try_variant_get({self.source}, {quoted(self.path)}, {quoted(sql_type)})"
        )

    @property
    def variant(self) -> str:
        """The value as a variant. A missing key yields SQL null; a JSON null does not."""
        return self.source if self.path == "$" else self.cast("variant")

    @property
    def text(self) -> str:
        """The unquoted string, or the JSON text of any other non-null value."""
        return self.cast("string")

    @property
    def elements(self) -> str:
        """An array's elements; null for any other value."""
        return self.cast("array<variant>")

    @property
    def is_object(self) -> str:
        return f"({self.cast('struct<>')} IS NOT NULL)"

    @property
    def is_string(self) -> str:
        return f"(schema_of_variant({self.variant}) <=> 'STRING')"

    @property
    def array_length(self) -> str:
        """An array's length, computed without copying its elements; null for any other value."""
        return f"array_size({self.cast('array<struct<>>')})"

    @property
    def scalar_kind(self) -> str:
        """The JSON type: ``string``, ``number``, ``boolean`` or ``null``; SQL null for objects and arrays."""
        return f"""map('STR', 'string', 'BOO', 'boolean', 'VOI', 'null',
                       'BIG', 'number', 'DEC', 'number', 'DOU', 'number'
                   )[left(schema_of_variant({self.variant}), 3)]"""


# The parsed document added by ``with_parsed_json``.
DOCUMENT = JsonValue("_document", "$[0]")


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Parse the SQL expression ``text`` into ``DOCUMENT``; null unless it is exactly one JSON value.

    Spark's parser stops at the end of the first value, so it would accept ``{"a": 1} junk`` or two
    concatenated lines. The text is therefore parsed as ``[text, checksum]``: the checksum is the
    second element only if the text is exactly one value.
    """
    column_name = DOCUMENT.source
    checksum = f"xxhash64({text})"
    is_single_value = f"{JsonValue(column_name, '$[1]').cast('bigint')} = {checksum}"
    return df.withColumn(
        column_name,
        F.expr(f"try_parse_json(concat('[', {text}, ',', {checksum}, ']'))"),
    ).withColumn(
        column_name, F.expr(f"CASE WHEN {is_single_value} THEN {column_name} END")
    )
