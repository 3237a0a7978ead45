"""Format chat logs as training text, deduplicating the cumulative snapshots of each conversation.

A chat service logs the full history with every request, so a conversation of n exchanges is stored
n times, each a prefix of the next. Every prefix gets a rolling hash: the running sum of per-turn
hashes of content and position. An anti-join keeps the maximal conversations, whose full hash matches
no proper prefix. The join uses only hashes, with identical conversations and shared prefixes
deduplicated first. The turns of the maximal conversations are then rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.ordered import OrderedGroups
from ordermart.sources.scratch import materialize_to_parquet

# Conversations are split into parts spanning this many turn numbers to limit row size.
TURNS_PER_PART = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML.

    ``defused`` lists replacements that escape special tokens in roles and texts to prevent turn injection.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    defused: tuple[tuple[str, str], ...] = (("<|im_", "<| im_"),)
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations that are not a prefix of another, keeping the lowest id among duplicates.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``, ``part``
    (0 for turn numbers below ``part_turns``), ``n_copies`` (occurrences in the log), ``n_turns``, ``text``
    and ``loss_spans`` (end-exclusive code point ranges of each trained turn's text and closing).

    Conversations are compared by role and text; ``turn`` only determines the order. Null turn numbers
    sort first, and ties are broken by a hash of role and text. Duplicate rows count once. A null role
    becomes ``unknown`` and a null text becomes empty. Rows with a null ``conv_id`` form one
    conversation. Turns are never truncated, extra columns are ignored, and empty input produces
    no rows.
    """
    turns_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns(
        {
            "digest": F.md5(F.concat_ws(":", F.length("role"), "role", "text")),
            "part": F.floor(F.greatest("turn", F.lit(0)) / part_turns),
        }
    )
    parts_df = (
        turns_df.join(
            _deduplicate_prefixes(turns_df.drop("role", "text").distinct()),
            ["conversation", "part"],
        )
        .groupBy("conversation", "part", "n_copies")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "digest", "role", "text"))
            ).alias("turns")
        )
        .withColumn(
            "turns", F.transform("turns", lambda turn: _render_turn(turn, template))
        )
    )
    return parts_df.select(
        "conversation.conv_id",
        "part",
        "n_copies",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"])), ""
        ).alias("text"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def _deduplicate_prefixes(digests_df: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations, returning ``conversation``, ``part`` and ``n_copies`` for the rest."""
    # Turn hashes have 92 bits, so their decimal sums are exact for any conversation length.
    hex_digest = F.md5(F.concat_ws(":", "position", "digest"))
    high, low = (
        F.conv(F.substring(hex_digest, start, length), 16, 10)
        for start, length in ((1, 11), (12, 12))
    )
    turn_hash = (high.cast("decimal(14)") * 16**12 + low.cast("decimal(15)")).cast(
        "decimal(28)"
    )
    ordered_turns = OrderedGroups.of(
        digests_df, ["conversation"], ["turn", "digest"]
    ).with_row_number("position")
    hashed_df = materialize_to_parquet(
        ordered_turns.with_totals("prefix", "whole", turn_hash).rows.drop(
            "turn", "digest"
        )
    )

    canonical_id = F.struct(F.min("conversation.conv_id").alias("conv_id")).alias(
        "conversation"
    )
    distinct_df = (
        hashed_df.where("position = 1")
        .groupBy("whole")
        .agg(canonical_id, F.count("*").alias("n_copies"))
    )
    prefixes_df = (
        hashed_df.where("position > 1")
        .select(F.col("prefix").alias("whole"))
        .distinct()
    )
    maximal_df = distinct_df.join(prefixes_df, "whole", "left_anti").drop("whole")
    return (
        hashed_df.select("conversation", "part")
        .distinct()
        .join(maximal_df, "conversation")
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    def escape_special_tokens(text: Column) -> Column:
        for marker, replacement in template.defused:
            text = F.replace(text, F.lit(marker), F.lit(replacement))
        return text

    return F.struct(
        F.concat(
            F.lit(template.opening),
            escape_special_tokens(turn["role"]),
            F.lit(template.separator),
        ).alias("head"),
        F.concat(escape_special_tokens(turn["text"]), F.lit(template.closing)).alias(
            "body"
        ),
        turn["role"].isin(*template.trained_roles).alias("is_trained"),
    )


def _loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(rendered_turns, initial_value, accumulate_spans)["spans"]
