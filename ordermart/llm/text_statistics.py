"""Text counts and ratios, computed with Spark built-in functions only.

A word is a run of characters other than ASCII whitespace. Each step below is a separate
projection, so that words are split only once and Catalyst can prune unused statistics.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.documents import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def compute_text_counts(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col`` as ``carried`` plus the ``COUNT_COLUMNS`` for each row. Null text has zero counts.

    ``word_chars`` counts the code points in words and ``n_symbols`` those matching ``SYMBOL_PATTERN``.
    ``n_dup_lines`` counts the lines that contain a word and duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any word trigram that occurs more than once in the text.
    """
    return _with_text_counts(docs, passthrough_col).select(
        "carried", *(F.col(name).cast("long") for name in COUNT_COLUMNS)
    )


def compute_text_features(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col`` as ``carried`` plus numeric model features for each row. Features are never null."""

    def safe_ratio(numerator: Column | str, denominator: str) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    def char_ratio(char_class: str) -> Column:
        return safe_ratio(_count_chars(char_class, "marks"), "word_chars")

    features = {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "distinct_word_share": safe_ratio(F.size(F.array_distinct("words")), "n_words"),
        "repeat_word_share": safe_ratio("n_repeat_words", "n_words"),
        "dup_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "symbol_share": safe_ratio("n_symbols", "word_chars"),
        "upper_case_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio(r"\p{N}"),
        "non_letter_share": char_ratio(r"\P{L}"),
        "exclamations_per_word": safe_ratio(_count_chars("[!?]", "marks"), "n_words"),
        "stops_per_word": safe_ratio(_count_chars("[.,;:]", "marks"), "n_words"),
    }
    return _with_text_counts(docs, passthrough_col).select(
        "carried", *(value.alias(name) for name, value in features.items())
    )


def _with_text_counts(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    tokenized = docs.select(
        passthrough_col.alias("carried"),
        extract_words(text_or_empty()).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        # Strip lowercase letters and whitespace, the bulk of prose, so character class counts scan less text.
        F.regexp_replace(text_or_empty(), r"[\p{Ll}\s]+", "").alias("marks"),
    )
    return _with_repeat_words(tokenized).withColumns(
        {
            "n_words": F.size("words"),
            "word_chars": F.length(F.array_join("words", "")),
            "n_symbols": _count_chars(SYMBOL_PATTERN, "marks"),
            "n_lines": F.size("lines"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        }
    )


def _count_chars(char_class: str, text_col: str) -> Column:
    return F.length(text_col) - F.length(
        F.regexp_replace(text_col, f"{char_class}+", "")
    )


def _with_repeat_words(tokenized: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by sorting each text's n-grams, which keeps long texts at O(n log n).

    Candidate duplicates are found by sorting longs that pack an n-gram's hash in the high bits and its
    position in the low bits. Sorting those few candidates by their words makes the count exact.
    """
    words = F.col("words")

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    candidates = _filter_adjacent_duplicates(
        "hashed", lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_adjacent_duplicates(
        "suspects", lambda candidate: candidate["window"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.array(*(ngram["start"] + n for n in range(REPEAT_WINDOW))),
    )
    return (
        tokenized.withColumn(
            "hashed", F.sort_array(F.transform(starts, pack_hash_and_position))
        )
        .withColumn("suspects", F.sort_array(F.transform(candidates, resolve_ngram)))
        .withColumn(
            "n_repeat_words", F.size(F.array_distinct(F.flatten(covered_positions)))
        )
    )


def _filter_adjacent_duplicates(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same key as an adjacent element."""
    return F.filter(
        sorted_col,
        lambda item, i: (key(item) == key(F.get(sorted_col, i - 1)))
        | (key(item) == key(F.get(sorted_col, i + 1))),
    )
