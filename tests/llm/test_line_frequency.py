import random
import re
from collections import Counter

from ordermart.llm.line_frequency import (
    LineFilterConfig,
    clean_documents,
    evaluate_documents,
)
from ordermart.llm.text_statistics import COUNT_COLUMNS
from tests.compare import assert_same_rows
from tests.llm.corpus import edge_case_rows, generate_text, table

SCHEMA = "doc_id long, text string, source string"
RULES = LineFilterConfig(max_line_docs=2)


def reference_text_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "é\n", "\n", "\r\n", "#", "<🙂> ", "\x0b", "\xa0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(100)
    ] + edge_case_rows()
    evaluated_df = evaluate_documents(
        table(spark, [(*row, None) for row in rows], SCHEMA)
    )
    assert_same_rows(
        evaluated_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_text_counts(text or "")) for n, text in rows],
    )


def test_base_filter_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([f"w{n}" for n in range(n_distinct)] + ["same"] * n_repeated)

    rows = [
        (1, make_text(49, 0), "a"),
        (2, make_text(50, 0), "b"),
        (3, make_text(30, 30), "c"),
        (4, make_text(30, 31), "d"),
    ]
    evaluated_df = evaluate_documents(table(spark, rows, SCHEMA)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(
        evaluated_df,
        [(1, True, False), (2, False, True), (3, False, True), (4, True, False)],
    )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark, as_if_large
):
    boilerplate = generate_text(60, 0)
    rows = [
        (1, f"Page 1 of 9!\n{generate_text(60, 1)}\n\n---\n{boilerplate}", "shop"),
        (2, f"  page 22 OF 30\n{generate_text(60, 2)}\n\n---\n{boilerplate}", "shop"),
        (3, f"Page 3, of 9\n{generate_text(10, 3)}\n\n---\n{boilerplate}", "shop"),
        (4, f"Page 4 of 9\n{generate_text(60, 4)}\nPage 4 of 9\nPage 4 of 9", "blog"),
        *[(5, f"Page 5 of 9\n{generate_text(60, 5)}", "blog")] * 3,
        *[
            (None, f"Page 6 of 9\n{generate_text(60, seed)}", None)
            for seed in (6, 7, 8)
        ],
    ]
    docs_df = table(spark, rows, SCHEMA)
    assert_same_rows(
        evaluate_documents(docs_df, RULES).select(
            "doc_id", "n_removed_lines", "n_removed_words", "depleted", "kept"
        ),
        [
            (1, 2, 64, False, True),
            (2, 2, 64, False, True),
            (3, 2, 64, True, False),
            (4, 0, 0, False, True),
        ]
        + [(5, 0, 0, False, True), (None, 1, 4, False, True)] * 3,
    )
    cleaned_df = clean_documents(docs_df, RULES)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(n, f"{generate_text(60, n)}\n\n---") for n in (1, 2)] + [
        (None, generate_text(60, seed)) for seed in (6, 7, 8)
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), expected + [row[:2] for row in rows[3:7]]
    )


def test_line_removal_also_requires_exceeding_max_line_share(spark):
    rows = [
        (n, generate_text(60, n) + "\nshared line" * (n < 3), "shop") for n in range(10)
    ]
    docs_df = table(spark, rows, SCHEMA)
    for max_share, expected_count in ((0.25, 3), (0.35, 0)):
        evaluated_df = evaluate_documents(
            docs_df, LineFilterConfig(max_line_docs=2, max_line_share=max_share)
        )
        assert evaluated_df.where("n_removed_lines > 0").count() == expected_count


def test_default_line_threshold_is_independent_of_host_size(spark):
    texts = [f"{generate_text(60, 1)}\nRead more"] * 11 + [generate_text(60, 2)] * 10
    rows = [
        (n, text, host) for host in ("large", "small") for n, text in enumerate(texts)
    ]
    filler_rows = [(n, generate_text(6, n), "large") for n in range(len(texts), 6000)]
    evaluated_df = evaluate_documents(table(spark, rows + filler_rows, SCHEMA)).where(
        f"doc_id < {len(texts)}"
    )
    expected = [(n, 2, False) for n in range(11)] + [
        (n, 0, True) for n in range(11, 21)
    ]
    assert_same_rows(
        evaluated_df.select("doc_id", "n_removed_lines", "kept"), expected * 2
    )
