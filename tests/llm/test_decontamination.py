import numpy as np
import pytest

from ordermart.llm.bm25 import K1, B, Bm25Index
from ordermart.llm.decontamination import drop_contaminated, find_leaks
from tests.compare import assert_same_rows
from tests.llm.corpus import edge_case_rows, generate_text, table

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(24, 1)
ANSWER = generate_text(8, 2)
LONG_ITEM = generate_text(300, 3)


@pytest.fixture
def items(spark):
    rows = [
        (1, QUESTION, ANSWER),
        (1, QUESTION, ANSWER),
        (2, LONG_ITEM, None),
        (3, None, None),
        (4, "ka", "lo"),
    ]
    return table(spark, [*rows, (None, "", "这是一个用于测试的句子")], ITEMS_SCHEMA)


@pytest.mark.parametrize("threshold", [0.15, 0.4, 0.8])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng, n_terms = np.random.default_rng(0), 400
    entries = [rng.zipf(1.3, rng.integers(1, 20)) % n_terms for _ in range(203)]
    queries = [
        rng.zipf(1.2, rng.integers(0, 90)) % (n_terms + 1) - 1 for _ in range(300)
    ]

    term_freqs = np.array([np.bincount(entry, minlength=n_terms) for entry in entries])
    lengths = term_freqs.sum(axis=1, keepdims=True)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    weights = (
        np.log(1 + (len(entries) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        * term_freqs
        * (K1 + 1)
    )
    weights /= term_freqs + K1 * (1 - B + B * lengths / lengths.mean())
    expected_scores = (
        np.array([np.isin(np.arange(n_terms), query) for query in queries])
        @ weights.T
        / weights.sum(axis=1)
    )

    index = Bm25Index(np.concatenate(entries), lengths.ravel(), n_terms)
    query_ids, entry_ids, scores = index.search(
        np.concatenate(queries), np.array(list(map(len, queries))), threshold
    )
    assert len(scores) > 10
    assert sorted(zip(query_ids, entry_ids)) == list(
        zip(*np.nonzero(expected_scores >= threshold))
    )
    assert scores == pytest.approx(expected_scores[query_ids, entry_ids])


def test_detects_benchmark_item_at_any_offset(spark, items):
    rows = [
        (
            n,
            f"{generate_text(n, 100 + n)} {QUESTION} {ANSWER} {generate_text(n % 3 * 70, 500 + n)}",
        )
        for n in range(200)
    ]
    leaks_df = find_leaks(table(spark, rows), items).drop("text_hash")
    assert_same_rows(leaks_df, [(n, 1, 1.0, 1.0, 1.0) for n in range(200)])


@pytest.mark.parametrize("index_bytes", [1000, 1 << 20])
def test_detects_modified_copies_without_false_positives(spark, items, index_bytes):
    words = f"{QUESTION} {ANSWER}".split()
    rows = [
        (1, "“" + ",\n".join(words).upper() + "”"),
        (2, " ".join(words[:10] + ["changed"] + words[11:])),
        (3, f"{QUESTION} {generate_text(50, 7)}"),
        (4, f"{generate_text(5000, 8)} {LONG_ITEM}"),
        (5, "前言这是一个用于测试的句子。"),
        (6, " ".join(sorted(words))),
        (7, f"{generate_text(50, 9)} {ANSWER}"),
        (8, "ka lo"),
    ]
    leaks_df = find_leaks(
        table(spark, rows + edge_case_rows()), items, index_bytes=index_bytes
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(1, 1), (2, 1), (3, 1), (4, 2), (5, None)],
    )


def test_single_13_gram_match_counts_as_leak(spark, items):
    words = LONG_ITEM.split()
    long_excerpts = [words[start : start + 13] for start in range(288)] + [
        words[70:220]
    ]
    short_excerpts = [words[start : start + 12] for start in range(289)] + [
        words[:12] + ["gap"] + words[12:24]
    ]
    rows = [
        (n, " ".join(["before"] * n + excerpt + ["after"] * (n % 3)))
        for n, excerpt in enumerate(long_excerpts + short_excerpts)
    ]
    leaks_df = find_leaks(table(spark, rows), items)
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(n, 2) for n in range(len(long_excerpts))],
    )


def test_detects_common_word_overlap_despite_low_retrieval_score(spark):
    prefix = "which of these is the one that is"
    items_df = table(
        spark,
        [(n, f"{prefix} rare{n} odd{n}", f"first{n} second{n}") for n in range(20)],
        ITEMS_SCHEMA,
    )
    leaks_df = find_leaks(
        table(
            spark,
            [
                (1, f"{generate_text(500, 1)} {prefix} {generate_text(500, 2)}"),
                (2, prefix[:-3]),
            ],
        ),
        items_df,
    )
    metrics_df = leaks_df.selectExpr(
        "doc_id", "item_id", "question_overlap", "retrieval_score BETWEEN 0.001 AND 0.1"
    )
    assert_same_rows(metrics_df, [(1, n, 0.8, True) for n in range(20)])


def test_scores_are_independent_of_index_sharding(spark):
    rows = [(n, generate_text(30 + n, n), None) for n in range(12)]
    items_df = table(spark, [*rows, (12, None, None), (13, "ka", "lo")], ITEMS_SCHEMA)
    docs_df = table(spark, [(n, " ".join(text.split()[3:-3])) for n, text, _ in rows])
    single_shard_rows = [tuple(row) for row in find_leaks(docs_df, items_df).collect()]
    assert len(single_shard_rows) == len(rows)
    assert_same_rows(find_leaks(docs_df, items_df, index_bytes=400), single_shard_rows)


def test_only_contaminated_rows_are_dropped(spark, items, as_if_large):
    docs_df = table(
        spark,
        [*edge_case_rows(), (108, LONG_ITEM), (None, LONG_ITEM), (None, LONG_ITEM)],
    )
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), edge_case_rows())
    assert drop_contaminated(docs_df, items.limit(0)).count() == docs_df.count()
