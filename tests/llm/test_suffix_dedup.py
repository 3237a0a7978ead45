import os
import random

import numpy as np
import pytest

from ordermart.llm.suffix_dedup import remove_duplicate_substrings
from ordermart.llm.suffix_sort import build_suffix_array
from tests.compare import sort_rows
from tests.llm.corpus import edge_case_rows, generate_text, table
from tests.llm.definitions import reference_removal


def collect_results(df) -> list[tuple]:
    return sort_rows(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    )


def make_suffixes_and_groups() -> tuple[np.ndarray, np.ndarray]:
    text = np.random.default_rng(0).integers(2, size=519, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(text, 12), np.repeat(
        [5, 3, 9, 4], [1, 400, 7, 100]
    )


@pytest.mark.parametrize("bases", [None, [1, 0, 1_000_003]], ids=["sound", "colliding"])
def test_suffix_array_is_exact_and_stable(bases):
    suffixes, group_ids = make_suffixes_and_groups()
    suffix_array, lcp = build_suffix_array(suffixes, group_ids, bases)
    assert suffix_array.tolist() == sorted(
        range(508), key=lambda i: ([5, 3, 9, 4].index(group_ids[i]), bytes(suffixes[i]))
    )
    expected_lcp = [
        (
            len(os.path.commonprefix([bytes(suffixes[a]), bytes(suffixes[b])]))
            if group_ids[a] == group_ids[b]
            else -1
        )
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert lcp.tolist() == [-1, *expected_lcp]


def test_unresolved_hash_collision_raises():
    with pytest.raises(ArithmeticError):
        build_suffix_array(*make_suffixes_and_groups(), bases=[1])


def test_substring_deduplication_matches_brute_force(spark, as_if_large):
    passage = generate_text(60, 0)
    rows = [
        (
            n,
            f"{generate_text(40, n)} {passage[: 80 + 3 * n]}|{generate_text(n, 50 + n)}",
        )
        for n in range(1, 40)
    ]
    rows += [
        (-1, "A" + passage[200:299] + "B"),
        (-2, "C" + passage[200:300] + "D"),
        (60, passage),
        (61, passage),
    ]
    rows += [
        (62, passage[:50]),
        (63, passage[50:100]),
        (64, "short copy"),
        (65, "short copy"),
        (66, "é🙂" * 200),
    ]
    rows += edge_case_rows()[:7]
    assert collect_results(
        remove_duplicate_substrings(table(spark, rows))
    ) == reference_removal(rows, 100)


@pytest.mark.parametrize(
    ("length", "shard_occurrences"), [(1, 2048), (11, 3), (100, 2), (150, 2048)]
)
def test_matches_reference_across_lengths_shards_and_batches(
    spark, configure, length, shard_occurrences
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=1 + length // 4)) for _ in range(4)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for n in rng.sample(range(999), 150)
    ]
    result_df = remove_duplicate_substrings(
        table(spark, rows), length, shard_occurrences
    )
    assert collect_results(result_df) == reference_removal(rows, length)


def test_only_rows_with_same_id_and_text_count_as_one_document(spark):
    duplicate_text, shared_id_text, null_id_text = (
        generate_text(50, seed)[:200] for seed in range(3)
    )
    rows = [(1, duplicate_text)] * 4 + [
        (2, f"A{shared_id_text}"),
        (2, f"B{shared_id_text}"),
        (None, f"A{null_id_text}"),
        (None, f"B{null_id_text}"),
    ]
    removed_counts = sort_rows(
        remove_duplicate_substrings(table(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert removed_counts == [(None, 0), (None, 200), *[(1, 0)] * 4, (2, 0), (2, 200)]
