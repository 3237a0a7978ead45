import random

import pytest
from xxhash import xxh64_intdigest

from ordermart.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import edge_case_rows, generate_text, table
from tests.llm.definitions import reference_simhash, to_signed_int64


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int = 4) -> list:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text", ["", "One", "a b c", "A b\x0bc\r\nd e", "É é\xa0x y z w", "a b c d " * 9000]
)
def test_fingerprints_match_reference(text):
    assert compute_simhash(text.encode()) == reference_simhash(text)


def test_near_duplicate_groups_match_brute_force(spark, as_if_large):
    rows = [
        (10 * seed + variant, generate_text(900, seed) + f" ending {variant}")
        for seed in range(5)
        for variant in range(6)
    ]
    rows += edge_case_rows()
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and doc_id is not None
        ]
        return min(ids, default=None)

    assert max(map(len, components.values())) > 1
    expected = [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(near_duplicate_groups(table(spark, rows)), expected)


def test_splitting_oversized_buckets_preserves_components(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(
            base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(40, 64), 7))
        )
        for _ in range(300)
    }
    edges_df = find_spanning_edges(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long"),
        bucket_limit=60,
    )
    expected = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert (
        1 < len({id(component) for component in expected.values()}) < len(fingerprints)
    )
    assert connected_components(fingerprints, edges_df.collect()) == expected


def test_hamming_distance_threshold_is_four_bits(spark):
    four_bits_set = 0b1111
    five_bits_set = to_signed_int64(0b11111 << 59)
    edges_df = find_spanning_edges(
        spark.createDataFrame(
            [(0,), (four_bits_set,), (five_bits_set,)], "fingerprint long"
        )
    )
    assert set(edges_df.collect()) == {(four_bits_set, 0)}


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = table(
        spark,
        [
            (2, generate_text(500, 1)),
            (1, generate_text(500, 1).upper()),
            (None, generate_text(500, 1)),
            *edge_case_rows(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (None, 1, 101, 104, 105, 106, 107, 108, 108)],
    )
