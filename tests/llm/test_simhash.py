from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from flowsieve.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from flowsieve.operators.skew import ROWS_PER_SALT_SETTING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, make_df

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + extra_words, generate_text("growing", 300 + extra_words))
        for extra_words in range(0, 60, 2)
    ),
    *(
        (200 + i, text)
        for i, text in enumerate(["One", "one\tTWO", "ONE two", "É", "é", "a b c d"])
    ),
]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def compute_expected_groups():
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(fingerprints, find_near_pairs(fingerprints))
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id, other_fp in docs_with_id
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def test_groups_match_brute_force_on_edge_cases_and_chained_near_duplicates(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "fingerprint", "component_id"
    )
    assert_same_rows(near_duplicate_groups(docs_df), compute_expected_groups())


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS), "leader")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # ID 7 has two unrelated texts, so it is the representative of two groups.
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(7,), *{(component_id,) for _, _, component_id in compute_expected_groups()}],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("distance", [1, 3])
def test_linking_connects_all_near_pairs_with_few_edges_in_dense_clusters(
    spark, configure, distance
):
    configure(
        {
            ROWS_PER_SALT_SETTING: 100,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 300,
        }
    )
    rng = Random(0)

    def flip_random_bits(value, count, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    centres = [rng.getrandbits(64) for _ in range(500)]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, rng.randint(1, 4)) for centre in centres),
        *range(512),
    }
    fingerprints = [fp - 2**63 for fp in fingerprints]
    edges = collect_rows(
        link_fingerprints(
            make_df(spark, "fingerprint BIGINT", zip(fingerprints, strict=True)),
            distance,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )
    assert len(edges) < 5 * len(fingerprints)


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="anchors cover"):
        link_fingerprints(make_df(spark, "fingerprint BIGINT", []), 4)
