import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crewmart.llm.simhash import (
    Ring,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.brute_force import find_components, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("bucket_chain", "per_segment"), [(1, 1), (2, 2), (3, 5), (4, 14)]
)
def test_every_four_bit_difference_has_a_bucket_with_viable_chains(
    bucket_chain, per_segment
):
    ring = Ring(4, bucket_chain)
    assert len(ring.bucket_masks()) == per_segment * ring.segments
    bit_positions = np.array(list(combinations(range(64), 4)), np.uint64)
    diff_masks = (np.uint64(1) << bit_positions).sum(axis=1)
    is_covered = np.zeros(len(diff_masks), bool)
    for table_idx, mask in enumerate(ring.bucket_masks()):
        is_viable = diff_masks & mask == 0
        for length in range(1, ring.segments + 1):
            chain_diffs = (
                diff_masks & ring.chain_masks(length)[table_idx // per_segment]
            )
            is_viable &= np.bitwise_count(chain_diffs) <= ring.budget(length)
        is_covered |= is_viable
    assert is_covered.all()


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(0, 10), (10**8, 10), (10**10, 25), (10**12, 70)]
)
def test_buckets_stay_small_as_the_corpus_grows(fingerprints, tables):
    masks = Ring.for_corpus(4, fingerprints).bucket_masks()
    assert len(masks) == tables
    assert fingerprints >> int(np.bitwise_count(masks).min()) < 1000


@pytest.mark.parametrize(
    ("max_distance", "bucket_chain", "tile_rows"),
    [
        (0, 2, 50),
        (1, 2, 50),
        (4, 2, 8192),
        (4, 2, 20),
        (7, 2, 50),
        (4, 3, 20),
        (2, 4, 50),
    ],
)
def test_connected_components_match_brute_force(
    spark, max_distance, bucket_chain, tile_rows
):
    rng = random.Random(max_distance)
    ring = Ring(max_distance, bucket_chain)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), max_distance + rng.randint(0, 1))
        )
    # Add a dense cluster in which nearly every pair is linked.
    fingerprints = sorted(
        {*fingerprints, *(flip_random_bits(fingerprints[2], 2) for _ in range(300))}
    )

    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    edges = fingerprint_links(fingerprints_df, ring, tile_rows).collect()
    node_index = dict(zip(signed_fingerprints.tolist(), range(len(fingerprints))))
    component_ids = np.arange(len(fingerprints))
    for edge in edges:
        min_id, max_id = sorted(component_ids[node_index[node]] for node in edge)
        component_ids[component_ids == max_id] = min_id
    assert component_ids.tolist() == find_components(fingerprints, max_distance)
    if tile_rows > len(fingerprints):
        assert len(edges) < len(fingerprints) * len(ring.bucket_masks())


def test_near_duplicate_groups_match_brute_force(spark):
    base_text = generate_random_text(1, 600)
    texts = [
        f"{base_text} {generate_random_text(suffix_length, suffix_length)}"
        for suffix_length in range(0, 60, 3)
    ]
    texts += [
        base_text.upper(),
        base_text.replace(" ", "\n "),
        "a b c d e",
        generate_random_text(2, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = list(map(simhash, texts))
    rows = sorted(near_duplicate_groups(documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == find_components(fingerprints, 4)
    assert len({fingerprints[row.doc_id] for row in rows if row.component_id == 0}) > 3


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    texts = ["a", "A", "a", "a", "b", "c", None, ""]
    doc_ids = [None, 5, 3, 3, None, 3, 9, 8]
    input_df = with_conflicting_columns(documents(spark, texts, doc_ids))
    groups = [
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(input_df).collect()
    ]
    assert sorted(groups, key=str) == sorted(
        zip(doc_ids, [3, 3, 3, 3, None, 3, 8, 8]), key=str
    )

    deduplicated_df = drop_near_duplicates(input_df)
    assert (
        deduplicated_df.columns == input_df.columns
        and deduplicated_df.exceptAll(input_df).isEmpty()
    )
    expected = [("", 8), ("a", 3), ("b", None), ("c", 3)]
    assert (
        sorted((row.text, row.doc_id) for row in deduplicated_df.collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
