"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from fundmill.llm.golay import (
    build_error_patterns,
    generate_fuzzy_keys,
    find_nearby_codewords,
    plan_hash_tables,
)
from fundmill.llm.shingles import hash_shingles
from fundmill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from fundmill.scratch import materialize
from fundmill.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    many_examples,
    reference_clusters,
    reference_simhash,
    generate_text,
    shingles,
    with_passthrough_values,
)
from tests.support import assert_same_rows, settings

PATTERNS = build_error_patterns()
ROWS = [
    *EDGE_CASE_ROWS,
    *((20 + i, f"{generate_text(600)} {generate_text(i, seed=1)}") for i in range(12)),
    (None, generate_text(600).upper()),
    (40, f"{generate_text(50, seed=2)} " * 4000),
]


def get_bucket_keys(fingerprints: list[int], max_distance: int) -> list[set[int]]:
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    keys_by_fingerprint = {fingerprint: set() for fingerprint in signed.tolist()}
    for keys, key_fingerprints in generate_fuzzy_keys(
        signed, plan_hash_tables(max_distance), PATTERNS
    ):
        for key, key_fingerprint in zip(
            keys.tolist(), key_fingerprints.tolist(), strict=True
        ):
            keys_by_fingerprint[key_fingerprint].add(key)
    return [keys_by_fingerprint[fingerprint] for fingerprint in signed.tolist()]


@many_examples
@given(edge_case_texts, st.integers(1, 5), st.integers(1, 40))
def test_chunked_shingle_hashes_match_full_text_hashes(text, n_words, chunk_bytes):
    hashes = [
        value
        for chunk in hash_shingles(text.encode(), n_words, chunk_bytes)
        for value in chunk.tolist()
    ]
    assert hashes == [
        xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, n_words)
    ]


def test_word_decodes_to_one_or_six_codewords():
    rows, indices = find_nearby_codewords(np.arange(0, 1 << 23, 101), PATTERNS)
    assert set(np.bincount(rows)) == {1, 6}
    assert set(indices) == set(range(4096))


@pytest.mark.parametrize("fingerprint", [0, 2**64 - 1, 0x9E3779B97F4A7C15])
def test_all_fingerprints_within_hamming_distance_three_share_a_bucket_key(fingerprint):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    neighbours = (np.array(flip_masks, np.uint64) ^ np.uint64(fingerprint)).view(
        np.int64
    )
    (base_keys,) = get_bucket_keys([fingerprint], 3)
    matches = [
        key_fingerprints[np.isin(keys, list(base_keys))]
        for keys, key_fingerprints in generate_fuzzy_keys(
            neighbours, plan_hash_tables(3), PATTERNS
        )
    ]
    assert len(np.unique(np.concatenate(matches))) == len(flip_masks)


@pytest.mark.parametrize("max_distance", range(9))
def test_pairs_at_each_supported_distance_share_a_bucket_key(max_distance):
    rng = random.Random(max_distance)
    originals = [rng.getrandbits(64) for _ in range(1000)]
    neighbours = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), max_distance))
        for value in originals
    ]
    assert all(
        a & b
        for a, b in zip(
            get_bucket_keys(originals, max_distance),
            get_bucket_keys(neighbours, max_distance),
            strict=True,
        )
    )


def test_random_fingerprints_rarely_collide():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 30_000)
    keys = np.sort(
        np.concatenate(
            [
                keys
                for keys, _ in generate_fuzzy_keys(
                    fingerprints, plan_hash_tables(3), PATTERNS
                )
            ]
        )
    )
    assert (keys[1:] == keys[:-1]).sum() < 100


def test_unsupported_distance_raises():
    with pytest.raises(ValueError, match="the most is 8"):
        plan_hash_tables(9)


@pytest.mark.parametrize("block_size", [8, 512])
def test_grouping_handles_transitive_matches_and_skewed_buckets(spark, block_size):
    rng, fingerprints = random.Random(0), []
    for n_flips in (3, 3, 4):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(40):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(20) for _ in range(250)] + [
        fingerprints[50]
    ] * 200
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    groups = reference_clusters(signed)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        actual = group_fingerprints(
            create_local_dataframe(
                spark, enumerate(signed), "key long, fingerprint long"
            ),
            3,
            block_size,
        )
        assert_same_rows(
            actual.select("key", "group"),
            [(key, min(groups[value])) for key, value in enumerate(signed)],
        )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    groups = reference_clusters(fingerprints)
    rows = []
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints, strict=True):
        member_ids = [
            row[0]
            for row, other in zip(ROWS, fingerprints, strict=True)
            if other in groups[fingerprint]
        ]
        rows.append(
            (
                doc_id,
                fingerprint - (fingerprint >> 63 << 64),
                min({*member_ids} - {None}, default=None),
                len(member_ids),
            )
        )
    return rows


def test_group_id_is_min_doc_id_in_connected_component(spark, expected):
    assert max(size for *_, size in expected) > 5
    assert_same_rows(find_near_duplicate_groups(documents(spark, ROWS)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, expected):
    representatives = {
        row
        for row, (doc_id, _, group_id, _) in zip(ROWS, expected, strict=True)
        if doc_id == group_id
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, ROWS)),
        with_passthrough_values(representatives),
    )


def test_deduplication_shuffles_text_only_once(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(materialize(documents(spark, EDGE_CASE_ROWS))).explain(
            "formatted"
        )
    exchanges = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum(bool(re.search(r"\b(row|text)#", columns)) for columns in exchanges) == 1
