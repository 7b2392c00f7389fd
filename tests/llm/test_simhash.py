"""Tests that SimHash clusters match a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from hearthlake.llm import queries, simhash
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support.spark import assert_same_rows, rows_of


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and components[
            a
        ] is not components[b]:
            components[a] |= components[b]
            for member in components[a]:
                components[member] = components[a]
    return [
        (
            doc_id,
            f"{fingerprints[i]:016x}",
            min({rows[member][0] for member in components[i]} - {None}, default=None),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def signed(value):
    return int.from_bytes(value.to_bytes(8), signed=True)


def test_matches_reference_on_sample_data(spark, portal_tables, sample):
    expected = reference_components(sample)
    assert len({row[2] for row in expected}) < len(expected)
    assert_same_rows(queries.simhash_components(spark, portal_tables), expected)


def test_clusters_near_duplicates_transitively(spark, tmp_path):
    words = generate_text(1, 4000).split()
    rows = [(i * 37 % 101, " ".join(words[5 * i :][:3000])) for i in range(100)]
    expected = reference_components(rows)
    assert any(
        a[2] == b[2] and (int(a[1], 16) ^ int(b[1], 16)).bit_count() > 4
        for a, b in combinations(expected, 2)
    )
    assert_same_rows(
        queries.simhash_components(spark, write_documents(tmp_path, rows)), expected
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_tables(spark, tmp_path, as_if_large, rows):
    assert_same_rows(
        queries.simhash_components(spark, write_documents(tmp_path, rows)),
        reference_components(rows),
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, max_distance):
    rng = random.Random(max_distance)
    base = rng.getrandbits(64)
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(500)
    }
    fingerprints |= {base ^ low_bits for low_bits in range(200)} | {
        rng.getrandbits(64) for _ in range(100)
    }
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    pairs_df = simhash.find_hamming_pairs(fingerprints_df, max_distance, max_bucket=16)
    assert_same_rows(pairs_df, [sorted(map(signed, pair)) for pair in expected_pairs])


@given(
    st.integers(0, 7).flatmap(
        lambda d: st.tuples(st.just(d), st.sets(st.integers(0, 63), max_size=d))
    )
)
def test_every_pair_within_max_distance_passes_a_ring_probe(case):
    max_distance, flipped_bits = case
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        not diff_mask & fixed_mask
        and all(
            (diff_mask & mask).bit_count() <= n for n, mask in enumerate(chain_masks, 1)
        )
        for fixed_mask, chain_masks in simhash.build_ring_probes(0, max_distance)
    )


def test_chain_filter_prunes_segment_match_false_positives():
    diff_mask = 0b11 << 22 | 1 << 63
    candidates = [
        chain_masks
        for fixed_mask, chain_masks in simhash.build_ring_probes(0, 2)
        if not diff_mask & fixed_mask
    ]
    assert candidates and all(
        (diff_mask & chain_masks[0]).bit_count() > 1 for chain_masks in candidates
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (8, short_text.upper()),
    ]
    docs_df = make_documents_df(spark, [*rows, (9, None), (10, "")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df) == rows_of(
        docs_df.filter("doc_id IN (3, 9)").union(
            deduped_df.filter("doc_id = 7").limit(1)
        )
    )
    assert rows_of(deduped_df.select("doc_id")) == [(3,), (7,), (9,)]
