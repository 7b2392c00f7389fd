"""Winnowing selects each window's rightmost minimum hash, so it detects every sufficiently long shared passage."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthlake.llm import winnowing
from hearthlake.llm.hashing import rolling_hashes
from tests.llm.corpus import (
    make_documents_df,
    evaluate_column,
    edge_case_rows,
    generate_text,
)


@given(st.lists(st.integers(-3, 3), max_size=60), st.integers(1, 12))
def test_winnow_matches_brute_force_window_scan(values, window):
    first_window_starts = {}
    for start in range(len(values) - window + 1):
        first_window_starts.setdefault(
            min(range(start, start + window), key=lambda i: (values[i], -i)), start
        )
    positions, starts = winnowing.winnow(np.array(values, np.int64), window)
    assert list(zip(positions.tolist(), starts.tolist())) == list(
        first_window_starts.items()
    )


@given(st.lists(st.sampled_from([0, 1, 97, 2**64 - 1]), max_size=40), st.integers(1, 6))
def test_rolling_hash_depends_only_on_its_kgram(values, k):
    hashes = rolling_hashes(np.array(values, np.uint64), k).tolist()
    kgrams = [tuple(values[start : start + k]) for start in range(len(values) - k + 1)]
    assert hashes == [
        rolling_hashes(np.array(kgram, np.uint64), k)[0] for kgram in kgrams
    ]
    assert len(set(hashes)) == len(set(kgrams))


def test_always_locates_passages_of_guaranteed_length(spark):
    length = winnowing.GRAM_CHARS + winnowing.WINDOW - 1
    passages = [
        "".join(chr(0x4E00 + 50 * seed + i) for i in range(length))
        for seed in range(100)
    ]
    pairs = [
        (
            generate_text(seed, seed) + passage + generate_text(-seed, 20),
            f"😀 {' '.join(passage)} other words",
        )
        for seed, passage in enumerate(passages)
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        "a",
        "b",
        winnowing.fingerprint("a").alias("x"),
        winnowing.fingerprint("b").alias("y"),
    )
    for a, b, matches in fingerprints_df.select(
        "a", "b", winnowing.find_shared_hashes(F.col("x"), F.col("y"))
    ).collect():
        assert matches
        for match in matches:
            assert (
                b[match.other_position :]
                .replace(" ", "")
                .startswith(a[match.position :][: winnowing.GRAM_CHARS])
            )


def test_fingerprint_handles_edge_case_texts(spark):
    texts = [text for _, text in edge_case_rows()]
    for text, fingerprints in zip(
        texts, evaluate_column(spark, winnowing.fingerprint("text"), texts), strict=True
    ):
        positions = [fingerprint["position"] for fingerprint in fingerprints]
        assert bool(fingerprints) == bool(text and text.strip())
        assert positions == sorted(set(positions)) and not any(
            text[i].isspace() for i in positions
        )
        assert (
            not fingerprints
            or len("".join(text[positions[-1] :].split()))
            < winnowing.GRAM_CHARS + winnowing.WINDOW
        )
    assert (
        make_documents_df(spark, []).select(winnowing.fingerprint("text")).collect()
        == []
    )


def test_fingerprint_density_is_about_two_hashes_per_window(spark):
    text = generate_text(1, 20_000).replace(" ", "")
    (fingerprints,) = evaluate_column(spark, winnowing.fingerprint("text"), [text])
    assert 0.95 < len(fingerprints) / len(text) * (winnowing.WINDOW + 1) / 2 < 1.05


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 1000) for seed in range(3))
    pairs = [
        (a, a.upper().replace(" ", "\n ")),
        (a + b, a + c),
        (a, b),
        (None, " "),
        (None, a),
        ("tiny", "tinny"),
    ]
    texts_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = texts_df.select(
        *(winnowing.fingerprint(name).alias(name) for name in texts_df.columns)
    )
    full_overlap, half_overlap, *others = (
        row[0]
        for row in fingerprints_df.select(
            winnowing.jaccard_similarity(F.col("a"), F.col("b"))
        ).collect()
    )
    assert full_overlap == 1 and 0.28 < half_overlap < 0.38 and others == [0, 1, 0, 0]
