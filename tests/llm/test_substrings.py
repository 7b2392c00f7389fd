"""Seed-and-extend substring deduplication removes the same words as a brute-force scan of all windows."""

import random
import re

import pytest

from hearthlake.llm import queries, substrings
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    sha256,
    write_documents,
)
from tests.support.spark import assert_same_rows


def reference_removals(rows, window):
    """Map each distinct row to its words and the word positions to remove."""
    seen, removals = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        removals[row] = words, removed
    return removals


def reference_digests(rows):
    removals = reference_removals(rows, 20)
    return [
        (
            row[0],
            len(words),
            len(removed),
            sha256(" ".join(word for i, word in enumerate(words) if i not in removed)),
        )
        for row in rows
        for words, removed in [removals[row]]
    ]


def test_sample_matches_reference(spark, portal_tables, sample):
    expected = reference_digests(sample)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(queries.words_without_repeats(spark, portal_tables), expected)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_reference(spark, tmp_path, as_if_large, rows):
    assert_same_rows(
        queries.words_without_repeats(spark, write_documents(tmp_path, rows)),
        reference_digests(rows),
    )


@pytest.mark.parametrize(("window", "seed_words"), [(12, 3), (20, 8), (9, 9)])
def test_finds_duplicate_spans_absent_from_first_anchor_occurrence(
    spark, window, seed_words
):
    """With a two-word vocabulary, anchors are very frequent and few windows match their anchor's first occurrence."""
    rng = random.Random(window)
    texts = [
        [rng.choice(["a", "ab"]) for _ in range(rng.randrange(150))] for _ in range(60)
    ]
    texts += [
        a[5:40] + b[: window - 1] + c[-window:]
        for a, b, c in (rng.sample(texts, 3) for _ in range(40))
    ]
    rows = [(rng.randrange(10**9), " ".join(words)) for words in texts]
    expected = reference_removals(rows, window)
    for result in substrings.annotate_duplicate_spans(
        make_documents_df(spark, rows), window, seed_words
    ).collect():
        boundaries = [boundary for span in result.repeats for boundary in span]
        assert boundaries == sorted(set(boundaries)), "repeats are maximal"
        assert {i for span in result.repeats for i in range(*span)} == expected[
            result.row[:2]
        ][1]


def test_preserves_remaining_text_and_other_columns(spark):
    passage = generate_text(1, 25)
    rows = [
        (1, f" {passage}\n"),
        (2, f"Head\n\n{passage}\ttail  end"),
        (3, passage),
        (4, f"x {passage}"),
    ]
    docs_df = make_documents_df(spark, [*rows, (5, None), (6, "")])
    cleaned_df = substrings.remove_duplicate_spans(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    retained_rows = [rows[0], (2, "Head\n\ntail  end"), (4, "x"), (5, None), (6, "")]
    expected = [
        (*row, None if row[1] is None else len(row[1]), "repeats")
        for row in retained_rows
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_chars", "repeats"), expected
    )
