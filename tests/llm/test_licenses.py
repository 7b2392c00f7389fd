"""Tests that diagonal voting detects every license name and matches notices despite edits."""

import re

import pytest

from hearthlake.llm import licenses, queries
from hearthlake.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support.plans import plan_text
from tests.support.spark import assert_same_rows, rows_of

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MENTIONS = [
    (20, "cc by"),
    (20, "cc by"),
    (21, "CC-BY cc_by cc cc by; MIT\nLicense"),
    (
        22,
        "ámit license, mit licensed, mit\u00a0license, gnu general license, public license",
    ),
    (None, f"{generate_text(1, 9000)} the GNU General Public License / Apache License"),
]


def reference_mentions(rows):
    for doc_id, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for phrase_words in [phrase.split()]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def test_matches_reference_on_sample_data(spark, portal_tables, sample):
    mentions_df = queries.license_mentions(spark, portal_tables)
    assert_same_rows(mentions_df.drop("labels", "score"), reference_mentions(sample))
    labels = set(rows_of(mentions_df.select("base_labels", "labels", "score")))
    assert {
        ("", "", 0),
        ("gpl", "gpl", 1),
        ("cc-by", "cc-by,cc-by-nc", 1),
        ("", "all-rights-reserved", 1),
    } <= labels


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + MENTIONS, []], ids=["odd", "empty"]
)
def test_handles_edge_case_tables(spark, tmp_path, as_if_large, rows):
    mentions_df = queries.license_mentions(spark, write_documents(tmp_path, rows))
    assert_same_rows(mentions_df.drop("labels", "score"), reference_mentions(rows))


def test_edited_notice_matches_as_single_span_across_diagonals(spark):
    words = [
        word.decode()
        for word in licenses.tokenize_bytes(LICENSE_NOTICES[0].text.encode())
    ]
    edited_words = [
        *words[:10],
        "and",
        "their",
        "heirs",
        *words[10:25],
        *words[27:40],
        "changed",
        *words[41:],
    ]
    rows = [
        (1, f"{generate_text(1, 7)} {' '.join(edited_words)} {generate_text(2, 30)}"),
        (2, f"{LICENSE_NOTICES[0].text} {LICENSE_NOTICES[0].text}"),
        (3, " ".join(words[:20])),
        (4, " ".join(words[30:] + words[:30])),
        (5, LICENSE_NOTICES[2].text.replace("GNU General", "GNU Lesser General")),
    ]
    n = len(words)
    expected = [
        (1, "mit", 7, 7 + len(edited_words), 2 * (n - 3) / (n + len(edited_words)))
    ]
    expected += [(2, "mit", 0, n, 1.0), (2, "mit", n, 2 * n, 1.0)]
    matches_df = licenses.find_licenses(make_documents_df(spark, rows), LICENSE_NOTICES)
    assert_same_rows(
        matches_df.select("doc.id", "label", "start", "end", "score"), expected
    )


def test_finds_overlapping_matches_with_custom_templates(spark):
    templates = [
        LicenseTemplate("echo", "la la la la la"),
        LicenseTemplate("word", "free"),
    ]
    matches_df = licenses.find_licenses(
        make_documents_df(spark, [(1, "la la la la la la free")]), templates
    )
    assert_same_rows(
        matches_df.select("label", "start", "end"),
        [("echo", 0, 5), ("echo", 1, 6), ("word", 6, 7)],
    )


def test_scans_documents_once_and_broadcasts_templates(spark, portal_tables):
    plan = plan_text(
        licenses.find_licenses(spark.read.parquet(f"{portal_tables}/documents.parquet"))
    )
    assert (
        plan.count("FileScan") == plan.count("BroadcastHashJoin") == 1
        and "SortMergeJoin" not in plan
    )
