"""Tests for detecting plain and obfuscated PII. All addresses and numbers are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.llm import pii, queries
from tests.llm.corpus import (
    make_documents_df,
    evaluate_column,
    edge_case_rows,
    sha256,
    write_documents,
)
from tests.support.spark import assert_same_rows

FRAGMENTS = [
    *"a_@.-+ (0",
    "a@b.c",
    "1.2",
    "256",
    "007",
    "4111 1111",
    "11111111",
    "+1",
    " dot ",
    "one",
]
OVERLAPPING = "😀 a@b.c 4111111111111111@d.e +1.2.3.4 555 01"
OBFUSCATED_PII = [
    ("email", "jane.roe [at] example [dot] com"),
    ("email", "jane(AT)mail(.)example{dot}org"),
    ("email", "jane dot roe at example dot com"),
    ("email", "jane_at_example_dot_com"),
    ("email", "jane @ example.com"),
    ("email", "jаnе@ехаmрlе.соm"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "ja\u200bne@exam\u00adple\u200d.oﬃce"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "four one one one 1111 1111 ONE-ONE-ONE-ONE"),
    ("card", "𝟒𝟏𝟏𝟏–1111\u00a01111 1111"),
    ("phone", "plus one, two zero two, five five five, zero one four three"),
    ("phone", "＋１ (202) 555‑0143"),
]


def is_luhn_valid(digits):
    return (
        sum(
            int(d)
            for i, digit in enumerate(digits[::-1])
            for d in str(int(digit) * (1 + i % 2))
        )
        % 10
        == 0
    )


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(
            pattern, text if kind != "email" or "@" in text else ""
        )
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_digests(rows):
    for doc_id, text in rows:
        spans = reference_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in pii.PII_TYPES]
        yield doc_id, *counts, sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans)
        )


def test_matches_reference_on_sample_data(spark, portal_tables, sample):
    spans_df = queries.personal_data_spans(spark, portal_tables)
    assert_same_rows(spans_df.drop("spans"), reference_digests(sample))
    flagged_ids = {row.doc_id for row in spans_df.filter("spans != ''").collect()}
    assert flagged_ids and all(
        re.search("[0-9]", text) for doc_id, text in sample if doc_id in flagged_ids
    )


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (12, OVERLAPPING)], []], ids=["odd", "empty"]
)
def test_handles_edge_case_tables(spark, tmp_path, as_if_large, rows):
    spans_df = queries.personal_data_spans(spark, write_documents(tmp_path, rows))
    assert_same_rows(spans_df.drop("spans"), reference_digests(rows))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_plain_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    spans = pii.find_spans(text)
    assert [span[:3] for span in spans if span.plain] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_obfuscated_spans_map_to_original_offsets(spark):
    unicode_prefix = "😀 ﬁrst\u200b, two words: "
    texts = [
        f"{prefix}{obfuscated} ends it"
        for prefix in ("", unicode_prefix)
        for _, obfuscated in OBFUSCATED_PII
    ]
    results = evaluate_column(spark, pii.find_personal_data("text"), texts)
    for (kind, obfuscated), text, spans in zip(
        OBFUSCATED_PII * 2, texts, results, strict=True
    ):
        assert (kind, obfuscated) in [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at noon.",
        "one or two, the dot com years",
        "v1.2.3, 999.1.1.1",
        "4111 1111 1111 1112",
    ],
)
def test_ordinary_text_is_not_flagged(text):
    assert pii.find_spans(text) == []


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "+1", " ", "@a", " at ", "one ", "а", "("]
)
def test_long_runs_do_not_cause_catastrophic_backtracking(run):
    text = f"{run * 100_000}\njane@example.com"
    assert pii.find_spans(text)[-1] == ("email", len(text) - 16, len(text), True)


def test_redaction(spark):
    cases = [
        ("Write to jane [at] example [dot] com.", "Write to [EMAIL]."),
        (
            "192.0.2.173 4111111111111111 +1 (202) 555-0143 1234567890123456",
            "[IP] [CARD] [PHONE] 1234567890123456",
        ),
        ("4111111111111111@example.com!", "[EMAIL]!"),
        ("Room 12 is free", "Room 12 is free"),
        ("", ""),
        (None, None),
    ]
    docs_df = make_documents_df(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    redacted_df = pii.redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert (
        redacted_df.collect()
        == make_documents_df(
            spark, [(i, text) for i, (_, text) in enumerate(cases)]
        ).collect()
    )
