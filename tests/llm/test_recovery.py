"""Tests that task retries and invalid UTF-8 bytes do not affect results."""

import pytest
from pyspark import TaskContext

from hearthlake.llm import (
    language,
    licenses,
    packing,
    pii,
    queries,
    simhash,
    substrings,
    warc,
)
from tests.llm.corpus import make_documents_df, generate_text
from tests.support.spark import rows_of

ROWS = [
    (i, f"{generate_text(i % 4, 30)} MIT License {generate_text(i % 6, 5)}", "en")
    for i in range(14)
]


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture(
    params=[
        "language",
        "licenses",
        "near duplicates",
        "repeats",
        "personal data",
        "packing",
    ]
)
def operator(request, tokenizers):
    return {
        "language": lambda df: df.select(
            language.identify_language("text", language.train(df))
        ),
        "licenses": licenses.find_licenses,
        "near duplicates": simhash.near_duplicate_classes,
        "repeats": lambda df: substrings.annotate_duplicate_spans(df).drop("row"),
        "personal data": lambda df: df.select(pii.find_personal_data("text")),
        "packing": lambda df: packing.pack_documents(
            df, f"{tokenizers}/{queries.PACKING_TOKENIZER}"
        ),
    }[request.param]


def test_operator_tolerates_task_retries_and_invalid_utf8(spark, operator):
    # Deliberately prepend 0xFF, which is invalid UTF-8 and must be treated as the replacement character (U+FFFD).
    corrupt_df, sanitized_df = (
        make_documents_df(spark, ROWS).selectExpr(
            "doc_id", f"string(X'{prefix_hex}') || text AS text", "lang"
        )
        for prefix_hex in ("FF", "EFBFBD")
    )
    assert rows_of(operator(fail_first_attempt(corrupt_df)).drop("doc")) == rows_of(
        operator(sanitized_df).drop("doc")
    )


def test_archives_contain_each_page_exactly_once_after_retries(spark, tmp_path):
    pages_df = make_documents_df(spark, ROWS).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    warc.write_archives(fail_first_attempt(pages_df), str(tmp_path / "written"))
    warc.normalise_archives(
        spark, str(tmp_path / "written"), str(tmp_path / "seekable")
    )
    records_df = warc.read_records(spark, str(tmp_path / "seekable"))
    assert rows_of(records_df.select("page_id")) == rows_of(pages_df.select("page_id"))
