"""Tests that each stage's changes propagate to the packed sequences and clean documents pass through unchanged."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_table,
    edge_case_rows,
    generate_text,
    write_documents,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def read_stage_texts(spark, output_dir, stage):
    return dict(
        spark.read.parquet(f"{output_dir}/{stage}").select("doc_id", "text").collect()
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    shared_passage = generate_text(1, 60)
    long_text = generate_text(2, 3000)
    # The email address is synthetic test data.
    texts = {
        1: long_text,
        2: f"{long_text} more",
        3: long_text,
        4: f"{generate_text(3, 80)}\n{shared_passage}",
        5: f"{generate_text(4, 80)}\n{shared_passage}\nThe end.",
        6: "Write to jane [at] example [dot] com today.",
        7: "404 !!!",
        8: None,
        9: "Καλημέρα κόσμε",
        10: generate_text(5, 500),
    }
    input_dir = write_documents(tmp_path, [(*row, "en") for row in texts.items()])
    pieces_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    stage_outputs = [
        read_stage_texts(spark, tmp_path / "out", stage) for stage in STAGE_NAMES[:-1]
    ]
    assert stage_outputs[0] == {
        doc_id: texts[doc_id] for doc_id in (1, 2, 3, 4, 5, 6, 10)
    }
    assert stage_outputs[1] == {doc_id: texts[doc_id] for doc_id in (1, 4, 5, 6, 10)}
    assert stage_outputs[2] == stage_outputs[1] | {
        5: f"{generate_text(4, 80)}\nThe end."
    }
    assert stage_outputs[3] == stage_outputs[2] | {6: "Write to [EMAIL] today."}
    assert {piece.doc_id for piece in pieces_df.collect()} == set(stage_outputs[3])


@pytest.mark.parametrize(
    "rows", [[(*row, "en") for row in edge_case_rows()], []], ids=["odd", "empty"]
)
def test_preserves_columns_of_edge_case_tables(spark, tmp_path, as_if_large, rows):
    pieces_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, rows), str(tmp_path / "out")
    )
    assert pieces_df.isEmpty() == (not rows)
    for stage in STAGE_NAMES[:-1]:
        assert (
            spark.read.parquet(str(tmp_path / "out" / stage)).columns
            == make_documents_table(rows).column_names
        )
