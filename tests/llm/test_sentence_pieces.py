"""Tests that the backtracking BPE encoder and the decoder match the sentencepiece library."""

import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hearthlake.errors import SetupError
from hearthlake.llm import queries, sentence_pieces
from tests.llm.corpus import make_documents_df, edge_case_rows, sha256, write_documents
from tests.support.spark import assert_same_rows

# IDs of the unknown and control pieces, the byte pieces for a space and the space marker (U+2581), and the marker itself.
EDGE_CASE_IDS = [0, 1, 2, 35, 229, 153, 132, 28705]
FRAGMENTS = [
    *"  ▁\n\tab-=.0é漢😀\x00\ufffd",
    "   ",
    "the",
    "ing",
    "tion",
    "<s>",
    "<0x41>",
    "<unk>",
    "----",
    "aaaa",
]
# Protobuf fields appended to a model file to override remove_extra_whitespaces, add_dummy_prefix and byte_fallback.
REMOVE_EXTRA_WHITESPACES = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
NO_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
VARIANTS = {
    "squeezed spaces": REMOVE_EXTRA_WHITESPACES,
    "no first space": NO_DUMMY_PREFIX,
    "no bytes": NO_BYTE_FALLBACK,
    "all three": REMOVE_EXTRA_WHITESPACES + NO_DUMMY_PREFIX + NO_BYTE_FALLBACK,
}
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    min_size=5,
)


@pytest.fixture(scope="module")
def path(tokenizers):
    return f"{tokenizers}/{queries.PIECE_MODEL}"


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return sentence_pieces.load_model(Path(path).read_bytes())


@pytest.fixture(scope="module", params=VARIANTS.values(), ids=VARIANTS)
def variant(path, request):
    model_bytes = Path(path).read_bytes()
    if NO_BYTE_FALLBACK in request.param:
        model_bytes = re.sub(rb"(?s)\n\x0f\n\x06<0x[0-9A-F]{2}>.{7}", b"", model_bytes)
    return sentence_pieces.BpeModel(model_bytes + request.param)


def library_digests(processor, rows):
    for doc_id, text in rows:
        ids = processor.encode(text or "")
        yield doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(
            processor.decode(ids) if ids else ""
        )


def test_matches_library_on_sample_data(spark, portal_tables, sample, library):
    assert_same_rows(
        queries.piece_round_trips(spark, portal_tables),
        library_digests(library, sample),
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_tables(spark, tmp_path, as_if_large, library, rows):
    assert_same_rows(
        queries.piece_round_trips(spark, write_documents(tmp_path, rows)),
        library_digests(library, rows),
    )


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_encode_matches_library(model, library, texts):
    assert next(model.encode([pa.array(texts)])).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_merge_tie_breaking_matches_library(model, library):
    texts = [
        f"{unit * n}{suffix}"
        for unit in (" ", "-", "=", "a", "ab", "*")
        for n in range(70)
        for suffix in ("", "the")
    ]
    assert next(model.encode([pa.array(texts)])).to_pylist() == library.encode(texts)


def test_backtracks_when_longest_match_conflicts_with_merge_order(model, library):
    words = [
        f"{a}{b}"
        for a in ("there", "inter", "form", "cons")
        for b in ("al", "ing", "ea", "tion")
    ]
    pieces = [model.split(f"▁{word}") for word in words]
    assert pieces == library.encode(words, out_type=str)
    assert any(
        word_pieces[0] + word_pieces[1][0] in model.ids
        for word_pieces in pieces
        if len(word_pieces) > 1
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.sampled_from(EDGE_CASE_IDS) | st.integers(0, 31999),
        min_size=1,
    )
)
def test_decode_matches_library(model, library, ids):
    assert model.decode(
        pa.array([[272], ids, []], pa.list_(pa.int32()))[1:]
    ).to_pylist() == [library.decode(ids), ""]


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_encode_matches_library_for_model_variants(variant, texts):
    assert next(variant.encode([pa.array(texts)])).to_pylist() == [
        variant.library.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(["<unk>", "<s>", "<0x20>", "<0xE2>", "▁", "▁▁", "▁the", "ing"]),
        min_size=1,
    )
)
def test_decode_matches_library_for_model_variants(variant, pieces):
    ids = variant.library.piece_to_id(pieces)
    assert variant.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        variant.library.decode(ids)
    ]


def test_encoding_and_decoding_as_separate_steps(spark, path, library):
    docs_df = make_documents_df(spark, [(1, " Hello,  wörld 😀\n"), (2, None)])
    encoded_df = docs_df.select(
        "doc_id", sentence_pieces.encode("text", path).alias("ids")
    )
    invalid_ids_df = spark.createDataFrame(
        [(3, None), (4, [None, -1, 32000])], encoded_df.schema
    )
    decoded_df = encoded_df.union(invalid_ids_df).select(
        "doc_id", sentence_pieces.decode("ids", path)
    )
    assert_same_rows(
        decoded_df,
        [(1, " Hello,  wörld 😀\n"), (2, ""), (3, ""), (4, library.decode([0, 0, 0]))],
    )


def test_rejects_unigram_model(spark, path, tmp_path):
    # Append a trainer_spec (field 2) with model_type (field 3) set to unigram (1) to override the original value.
    (tmp_path / "unigram.model").write_bytes(
        Path(path).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(SetupError, match="BPE type"):
        sentence_pieces.encode("text", str(tmp_path / "unigram.model"))
