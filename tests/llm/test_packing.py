"""Tests that sequence packing emits every token exactly once, in order, using minimum-cost cut points."""

import math
import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthlake.errors import SetupError
from hearthlake.llm import chunks, packing, queries
from hearthlake.llm.arrays import lengths_to_offsets
from hearthlake.llm.shards import assign_shards
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support.spark import rows_of

FRAGMENTS = [
    *" \n\r\t.,!'sa1é\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\x1c",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path(tokenizers):
    return f"{tokenizers}/{queries.PACKING_TOKENIZER}"


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, "rb") as file:
        return packing._Vocabulary(file.read()).encoder()


def matches_piece_checksum(ids, piece):
    return (
        zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes()
        )
        == piece.ids_crc32
    )


def check_pieces(pieces, rows, tokenize):
    """Assert that pieces cover sequences and documents in order, without gaps or overlaps; return sequence lengths."""
    pieces, lengths = (
        sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)),
        [],
    )
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        group = list(group)
        *offsets, length = lengths_to_offsets([piece.length for piece in group])
        assert [piece.offset for piece in group] == offsets and 0 < length <= 1024
        lengths.append(length)
    doc_ids = [-math.inf if piece.doc_id is None else piece.doc_id for piece in pieces]
    assert doc_ids == sorted(doc_ids)

    unmatched_docs = [(doc_id, tokenize(text)) for doc_id, text in rows]
    for first, end in pairwise(
        [*(i for i, piece in enumerate(pieces) if piece.start == 0), len(pieces)]
    ):
        group = pieces[first:end]
        *starts, n_tokens = lengths_to_offsets([piece.length for piece in group])
        assert [(piece.start, piece.doc_tokens) for piece in group] == [
            (start, n_tokens) for start in starts
        ]
        candidates = [
            (doc_id, ids)
            for doc_id, ids in unmatched_docs
            if doc_id == group[0].doc_id and len(ids) == n_tokens
        ]
        unmatched_docs.remove(
            next(
                row
                for row in candidates
                if all(matches_piece_checksum(row[1], piece) for piece in group)
            )
        )
    assert unmatched_docs == []
    return lengths


def test_packs_sample_data_efficiently(spark, portal_tables, sample, ids_of):
    lengths = check_pieces(
        queries.packed_pieces(spark, portal_tables).collect(), sample, ids_of
    )
    assert sum(lengths) > 0.975 * 1024 * len(lengths)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_tables(spark, tmp_path, as_if_large, ids_of, rows):
    check_pieces(
        queries.packed_pieces(spark, write_documents(tmp_path, rows)).collect(),
        rows,
        ids_of,
    )


def test_sharded_output_is_independent_of_input_order_and_partitioning(
    spark, path, ids_of
):
    rows = [(i * 7919 % 101, generate_text(i, 40 * i)) for i in range(50)]
    input_dfs = [
        make_documents_df(spark, rows),
        make_documents_df(spark, rows[::-1]).repartition(5),
    ]
    first_df, second_df = (
        packing.pack_documents(docs_df, path, shard_bytes=40_000)
        for docs_df in input_dfs
    )
    pieces = queries.explode_pieces(first_df).collect()
    check_pieces(pieces, rows, ids_of)
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 5
    assert rows_of(first_df) == rows_of(second_df)


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    rows = [(i, "x" * 9) for i in range(300)] + [(150, "y" * 9)] * 2000
    assignments = rows_of(
        assign_shards(make_documents_df(spark, rows), shard_bytes=2000).rows.select(
            "shard", "doc.id"
        )
    )
    assert max(Counter(shard for shard, _ in assignments).values()) < 450
    assert [doc_id for _, doc_id in sorted(assignments)] == sorted(
        doc_id for doc_id, _ in rows
    )


def test_cuts_at_document_and_sentence_boundaries(spark, path, ids_of):
    rows = [
        (1, "One two three. Four five six. Seven eight nine."),
        (2, "Short one."),
        (3, "It is 3.5 long."),
    ]
    packed_df = packing.pack_documents(
        make_documents_df(spark, rows),
        path,
        packing.PackingConfig(window=10, inside_penalty=1000),
    )
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.padding)
        for row in packed_df.orderBy("sequence_id").collect()
    ]
    first_ids, second_ids, third_ids = (ids_of(text) for _, text in rows)
    assert actual == [
        (first_ids[:8], 0),
        (first_ids[8:] + second_ids, 1),
        (third_ids, 0),
    ]


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=40)
)
def test_optimal_cuts_have_minimum_cost(steps):
    positions = lengths_to_offsets([gap for gap, _ in steps])
    penalties = np.array([0, *(penalty for _, penalty in steps)])
    penalty_at = dict(zip(positions, penalties))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            cost + 10 - (end - start) + penalty_at[end]
            for start, cost in min_cost.items()
            if end - start <= 10
        )
    cuts = packing.find_optimal_cuts(positions, penalties, 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and np.diff(cuts).max() <= 10
    assert (
        sum(10 - (end - start) + penalty_at[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        ids_of(text)[:-1] for text in texts
    ]


def test_full_chunk_cache_does_not_affect_encoding(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(chunks, "MEMORY_BYTES", 1000)
    for seed in range(5):
        assert encoder(pa.array([generate_text(seed, 30)])).to_pylist() == [
            ids_of(generate_text(seed, 30))[:-1]
        ]


def test_rejects_unsupported_or_missing_tokenizers(spark, tokenizers):
    for name in ("word_bpe_49k.json", "missing.json"):
        with pytest.raises(SetupError, match=name):
            packing.pack_documents(make_documents_df(spark, []), f"{tokenizers}/{name}")
