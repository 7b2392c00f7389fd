"""Packing documents into training sequences, in their order, by dynamic programming.

The documents' tokens form one stream, which is cut into windows. A cut after a document is free, one after a sentence
costs a penalty for truncating the document, and every window costs the tokens by which it falls short. The cheapest
way to reach a cut is that of some cut at most one window back, plus terms that are the same for all of those. A
monotone queue keeps that minimum, so the best cuts take time linear in the number of boundaries.

The stream is packed in blocks of whole documents, which bounds a task's memory and costs half a window per block.
"""

import json
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthlake.errors import SetupError
from hearthlake.llm.arrays import (
    to_bytes_and_offsets,
    split_at_offsets,
    build_struct_lists,
    lengths_to_offsets,
)
from hearthlake.llm.chunks import ChunkEncoder
from hearthlake.llm.shards import SHARD_BYTES, assign_shards
from hearthlake.llm.tasks import map_slices
from hearthlake.llm.vocabularies import read_vocabulary

BLOCK_TOKENS = 1 << 21

_SEQUENCE_COLUMNS = (
    "sequence_id bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)\]]*$")


@dataclass(frozen=True)
class PackingConfig:
    """The size of a window, the id that ends every document, and what cuts cost in tokens of padding.

    A sentence of over ``long_sentence`` tokens, or of over a window, may also be cut inside, at every 64th of a window.
    """

    window: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    inside_penalty: int = 64
    long_sentence: int = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    rules: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``ids`` (little-endian 32-bit), ``pieces``, ``n_tokens`` and ``padding``.

    Each piece has its ``doc_id``, its ``start`` among that document's ``doc_tokens``, its ``length`` and its ``offset``
    in the sequence. Reading the sequences by id, which rises with gaps, gives the documents by id; the result does not
    depend on the input's layout. ``padding`` fills the window, except that a length that is a power of two needs none.
    A null or empty text is just its end id, and a repeated row is packed as often as it occurs.
    """
    if rules.window < 1:
        raise ValueError("a window must hold at least one token")
    content = read_vocabulary(tokenizer_path)
    _require_byte_level(json.loads(content), tokenizer_path)

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        vocabulary, n_sequences = _Vocabulary(content), 0
        for shard, doc_ids, tokens in _tokenize_blocks(
            parts, vocabulary.encoder(), rules.end_id
        ):
            stream = np.concatenate(tokens, dtype="<i4")
            doc_offsets = lengths_to_offsets([len(ids) for ids in tokens])
            cuts = find_optimal_cuts(
                *find_cut_candidates(
                    doc_offsets, vocabulary.sentence_ends(stream), rules
                ),
                rules.window,
            )
            yield {
                "sequence_id": (shard << 32) + n_sequences + np.arange(len(cuts) - 1),
                "ids": split_at_offsets(stream, cuts).cast(pa.binary()),
                "pieces": _build_window_pieces(
                    cuts, doc_offsets, pa.array(doc_ids, pa.int64())
                ),
            }
            n_sequences += len(cuts) - 1

    shards = assign_shards(docs, shard_bytes)
    ordered = shards.shuffle(shards.rows).sortWithinPartitions(
        "doc.id", "doc.text_hash"
    )
    return (
        map_slices(ordered.select("shard", "doc.id", "text"), pack, _SEQUENCE_COLUMNS)
        .withColumn("n_tokens", F.expr("octet_length(ids) div 4"))
        .withColumn(
            "padding",
            F.expr(f"if(bit_count(n_tokens) = 1, 0, {rules.window} - n_tokens)"),
        )
    )


def find_cut_candidates(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, rules: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """The rising positions at which the stream may be cut, from its start to its end, and the penalty of each."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = rules.sentence_penalty
    penalties[doc_offsets] = 0
    positions = np.flatnonzero(penalties >= 0)
    stride = rules.window // 64 or 1
    for at in np.flatnonzero(
        np.diff(positions) > min(rules.long_sentence, rules.window)
    ):
        penalties[positions[at] + stride : positions[at + 1] : stride] = (
            rules.inside_penalty
        )
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """The positions, first and last included, whose windows have the least sum of unused tokens and penalties."""
    # A cut's value is its least cost plus its position: the tokens of all windows up to it, plus their penalties.
    queue, previous = deque([(0, 0, 0)]), [0]
    for position, penalty in zip(positions[1:].tolist(), penalties[1:].tolist()):
        while queue[0][1] < position - window:
            queue.popleft()
        value, _, best = queue[0]
        value += window + penalty
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, len(previous)))
        previous.append(best)
    chosen = [len(positions) - 1]
    while chosen[-1]:
        chosen.append(previous[chosen[-1]])
    return positions[chosen[::-1]]


class _Vocabulary:
    """A byte-level BPE tokenizer, and what its tokens tell about the ends of sentences."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        texts = [
            self._tokenizer.decode([at])
            for at in range(self._tokenizer.get_vocab_size())
        ]
        self._ends_line = np.array([text.endswith("\n") for text in texts])
        self._ends_sentence = np.array(
            [bool(_SENTENCE_END.search(text)) for text in texts]
        )
        self._starts_word = np.array([text.startswith(" ") for text in texts])
        # A byte-level token is spelled with one character for each of its bytes.
        added = {
            at: token.content.encode()
            for at, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._n_bytes = np.array(
            [
                len(added.get(at) or self._tokenizer.id_to_token(at))
                for at in range(len(texts))
            ]
        )
        self._cuts = _build_safe_cut_table(added.values())

    def encoder(self) -> ChunkEncoder:
        return ChunkEncoder(self._cuts, self._encode)

    def sentence_ends(self, stream: np.ndarray) -> np.ndarray:
        """The positions after a line break, and those between a sentence's last mark and a space."""
        before, after = stream[:-1], stream[1:]
        is_end = self._ends_sentence.take(before, mode="clip") & self._starts_word.take(
            after, mode="clip"
        )
        return np.flatnonzero(is_end | self._ends_line.take(before, mode="clip")) + 1

    def _encode(self, chunks: pa.Array) -> pa.ListArray:
        """A call costs more than a word, so chunks go to the tokenizer end to end wherever it will part them again."""
        data, offsets = to_bytes_and_offsets(chunks)
        joints = offsets[1:-1]
        runs = split_at_offsets(
            data,
            np.r_[0, joints[~self._cuts[data[joints - 1], data[joints]]], len(data)],
        )
        encoded = self._tokenizer.encode_batch_fast(
            runs.cast(pa.large_string()).to_pylist(), add_special_tokens=False
        )
        ids = np.concatenate([run.ids for run in encoded], dtype=np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self._n_bytes[ids]).searchsorted(offsets), ids
        )


def _build_safe_cut_table(added_tokens: Iterable[bytes]) -> np.ndarray:
    """The byte-level pattern always splits where white space begins, and between a letter and a punctuation mark."""
    cuts = np.zeros((256, 256), bool)
    visible = range(0x21, 0x7F)
    # The bytes that end a character beyond ASCII, but none that is white space.
    endings = np.setdiff1d(range(0x8B, 0xC0), [0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
    cuts[np.ix_([*visible, *endings], list(b" \t\r\n"))] = True
    cuts[
        np.ix_([value for value in visible if chr(value).isalpha()], list(b".,;:!?"))
    ] = True
    for token in added_tokens:
        cuts[list(token[:-1]), list(token[1:])] = False
    return cuts


def _require_byte_level(settings: dict, path: str) -> None:
    """Refuse a tokenizer whose ids for a word could depend on the words around it."""
    splitter = settings["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not settings["normalizer"]
    )
    is_greedy = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in settings["added_tokens"]
    )
    if not is_plain or splitter["add_prefix_space"] or is_greedy:
        raise SetupError(f"{path} is not a plain byte-level tokenizer")


def _tokenize_blocks(
    parts: Iterable[pa.RecordBatch], encode: ChunkEncoder, end_id: int
) -> Iterator[tuple[int, list, list]]:
    """A shard's documents in blocks of about ``BLOCK_TOKENS``: the shard, their ids and their tokens."""
    doc_ids = []
    tokens = []
    n_tokens = 0
    end = np.array([end_id], np.int32)
    for part in parts:
        shard = part["shard"][0].as_py()
        encoded = encode(part["text"]).to_numpy(zero_copy_only=False)
        for doc_id, ids in zip(part["id"].to_pylist(), encoded):
            if n_tokens >= BLOCK_TOKENS:
                yield shard, doc_ids, tokens
                doc_ids, tokens, n_tokens = [], [], 0
            doc_ids.append(doc_id)
            tokens.append(np.concatenate([ids, end]))
            n_tokens += len(ids) + 1
    if doc_ids:
        yield shard, doc_ids, tokens


def _build_window_pieces(
    cuts: np.ndarray, doc_offsets: np.ndarray, doc_ids: pa.Array
) -> pa.ListArray:
    """For each window, the parts of documents that it holds."""
    borders = np.union1d(cuts, doc_offsets)
    starts = borders[:-1]
    docs = doc_offsets.searchsorted(starts, "right") - 1
    windows = cuts.searchsorted(starts, "right") - 1
    return build_struct_lists(
        borders.searchsorted(cuts),
        doc_id=doc_ids.take(docs),
        start=starts - doc_offsets[docs],
        length=np.diff(borders),
        doc_tokens=np.diff(doc_offsets)[docs],
        offset=starts - cuts[windows],
    )
