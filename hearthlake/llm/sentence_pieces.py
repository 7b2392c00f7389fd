"""Encoding and decoding with a SentencePiece BPE model.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece. The result is the unique sequence in which
every adjacent pair is *compatible*: running BPE on the characters of just those two pieces reproduces them. It can
therefore be computed left to right. An Aho-Corasick automaton lists the pieces that start at each position, and the
longest one compatible with the previous piece is selected. If there is none, the search backtracks and marks the
position in a bitset. Each prefix has only one compatible sequence, so marked positions are never retried and encoding
runs in linear time.

The sentencepiece library loads the model and normalises the text. It does not encode or decode the documents.
"""

import codecs
import math
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hearthlake.errors import SetupError
from hearthlake.llm.arrays import to_bytes_and_offsets
from hearthlake.llm.chunks import IDS_TYPE, ChunkEncoder
from hearthlake.llm.documents import sanitize_text
from hearthlake.llm.tasks import per_slice_udf, per_task_udf
from hearthlake.llm.vocabularies import read_vocabulary

# The symbol SentencePiece uses to represent a space.
SPACE = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_DECODE_ERROR_HANDLER = "hearthlake.replace_each_byte"

codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("\ufffd", error.start + 1))


def encode(text: Column | str, model_path: str) -> Column:
    """Encode text as token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
    content = _read_validated_model(model_path)
    return per_task_udf(
        lambda batches: load_model(content).encode(batches), "array<int>"
    )(sanitize_text(text))


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode token ids to text, empty for a null array. Null or out-of-vocabulary ids decode as the unknown piece."""
    content = _read_validated_model(model_path)
    return per_slice_udf(
        lambda id_lists: load_model(content).decode(id_lists), "string"
    )(F.coalesce(ids, F.array()))


def round_trip(text: Column | str, model_path: str) -> Column:
    """Encode and decode in one pass, returning the token ``ids`` and the ``decoded`` text as a model would see it."""
    content = _read_validated_model(model_path)

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(content)
        for ids in model.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, model.decode(ids)], ["ids", "decoded"]
            )

    return per_task_udf(encode_and_decode, "ids array<int>, decoded string")(
        sanitize_text(text)
    )


class BpeModel:
    """A SentencePiece BPE vocabulary with the lookup tables needed for encoding and decoding."""

    def __init__(self, content: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=content)
        pieces = list(enumerate(processor.id_to_piece(list(range(len(processor))))))
        self._byte_ids = {
            int(piece[1:-1], 16): token_id
            for token_id, piece in pieces
            if processor.is_byte(token_id)
        }
        self._control_ids = [
            token_id for token_id, _ in pieces if processor.is_control(token_id)
        ]
        reserved_ids = {
            processor.unk_id(),
            *self._byte_ids.values(),
            *self._control_ids,
        }
        self.ids = {
            piece: token_id
            for token_id, piece in pieces
            if token_id not in reserved_ids
        }
        self._scores = {
            piece: processor.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._remerges)

        surfaces = {
            token_id: piece.replace(SPACE, " ").encode()
            for piece, token_id in self.ids.items()
        }
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in self._byte_ids.items()
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id, _ in pieces], pa.large_binary()
        )
        self._squeezes_spaces = processor.normalize("a  b") == processor.normalize(
            "a b"
        )
        self._drops_first_space = self._squeezes_spaces or processor.normalize(
            "a"
        ).startswith(SPACE)

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids for each batch of texts."""
        encoder = ChunkEncoder(self._cuts, self._encode_chunks)
        for texts in batches:
            yield self._fuse_unknowns(
                encoder(
                    pa.array(
                        map(self.library.normalize, texts.to_pylist()), pa.string()
                    )
                )
            )

    def split(self, text: str) -> list[str]:
        """Split normalised text into pieces. Each out-of-vocabulary character becomes its own piece."""
        # Matches are ordered by end offset, so the last candidate at each position is the longest.
        candidates = [[character] for character in text]
        for last_idx, piece in self._automaton.iter(text):
            if len(piece) > 1:
                candidates[last_idx + 1 - len(piece)].append(piece)
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces = [""]
        pos = 0
        while pos < len(text):
            if not candidates[pos]:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                pos -= len(pieces.pop())
                continue
            piece = candidates[pos].pop()
            end = pos + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._are_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                pos = end
        return pieces[1:]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.library.unk_id()
        )
        data, byte_offsets = to_bytes_and_offsets(self._surfaces.take(ids))
        control_indices = np.flatnonzero(np.isin(ids, self._control_ids))
        offsets = id_lists.offsets.to_numpy()
        texts = []
        for start, end in pairwise((offsets - offsets[0]).tolist()):
            # Control tokens produce no text, but the bytes on either side must not combine into one character.
            row_controls = (
                control_indices[slice(*control_indices.searchsorted([start, end]))]
                if len(control_indices)
                else control_indices
            )
            byte_start = byte_offsets[start] + self._n_leading_spaces(ids[start:end])
            boundaries = [
                byte_start,
                *byte_offsets[row_controls].clip(byte_start),
                byte_offsets[end],
            ]
            texts.append(
                "".join(
                    str(data[a:b], "utf-8", _DECODE_ERROR_HANDLER)
                    for a, b in pairwise(boundaries)
                )
            )
        return pa.array(texts, pa.string())

    def _remerges(self, left: str, right: str) -> bool:
        """Return whether BPE on the characters of two pieces reproduces them. ``left`` is empty at the start of a text."""
        get_score = self._scores.get
        symbols = list(left + right)
        merge_scores = [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            idx = merge_scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(
                    symbols[idx - 1] + symbols[idx], -math.inf
                )
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(
                    symbols[idx] + symbols[idx + 1], -math.inf
                )
        return symbols == ([left, right] if left else [right])

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids_of(self.split(chunk)) for chunk in chunks.to_pylist()], IDS_TYPE
        )

    def _ids_of(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            else:
                ids.append(self.library.unk_id())
        return ids

    @cached_property
    def _cuts(self) -> np.ndarray:
        """Lookup table of safe cuts: no merge crosses a character boundary whose byte pair appears in no piece."""
        cuts = np.ones((256, 256), bool)
        cuts[:, 0x80:0xC0] = False
        cuts[
            tuple(
                zip(*{pair for piece in self.ids for pair in pairwise(piece.encode())})
            )
        ] = False
        return cuts

    def _fuse_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown tokens into one if the model has no byte fallback."""
        if self._byte_ids:
            return id_lists
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.library.unk_id()) | (ids[1:] != ids[:-1])
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            (keep_mask.cumsum() - 1)[offsets], ids[keep_mask[:-1]]
        )

    def _n_leading_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the normaliser rather than the original text."""
        n_spaces = 0
        for token_id in ids if self._drops_first_space else ():
            if token_id not in self._control_ids:
                piece = self.library.id_to_piece(int(token_id))
                n_spaces += piece.startswith(SPACE)
                if piece != SPACE or not self._squeezes_spaces:
                    break
        return n_spaces


@lru_cache(maxsize=2)
def load_model(content: bytes) -> BpeModel:
    """Load a model from its serialised bytes, cached per process."""
    return BpeModel(content)


def _read_validated_model(path: str) -> bytes:
    """Read a model file, rejecting models that are not pure BPE (unigram, or with user-defined symbols)."""
    content = read_vocabulary(path)
    model = load_model(content)
    pieces = [piece.replace(SPACE, " ") for piece in model.ids]
    sample_texts = [*pieces[:512], "".join(pieces[:: len(pieces) // 512 + 1])]
    if next(model.encode([pa.array(sample_texts)])).to_pylist() != model.library.encode(
        sample_texts, num_threads=1
    ):
        raise SetupError(f"{path} is not a plain SentencePiece model of the BPE type")
    return content
