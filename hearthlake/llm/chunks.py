"""Cached batch tokenisation whose cost scales with the number of distinct words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from hearthlake.llm.arrays import to_bytes_and_offsets, split_at_offsets

IDS_TYPE = pa.list_(pa.int32())
# The cache is cleared once it exceeds this size. Lookups need several times as much memory.
MEMORY_BYTES = 32 << 20
_CHUNKS_PER_CALL = 4096


class ChunkEncoder:
    """Splits texts at boundaries that no token can span, and encodes only the chunks that are not cached.

    ``can_split[a, b]`` indicates whether a text may be split between bytes ``a`` and ``b``. ``encode`` returns the
    token ids of each chunk in a batch.
    """

    def __init__(
        self, can_split: np.ndarray, encode: Callable[[pa.Array], pa.ListArray]
    ):
        self._cuts = can_split.ravel()
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_ids = self._ids_of(split_at_offsets(data, boundaries))
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(boundaries, offsets)),
            token_ids.values,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        # Dictionary encoding orders values by first occurrence, so cached chunks keep their indices.
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        uncached = dict_encoded.dictionary[n_cached:].cast(pa.large_string())
        batches = (
            uncached[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(uncached), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        self._chunks = dict_encoded.dictionary
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], IDS_TYPE
        )
