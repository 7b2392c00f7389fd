"""Conversions between strings or lists and flat NumPy array views."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Zip equal-length field arrays into structs and split them into lists at the given offsets."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an array of non-null strings, and the offset of each string."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at the given offsets into an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return an array of all Unicode characters, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table from each code point to the first code point of its lowercase form."""
    characters = all_characters()
    is_upper = np.strings.isupper(characters)
    characters[is_upper] = np.strings.lower(characters[is_upper])
    return characters.view(np.uint32)
