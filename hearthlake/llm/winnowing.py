"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each character k-gram gets a rolling hash, and the minimum of every ``window`` consecutive hashes is kept with its
position, taking the rightmost on ties. The selection depends only on the window, so two texts that share a substring
of ``k + window - 1`` characters share a hash that points into that substring in both, while a shared substring of
fewer than ``k`` characters produces no match. About ``2 / (window + 1)`` of the hashes are kept.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlake.llm.arrays import (
    all_characters,
    code_points,
    build_struct_lists,
    lower_case,
    lengths_to_offsets,
)
from hearthlake.llm.documents import sanitize_text
from hearthlake.llm.hashing import rolling_hashes
from hearthlake.llm.tasks import per_slice_udf

GRAM_CHARS = 16
WINDOW = 32


def fingerprint(
    text: Column | str, k: int = GRAM_CHARS, window: int = WINDOW
) -> Column:
    """Return the selected k-grams in text order, each as a ``hash`` and its start ``position`` in code points.

    Whitespace and case are ignored. A text shorter than one window yields its minimum hash, a text shorter than one
    k-gram yields the hash of the whole text, and a null, empty or blank text yields an empty array.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *(_compute_fingerprint(text, k, window) for text in texts.to_pylist())
        )
        offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
        return build_struct_lists(
            offsets,
            hash=np.concatenate(hashes),
            position=np.concatenate(positions, dtype="i4"),
        )

    return per_slice_udf(
        fingerprint_batch, "array<struct<hash: bigint, position: int>>"
    )(sanitize_text(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, or 1 if both are empty."""
    n_shared = F.array_size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            n_shared, F.array_size(F.array_union(left["hash"], right["hash"]))
        ),
        F.lit(1.0),
    )


def find_shared_hashes(left: Column, right: Column) -> Column:
    """Return each ``hash`` common to both fingerprints, with its first ``position`` and ``other_position``."""

    def first_position(fingerprint_col: Column, hash_value: Column) -> Column:
        return F.element_at(
            fingerprint_col["position"],
            F.array_position(fingerprint_col["hash"], hash_value).cast("int"),
        )

    return F.transform(
        F.array_intersect(left["hash"], right["hash"]),
        lambda hash_value: F.struct(
            hash_value.alias("hash"),
            first_position(left, hash_value).alias("position"),
            first_position(right, hash_value).alias("other_position"),
        ),
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as comma-separated ``HASH:position`` pairs."""
    return F.array_join(
        F.transform(
            fingerprint_col, lambda x: F.concat_ws(":", F.hex(x["hash"]), x["position"])
        ),
        ",",
    )


def winnow(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indexes of the windows' rightmost minima, and the first window that selects each."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    minima, width = hashes, 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    # The selection changes when the incoming hash is the minimum, or when the minimum drops out and forces a rescan.
    incoming_is_min = hashes[window - 1 :] == minima
    first_windows = np.flatnonzero(
        incoming_is_min | np.concatenate([[True], minima[1:] != minima[:-1]])
    )
    selected = first_windows + (window - 1)
    needs_rescan = ~incoming_is_min[first_windows]
    selected[needs_rescan] -= hashes[
        selected[needs_rescan, None] - np.arange(window)
    ].argmin(axis=1)
    return selected, first_windows


def _compute_fingerprint(
    text: str, k: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    characters = code_points(text)
    positions = np.flatnonzero(_non_whitespace_mask().take(characters))
    hashes = rolling_hashes(
        lower_case().take(characters[positions]), min(k, len(positions)) or 1
    )
    selected, _ = winnow(hashes, min(window, len(hashes)) or 1)
    return hashes[selected], positions[selected]


@cache
def _non_whitespace_mask() -> np.ndarray:
    return ~np.strings.isspace(all_characters())
