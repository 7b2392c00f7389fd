"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and pigeonring filtering (Qin and Xiao, VLDB 2018).

Split two fingerprints within Hamming distance ``d`` into a ring of ``d + 1`` segments. By the pigeonring principle,
some segment starts a chain whose first ``n`` segments differ in at most ``n - 1`` bits in total, for every ``n``.
That segment and one half of the next therefore match exactly, and these bits are used as the join key. A candidate
pair is pruned as soon as a chain exceeds its threshold, so only the remaining pairs need the full Hamming check.

Identical fingerprints are collapsed into one graph node. Buckets that are still oversized are not self-joined. They
are split using a new ring over the bits in which their members may still differ, which preserves all matching pairs.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthlake.llm.documents import (
    document_key,
    to_keyed_rows,
    deduplicate_by_key,
    find_duplicate_keys,
    materialize,
    utf8_bytes,
    join_document_results,
)
from hearthlake.llm.tasks import per_value_udf
from hearthlake.operators.components import connected_components
from hearthlake.operators.joins import join_lookup, apply_join_hint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 256
SEED = 42

_BUCKET_KEYS = ["fixed", "bits"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes, counting repeated shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than ``shingle_words`` words forms a single
    shingle. Null text and text without words have fingerprint 0.
    """

    def compute_fingerprint(utf8: bytes) -> int:
        words = utf8.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)

    return per_value_udf(compute_fingerprint, "bigint")(utf8_bytes(text))


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are clustered together like any other duplicates. Null ids are ignored when taking the minimum.
    """
    clusters = _assign_duplicate_clusters(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return clusters.selectExpr(
        "doc.id AS doc_id", "fingerprint", "keeper.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest non-null id and preserving all columns."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    duplicates = materialize(
        _assign_duplicate_clusters(fingerprints, max_distance)
        .filter("doc != keeper")
        .select("doc")
        .distinct()
    )
    return deduplicate_by_key(
        join_document_results(to_keyed_rows(docs), duplicates, "anti"),
        find_duplicate_keys(fingerprints),
    ).select("row.*")


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return all pairs ``low < high`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    ``max_bucket`` caps the size of a bucket that is compared pairwise. It affects performance only, not the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    # Any bucket above this size has enough free bits to split every segment of a new ring into two halves.
    max_bucket = max(max_bucket, 1 << (2 * max_distance + 1))
    members = fingerprints.selectExpr("fingerprint", "0L AS fixed")
    ring_masks = [0]
    all_pairs = None
    while ring_masks:
        probes = _explode_probes(members, ring_masks, max_distance)
        oversized_buckets = materialize(
            probes.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket)
            .drop("count"),
            rings=F.collect_set("fixed"),
        )
        if ring_masks := oversized_buckets.measures["rings"]:
            probes_to_split = join_lookup(
                probes, apply_join_hint(oversized_buckets), _BUCKET_KEYS, "semi"
            )
            members = materialize(
                probes_to_split.select("fingerprint", "fixed").distinct()
            ).rows
            probes = join_lookup(
                probes, apply_join_hint(oversized_buckets), _BUCKET_KEYS, "anti"
            )
        new_pairs = _find_candidate_pairs(probes, max_distance)
        all_pairs = all_pairs.union(new_pairs) if all_pairs else new_pairs
    return all_pairs.distinct()


def build_ring_probes(
    fixed_mask: int, max_distance: int
) -> list[tuple[int, list[int]]]:
    """Build the probes for the ring of bits outside ``fixed_mask``, two per segment that may start a viable chain.

    Each probe holds the mask of the bits that must match and the masks of its chains of 2, 3, ... segments.
    """
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    segments = np.array_split(free_bits, max_distance + 1)
    probes = []
    for start in range(len(segments)):
        ring = segments[start:] + segments[:start]
        chain_masks = [_build_mask(*ring[:length]) for length in range(2, len(ring))]
        halves = np.array_split(ring[1], 2) if max_distance else [[]]
        probes += [
            (fixed_mask | _build_mask(ring[0], half), chain_masks) for half in halves
        ]
    return probes


def _build_mask(*segments) -> int:
    """Return a signed 64-bit mask with the bits of the given segments set."""
    return int.from_bytes(
        sum(1 << int(bit) for segment in segments for bit in segment).to_bytes(8),
        signed=True,
    )


def _explode_probes(
    members: DataFrame, ring_masks: list[int], max_distance: int
) -> DataFrame:
    """Emit one row per member and probe of its ring, with the bucket key (``fixed``, ``bits``) and ``chains`` masks."""

    def build_probe_literal(fixed_mask: int, chain_masks: list[int]) -> Column:
        masks_col = F.lit(chain_masks).cast("array<bigint>")
        return F.struct(
            F.lit(fixed_mask).cast("bigint").alias("fixed"), masks_col.alias("chains")
        )

    probe_arrays = [
        F.array(
            *(
                build_probe_literal(*probe)
                for probe in build_ring_probes(mask, max_distance)
            )
        )
        for mask in ring_masks
    ]
    probes_by_ring = F.map_from_arrays(
        F.lit(ring_masks).cast("array<bigint>"), F.array(*probe_arrays)
    )
    probes = members.select("fingerprint", F.inline(probes_by_ring[F.col("fixed")]))
    return probes.selectExpr("*", "fingerprint & fixed AS bits")


def _find_candidate_pairs(probes: DataFrame, max_distance: int) -> DataFrame:
    chain_filters = [
        f"bit_count((low ^ high) & chains[{i}]) <= {i + 1}"
        for i in range(max_distance - 1)
    ]
    condition = " AND ".join(
        ["low < high", *chain_filters, f"bit_count(low ^ high) <= {max_distance}"]
    )
    left = probes.withColumnRenamed("fingerprint", "low")
    right = probes.selectExpr(*_BUCKET_KEYS, "fingerprint AS high")
    return join_lookup(left, right, _BUCKET_KEYS, condition=condition).select(
        "low", "high"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(document_key(), simhash("text", shingle_words).alias("fingerprint"))
    ).rows


def _assign_duplicate_clusters(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``keeper``, the canonical document of each row's cluster (smallest key, null ids last)."""
    min_doc = F.expr("min(struct(doc.id IS NULL, doc)).doc")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(min_doc.alias("doc"))
    ).rows
    components = connected_components(
        nodes, "fingerprint", find_hamming_pairs(nodes, max_distance)
    )
    canonical_docs = materialize(
        components.filter("component_size > 1")
        .groupBy("component")
        .agg(min_doc.alias("keeper"))
    )
    labelled_nodes = join_lookup(
        components, apply_join_hint(canonical_docs), ["component"], "left"
    )
    labels = materialize(
        labelled_nodes.selectExpr("fingerprint", "coalesce(keeper, doc) AS keeper")
    )
    return join_lookup(fingerprints, apply_join_hint(labels), ["fingerprint"])
