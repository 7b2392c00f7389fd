"""Exact substring deduplication using seed-and-extend matching.

A window is ``min_words`` consecutive words. A word is removed if it is covered by a window that also occurs earlier,
either in a document with a smaller id or in the same document. All windows are evaluated against the original input.

1. *Seed.* Winnowing assigns each window an anchor, its word n-gram with the minimum hash. Equal windows have equal
   anchors, so the windows of an anchor that occurs once are unique, which prunes most of the text. An anchor whose
   windows all occur earlier in the same document is resolved locally and also skips the join.
2. *Extend.* Each remaining occurrence is joined to the anchor's first occurrence, and the match is extended word by
   word in both directions within the anchor's windows. This gives one pair per occurrence, even for frequent anchors.
3. A window outside that match may still equal a window at another occurrence, which is then also outside its own
   match. A second join uses these few windows as their own seeds, which makes the result exact.
4. Matches of at least ``min_words`` words are merged into maximal duplicate spans per document.

Hashes are only used to generate candidates. Every match is verified against the actual words.
"""

from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.arrays import build_struct_lists, lengths_to_offsets
from hearthlake.llm.documents import (
    KEY_TYPE,
    document_key,
    to_keyed_rows,
    deduplicate_by_key,
    find_duplicate_keys,
    materialize,
    utf8_bytes,
    join_document_results,
    unpack_with_text,
)
from hearthlake.llm.hashing import ByteWords, word_spans
from hearthlake.llm.tasks import map_slices, per_slice_udf, per_value_udf
from hearthlake.llm.winnowing import winnow
from hearthlake.operators.joins import join_lookup
from hearthlake.scratch import MaterializedTable

MIN_WORDS = 20
SEED_WORDS = 8


class Anchors(NamedTuple):
    """A text's anchors, each with the span of its windows and whether that span also occurs earlier in the text."""

    anchor: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    is_echo: np.ndarray

    @classmethod
    def of(cls, utf8: bytes, min_words: int, seed_words: int) -> "Anchors":
        ngram_hashes = ByteWords.of(utf8).gram_hashes(seed_words)
        positions, starts = winnow(ngram_hashes, min_words - seed_words + 1)
        ends = np.append(starts + min_words - 1, len(ngram_hashes) + seed_words - 1)[1:]
        anchor_hashes = ngram_hashes[positions]
        is_local_duplicate = np.zeros(len(positions), bool)
        if len(set(anchor_hashes.tolist())) < len(anchor_hashes):
            words, seen = utf8.split(), {}
            spans = zip(starts.tolist(), ends.tolist())
            is_local_duplicate[:] = [
                seen.setdefault(b" ".join(words[start:end]), start) < start
                for start, end in spans
            ]
        return cls(anchor_hashes, positions, starts, ends, is_local_duplicate)


def annotate_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return each input ``row`` with ``n_words``, its maximal duplicate spans (``repeats``) and the ``kept_text``.

    Text is split on ASCII whitespace and words are compared verbatim. Each span has a ``start`` and an exclusive
    ``end``, as zero-based word offsets. Remaining words keep their trailing whitespace, and ``kept_text`` is null if
    nothing is removed. Null text has no words. ``seed_words`` affects performance only, not the result.
    """
    if min_words < 1 or seed_words < 1:
        raise ValueError("min_words and seed_words must be positive")
    annotated = join_document_results(
        to_keyed_rows(docs),
        _find_duplicate_spans(docs, min_words, min(seed_words, min_words)),
    )
    annotated = annotated.withColumn("repeats", F.coalesce("repeats", F.array()))
    remove_spans_udf = per_value_udf(
        lambda row: _remove_spans(**row), "n_words bigint, kept_text string"
    )
    udf_input = F.struct(utf8_bytes("row.text").alias("utf8"), "repeats")
    return annotated.withColumn("cut", remove_spans_udf(udf_input)).select(
        "row", "cut.n_words", "repeats", "cut.kept_text"
    )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove duplicate spans from ``text``, dropping documents that consist entirely of duplicate spans."""
    return unpack_with_text(
        annotate_duplicate_spans(docs, min_words, seed_words).filter(
            "NOT kept_text <=> ''"
        ),
        "kept_text",
    )


def _find_duplicate_spans(
    docs: DataFrame, min_words: int, seed_words: int
) -> MaterializedTable:
    """Return the duplicate spans (``repeats``) of each ``doc`` that has any.

    The intermediate tables scale with the corpus, so none of them is broadcast.
    """
    texts = docs.select(document_key(), utf8_bytes().alias("utf8"))
    texts = deduplicate_by_key(texts, find_duplicate_keys(texts))
    first_occurrences = materialize(
        _find_first_occurrences(texts, min_words, seed_words)
    )
    candidate_docs = texts.join(
        first_occurrences.rows.hint("merge"), "doc", "left"
    ).filter("is_unique IS NOT TRUE")
    seeds = materialize(_extract_seeds(candidate_docs, min_words, seed_words))
    first_occurrences.discard()
    matches = materialize(_extend_seeds(seeds.rows))
    seeds.discard()
    long_matches = matches.rows.filter(f"end - start >= {min_words}").select(
        "doc", "start", "end"
    )
    duplicate_spans = materialize(
        _merge_overlapping_matches(
            long_matches.union(_find_remaining_duplicates(matches.rows, min_words))
        )
    )
    matches.discard()
    return duplicate_spans


def _find_first_occurrences(
    texts: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Group first-occurrence positions by ``doc``, split into unique (``lone``) and repeated (``firsts``) anchors.

    ``is_unique`` is true if all of a document's anchors are unique. Occurrences are only aggregated, so frequent
    anchors do not cause skew.
    """

    def compute_anchors(values: pa.Array) -> pa.Array:
        anchors_per_doc = [
            Anchors.of(utf8, min_words, seed_words) for utf8 in values.to_pylist()
        ]
        anchors = Anchors(*map(np.concatenate, zip(*anchors_per_doc)))
        counts = [len(doc_anchors.anchor) for doc_anchors in anchors_per_doc]
        return build_struct_lists(
            lengths_to_offsets(counts),
            anchor=anchors.anchor,
            at=anchors.position,
            is_echo=anchors.is_echo,
        )

    anchors = per_slice_udf(
        compute_anchors, "array<struct<anchor: bigint, at: bigint, is_echo: boolean>>"
    )(F.col("utf8"))
    return (
        texts.select("doc", anchors.alias("anchors"))
        .selectExpr("doc.*", "size(anchors) AS n_anchors", "inline(anchors)")
        .filter("NOT is_echo")
        .groupBy("anchor")
        .agg(
            F.expr("min(struct(id, text_hash, at, n_anchors)) AS first"),
            F.expr("count(*) = 1 AS is_lone"),
        )
        .groupBy("first.id", "first.text_hash", "first.n_anchors")
        .agg(
            F.expr("collect_list(int(first.at)) FILTER (WHERE is_lone) AS lone"),
            F.expr("collect_list(int(first.at)) FILTER (WHERE NOT is_lone) AS firsts"),
        )
        .withColumn("is_unique", F.expr("size(lone) = n_anchors"))
        .selectExpr(
            "struct(id, text_hash) AS doc",
            "is_unique",
            "if(is_unique, NULL, lone) AS lone",
            "firsts",
        )
    )


def _extract_seeds(
    candidate_docs: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return each non-unique anchor with its windows' words, split at its position into ``before`` and ``onward``."""

    def extract_from_text(
        utf8: bytes, unique_positions: np.ndarray, first_positions: np.ndarray
    ) -> list[np.ndarray | list]:
        anchors = Anchors.of(utf8, min_words, seed_words)
        text = b" ".join([*utf8.split(), b""])
        offsets = np.append(word_spans(text)[0], len(text))
        is_unique, is_first = np.zeros((2, len(offsets)), bool)
        is_unique[unique_positions] = is_first[first_positions] = True
        (seed_indices,) = (~is_unique[anchors.position]).nonzero()
        seeds = Anchors(*(field[seed_indices] for field in anchors))
        starts, splits, ends = (
            offsets[np.array([seeds.start, seeds.position, seeds.end])] * ~seeds.is_echo
        ).tolist()
        prefixes = [text[a:b] for a, b in zip(starts, splits)]
        suffixes = [text[a:b] for a, b in zip(splits, ends)]
        return [*seeds, is_first[seeds.position], prefixes, suffixes]

    def extract_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            input_columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("utf8", "lone", "firsts")
            )
            *numeric_columns, prefixes, suffixes = zip(
                *map(extract_from_text, *input_columns)
            )
            yield {
                "doc": batch["doc"].take(
                    np.arange(len(batch)).repeat(
                        [len(doc_prefixes) for doc_prefixes in prefixes]
                    )
                ),
                **dict(
                    zip(
                        [*Anchors._fields, "is_first"],
                        map(np.concatenate, numeric_columns),
                    )
                ),
                "before": list(chain(*prefixes)),
                "onward": list(chain(*suffixes)),
            }

    anchor_schema = "anchor bigint, position int, start int, end int, is_echo boolean, is_first boolean"
    candidate_docs = candidate_docs.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("lone", "firsts")}
    )
    return map_slices(
        candidate_docs,
        extract_from_batches,
        f"doc {KEY_TYPE}, {anchor_schema}, before string, onward string",
    )


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Match each later occurrence of an anchor against the first, returning the span from ``start`` to ``end``.

    For a partial match, ``words`` holds the full text of the anchor's windows, beginning at word offset ``origin``.
    """

    def build_match_length_sql(column: str, order_template: str) -> str:
        current_words, first_words = (
            order_template.format(f"array_remove(split({name}, ' '), '')")
            for name in (column, f"first_{column}")
        )
        return f"int(array_position(array_append(zip_with({current_words}, {first_words}, (a, b) -> a <=> b), false), false) - 1)"

    first_occurrences = seeds.filter("is_first").selectExpr(
        "anchor", "before AS first_before", "onward AS first_onward"
    )
    extended = join_lookup(
        seeds.filter("NOT is_first AND NOT is_echo"),
        first_occurrences.hint("merge"),
        ["anchor"],
    ).selectExpr(
        "doc",
        f"if(before = first_before, start, position - {build_match_length_sql('before', 'reverse({})')}) AS start",
        f"if(onward = first_onward, end, position + {build_match_length_sql('onward', '{}')}) AS end",
        "start AS origin",
        "if(before = first_before AND onward = first_onward, NULL, rtrim(before || onward)) AS words",
    )
    return extended.unionByName(
        seeds.filter("is_echo").select("doc", "start", "end"), allowMissingColumns=True
    )


def _find_remaining_duplicates(matches: DataFrame, min_words: int) -> DataFrame:
    """Find windows that do not match their anchor's first occurrence but duplicate another earlier window."""
    partial_matches = matches.filter("words IS NOT NULL").withColumn(
        "words", F.split("words", " ")
    )
    windows = materialize(
        partial_matches.withColumn(
            "at",
            F.expr(f"explode(sequence(origin, origin + size(words) - {min_words}))"),
        )
        .filter(f"at < start OR at + {min_words} > end")
        .selectExpr(
            "struct(doc, at) AS place",
            f"array_join(slice(words, at - origin + 1, {min_words}), ' ') AS words",
        )
    ).rows
    first_occurrences = (
        windows.groupBy("words")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = join_lookup(
        windows,
        materialize(first_occurrences).rows.hint("merge"),
        ["words"],
        condition="place > first",
    )
    return duplicates.selectExpr(
        "place.doc", "place.at AS start", f"place.at + {min_words} AS end"
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document.

    With starts and ends sorted independently, there is a gap wherever ``start[i + 1] > end[i]``.
    """
    boundaries = matches.groupBy("doc").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    return boundaries.selectExpr(
        "doc",
        "filter(start, (at, i) -> (at <= get(end, i - 1)) IS NOT TRUE) AS start",
        "filter(end, (at, i) -> (get(start, i + 1) <= at) IS NOT TRUE) AS end",
    ).select("doc", F.arrays_zip("start", "end").alias("repeats"))


def _remove_spans(utf8: bytes, repeats: list[dict]) -> tuple[int, bytes | None]:
    starts, _ = word_spans(utf8)
    if not repeats:
        return len(starts), None
    boundaries = [
        0,
        *(boundary for span in repeats for boundary in (span["start"], span["end"])),
        len(starts),
    ]
    kept_text = b"".join(
        utf8[start:end]
        for start, end in batched(np.append(starts, len(utf8))[boundaries], 2)
    )
    return len(starts), (
        kept_text.rstrip() if boundaries[-2] == len(starts) else kept_text
    )
