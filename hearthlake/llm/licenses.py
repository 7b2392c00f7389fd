"""License detection using n-gram matching and diagonal voting.

Document and template word n-grams are joined on their rolling hashes. Each match votes for a diagonal: its document
position minus its template position. An exact copy of a template puts all its votes on one diagonal, while inserting
or deleting a word shifts later votes to an adjacent one. Nearby diagonals are therefore merged into bands, and each
band with enough votes is verified by aligning its words with the template.

Each vote includes the few words at its position, so the full text is read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.llm.arrays import split_at_offsets, lengths_to_offsets
from hearthlake.llm.documents import KEY_TYPE, document_key, utf8_bytes
from hearthlake.llm.hashing import ByteWords, word_spans
from hearthlake.llm.license_templates import TEMPLATES, LicenseTemplate
from hearthlake.llm.tasks import map_slices, per_value_udf

GRAM_WORDS = 4
# Maximum gap, in words, between consecutive diagonals in the same band.
MAX_DRIFT = 8
# Minimum votes per band, as a fraction of the template's n-gram count. Does not apply to exact-match templates.
MIN_VOTE_SHARE = 0.2
# Limits the broadcast size of the template n-grams, which take about 40 bytes each.
MAX_TEMPLATE_WORDS = 1 << 20

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    value if value > 0x7F or chr(value).isalnum() else 0x20 for value in range(256)
).lower()


def tokenize_bytes(utf8: bytes) -> list[bytes]:
    """Split into tokens of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return utf8.translate(_NORMALISATION_TABLE).split()


def word_count(text: Column | str) -> Column:
    """Count words using the same tokenization that defines license span positions."""
    return per_value_udf(
        lambda utf8: len(word_spans(utf8.translate(_NORMALISATION_TABLE))[0]), "bigint"
    )(utf8_bytes(text))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = GRAM_WORDS,
) -> DataFrame:
    """Return one row per verified span: ``doc``, ``template`` index, ``label``, ``start``, ``end`` and ``score``.

    Positions are zero-based word offsets with an exclusive end. The score is the fraction of span and template words
    that align. All occurrences of an exact-match template are found, including overlapping ones. Documents with no
    match, such as those with null text, produce no rows. Duplicate input rows do not produce duplicate spans.
    """
    template_tokens = [_tokenize_text(template.text) for template in templates]
    if (
        not template_tokens
        or not all(template_tokens)
        or sum(map(len, template_tokens)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"every template needs a word, and together they may have {MAX_TEMPLATE_WORDS}"
        )
    # Templates with fewer than k words share a second, smaller n-gram size.
    min_length = min(map(len, template_tokens))
    ngram_sizes = [k if len(words) >= k else min_length for words in template_tokens]
    ngram_counts = [
        len(words) - size + 1 for words, size in zip(template_tokens, ngram_sizes)
    ]
    is_exact = [template.min_score >= 1 for template in templates]

    def lookup_by_template(values: list) -> Column:
        return F.lit(values)[F.col("template")]

    bands_df = _group_votes_into_bands(
        _match_template_ngrams(docs, template_tokens, ngram_sizes),
        lookup_by_template([0 if exact else MAX_DRIFT for exact in is_exact]),
    )
    min_votes = lookup_by_template(
        [
            n * (1.0 if exact else MIN_VOTE_SHARE)
            for n, exact in zip(ngram_counts, is_exact)
        ]
    )
    verify_udf = per_value_udf(
        lambda band: _verify_template_match(
            templates[band["template"]], band["diagonal"], band["votes"]
        ),
        "start bigint, end bigint, score double",
    )
    spans_df = bands_df.filter(F.array_size("votes") >= min_votes).withColumn(
        "span", verify_udf(F.struct("template", "diagonal", "votes"))
    )
    label = lookup_by_template([template.label for template in templates])
    return spans_df.filter("span.score IS NOT NULL").select(
        "doc", "template", label.alias("label"), "span.*"
    )


@cache
def _tokenize_text(text: str) -> list[bytes]:
    return tokenize_bytes(text.encode())


def _match_template_ngrams(
    docs: DataFrame, template_tokens: list[list[bytes]], ngram_sizes: list[int]
) -> DataFrame:
    """Return one row per n-gram match: ``doc``, ``template``, ``diagonal`` and ``vote`` (position and words)."""
    template_ngrams = [
        (ngram_hash, template_index, position)
        for template_index, (words, size) in enumerate(
            zip(template_tokens, ngram_sizes)
        )
        for position, ngram_hash in enumerate(
            ByteWords.of(b" ".join(words)).gram_hashes(size).tolist()
        )
    ]
    template_ngrams = docs.sparkSession.createDataFrame(
        pa.table(list(zip(*template_ngrams)), ["gram", "template", "in_template"])
    )
    ngram_sizes = sorted(set(ngram_sizes))
    return (
        _hash_ngrams(docs, ngram_sizes)
        .select("doc", "words", F.posexplode_outer("grams").alias("slot", "gram"))
        .join(F.broadcast(template_ngrams), "gram")
        .withColumn("position", F.expr(f"int(slot div {len(ngram_sizes)})"))
        .selectExpr(
            "doc",
            "int(template)",
            "position - in_template AS diagonal",
            f"struct(position, array_join(slice(words, position + 1, {ngram_sizes[-1] + MAX_DRIFT}), ' ') AS words) AS vote",
        )
    )


def _hash_ngrams(docs: DataFrame, ngram_sizes: list[int]) -> DataFrame:
    """Return each document's ``words`` and n-gram hashes (``grams``), ordered by position and then by n-gram size."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            # Pad with sentinel tokens that cannot occur in normalised text, so n-grams never span two documents.
            texts = [
                utf8.translate(_NORMALISATION_TABLE) + b" \0 " * ngram_sizes[-1]
                for utf8 in batch["utf8"].to_pylist()
            ]
            words, offsets = ByteWords.of(b"".join(texts)), lengths_to_offsets(
                [len(word_spans(text)[0]) for text in texts]
            )
            offsets[-1] -= ngram_sizes[-1]
            hashes = np.column_stack(
                [words.gram_hashes(size)[: offsets[-1]] for size in ngram_sizes]
            )
            yield {
                "doc": batch["doc"],
                "words": pa.ListArray.from_arrays(
                    offsets,
                    split_at_offsets(words.letters, words.offsets).cast(pa.string()),
                ),
                "grams": pa.ListArray.from_arrays(
                    offsets * len(ngram_sizes), hashes.ravel()
                ),
            }

    texts_df = docs.select(document_key(), utf8_bytes().alias("utf8"))
    return map_slices(
        texts_df,
        hash_batches,
        f"doc {KEY_TYPE}, words array<string>, grams array<bigint>",
    )


def _group_votes_into_bands(votes_df: DataFrame, max_drift: Column) -> DataFrame:
    """Group votes by diagonal, then merge consecutive diagonals at most ``max_drift`` apart into bands."""
    diagonals_df = votes_df.groupBy("doc", "template", "diagonal").agg(
        F.collect_set("vote").alias("votes")
    )
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    return (
        diagonals_df.withColumn(
            "is_apart", F.col("diagonal") - F.lag("diagonal").over(window) > max_drift
        )
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy("doc", "template", "band")
        .agg(
            F.min("diagonal").alias("diagonal"),
            F.flatten(F.collect_list("votes")).alias("votes"),
        )
    )


def _verify_template_match(
    template: LicenseTemplate, diagonal: int, votes: list[dict]
) -> tuple[int, int, float] | None:
    """Align the template with the words in a band's votes. Return (start, end, score), or None if there is no match."""
    template_words = _tokenize_text(template.text)
    words_by_pos = {
        pos: word
        for vote in votes
        for pos, word in enumerate(vote["words"].encode().split(), vote["position"])
    }
    if [
        words_by_pos.get(diagonal + pos) for pos in range(len(template_words))
    ] == template_words:
        return diagonal, diagonal + len(template_words), 1.0
    offset = min(words_by_pos)
    words = [words_by_pos.get(pos, b"") for pos in range(offset, max(words_by_pos) + 1)]
    # Ignore single-word matches so that an isolated common word does not extend the span.
    matches = [
        match
        for match in SequenceMatcher(
            None, words, template_words, autojunk=False
        ).get_matching_blocks()
        if match.size > 1
    ]
    if not matches or template.min_score >= 1:
        return None
    start = matches[0].a
    end = matches[-1].a + matches[-1].size
    score = (
        2 * sum(match.size for match in matches) / (end - start + len(template_words))
    )
    has_required = b" ".join(
        [b"", *_tokenize_text(template.required), b""]
    ) in b" ".join([b"", *words[start:end], b""])
    return (
        (offset + start, offset + end, score)
        if score >= template.min_score and has_required
        else None
    )
