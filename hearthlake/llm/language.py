"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are limited to those that use its script, then scored with naive Bayes over the
word's character n-grams. Viterbi decoding finds the highest-scoring label sequence. Each language switch incurs a
penalty, so only a sustained run of words in another language becomes a separate span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.errors import DataError
from hearthlake.llm.arrays import build_struct_lists, lengths_to_offsets
from hearthlake.llm.documents import sanitize_text
from hearthlake.llm.hashing import rolling_hashes
from hearthlake.llm.scripts import N_SCRIPTS, Words
from hearthlake.llm.tasks import SLICE_BYTES, map_slices, per_slice_udf

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
# Reject a text unless at least half of its words are confidently assigned to one language.
MIN_SCORE = 0.5

GRAM_LENGTHS = (1, 2, 3, 4)
# Number of hash buckets for n-gram features. Together with MAX_LANGUAGES, this caps the model size at 64 MB.
N_FEATURES = 1 << 16
MAX_LANGUAGES = 256
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01
# Cap on one word's log-likelihood ratio against a candidate, in nats. Prevents a single name from forcing a switch.
MAX_EVIDENCE = 8.0

_SMOOTHING = 0.01
_LABEL_TYPE = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, their feature log probabilities (``log_shares``), and a per-script ``candidates`` mask."""

    languages: tuple[str, ...]
    log_shares: np.ndarray
    candidates: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Counts are pre-aggregated per task to handle a corpus skewed towards one language. Labels whose texts contain no
    letters are skipped. If no labels remain, the model has no languages.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise DataError(f"there are more than {MAX_LANGUAGES} values of lang")
    partial_counts_df = map_slices(
        labelled_df, _count_features, "lang string, feature int, n bigint"
    )
    totals = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), N_FEATURES + N_SCRIPTS))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["feature"].to_numpy()
    ] = totals["n"].to_numpy()
    ngram_probs, script_probs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts, [N_FEATURES])
    )
    log_probs = np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING / N_FEATURES).astype(
        np.float32
    )
    return LanguageModel(
        tuple(languages.to_pylist()), log_probs, script_probs.T >= MIN_SCRIPT_SHARE
    )


def identify_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct of ``lang``, a ``score`` from 0 to 1, and ``spans`` (each with ``start``, ``end`` and ``lang``).

    ``lang`` is the most frequent word label, with ties broken alphabetically. ``score`` is the fraction of words that
    have this label and use one of the language's scripts, times the probability of the language given those words.
    Text in an unknown script therefore gets one of the model's languages with a score of 0. If the text is null or
    has no letters, or the model has no languages, the result is ``und`` with a score of 0 and no spans.
    """
    # Limit the slice size because decoding stores a score and a backpointer per word and language.
    max_bytes = min(SLICE_BYTES // 2, 4 * SLICE_BYTES // max(len(model.languages), 1))
    return per_slice_udf(
        lambda texts: _label_texts(texts, model, switch_penalty), _LABEL_TYPE, max_bytes
    )(sanitize_text(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows identified as a ``wanted`` language (default: any in the model) with a score of at least ``min_score``.

    If the model has no languages, only rows whose text contains no letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    labelled_df = docs.select(
        F.struct("*").alias("row"), identify_language("text", model).alias("label")
    )
    is_wanted = F.col("label.lang").isin(
        list(model.languages if wanted is None else wanted)
    )
    return labelled_df.filter(is_wanted & (F.col("label.score") >= min_score)).select(
        "row.*"
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return a state (column of ``scores``) for each word, maximising each text's total score minus switch penalties.

    Decoding is vectorized across texts. They are sorted longest first, so those still active at a step form a prefix.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(len(scores)) - offsets[:-1].repeat(lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    positions = step_offsets[steps] + ranks.repeat(lengths)
    step_offsets = step_offsets.tolist()

    # Forward pass: compute the best path score ending in each state, relative to the previous step's best score.
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, positions] = scores.T
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )

    labels = path_scores.argmax(axis=0)
    keep_state = path_scores - path_scores.max(axis=0) >= -switch_penalty
    indices = np.arange(len(scores))
    for prev_start, start, end in zip(
        step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
    ):
        prev_slice = slice(prev_start, prev_start + end - start)
        current_labels = labels[start:end]
        np.copyto(
            labels[prev_slice],
            current_labels,
            where=keep_state[current_labels, indices[prev_slice]],
        )
    return labels[positions]


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashed features of the space-padded word forms and each feature's form ID."""
    lengths = np.diff(words.form_offsets)
    form_ids = np.arange(len(lengths))
    char_form_ids = form_ids.repeat(lengths + 2)
    padded = np.full(len(char_form_ids), ord(" "), np.uint32)
    padded[np.arange(len(words.letters)) + 2 * form_ids.repeat(lengths) + 1] = (
        words.letters
    )
    for n in GRAM_LENGTHS:
        is_within_form = (
            char_form_ids[n - 1 :]
            == char_form_ids[: max(len(char_form_ids) - n + 1, 0)]
        )
        yield rolling_hashes(padded, n)[
            is_within_form
        ] >> 32 & N_FEATURES - 1, char_form_ids[n - 1 :][is_within_form]


def _count_features(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Count n-gram features per language. Feature indices from ``N_FEATURES`` onwards hold word counts per script."""
    counts = defaultdict(lambda: np.zeros(N_FEATURES + N_SCRIPTS))
    for batch in parts:
        for lang in batch["lang"].unique():
            words = Words.of(
                batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            )
            lang_counts = counts[lang.as_py()]
            form_counts = np.bincount(words.forms)
            for features, form_ids in _extract_features(words):
                lang_counts[:N_FEATURES] += np.bincount(
                    features, form_counts[form_ids], N_FEATURES
                )
            lang_counts[N_FEATURES:] += np.bincount(
                words.form_scripts, form_counts, N_SCRIPTS
            )
    for lang, lang_counts in counts.items():
        feature_ids = np.flatnonzero(lang_counts)
        yield {
            "lang": [lang] * len(feature_ids),
            "feature": feature_ids,
            "n": lang_counts[feature_ids].astype(np.int64),
        }


def _score_words(
    words: Words, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate languages for the words' scripts, word-by-language scores, and a known-script mask."""
    candidates = model.candidates[words.form_scripts]
    is_known = candidates.any(axis=1)
    states = np.flatnonzero(candidates.any(axis=0)) if is_known.any() else np.array([0])
    scores = np.zeros((len(candidates), len(states)))
    for features, form_ids in _extract_features(words):
        for column, state in enumerate(states):
            scores[:, column] += np.bincount(
                form_ids, model.log_shares[state].take(features), len(scores)
            )
    scores /= len(GRAM_LENGTHS)
    max_scores = scores.max(
        axis=1, keepdims=True, where=candidates[:, states], initial=-np.inf
    )
    scores = np.where(
        candidates[:, states], np.maximum(scores - max_scores, -MAX_EVIDENCE), -np.inf
    )
    scores[~is_known] = 0
    return (
        states,
        scores.astype(np.float32).take(words.forms, axis=0),
        is_known[words.forms],
    )


def _label_texts(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = Words.of(texts.to_pylist() if model.languages else [""] * len(texts))
    lengths = np.diff(words.offsets)
    text_labels = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    labels = words.forms
    if len(words.forms):
        states, scores, is_known = _score_words(words, model)
        labels = viterbi(scores, words.offsets, switch_penalty)
        majority_labels, confidence[lengths > 0] = _majority_vote(
            labels, scores, is_known, lengths[lengths > 0]
        )
        text_labels[lengths > 0], labels = states[majority_labels], states[labels]

    names = pa.array([*model.languages, UNDETERMINED])
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
    spans = build_struct_lists(
        boundaries.searchsorted(words.offsets),
        start=words.starts[boundaries[:-1]].astype(np.int32),
        end=words.ends[boundaries[1:] - 1].astype(np.int32),
        lang=names.take(labels[boundaries[:-1]]),
    )
    return pa.StructArray.from_arrays(
        [names.take(text_labels), confidence, spans], ["lang", "score", "spans"]
    )


def _majority_vote(
    labels: np.ndarray, scores: np.ndarray, is_known: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most frequent label and its confidence. The word counts in ``lengths`` must be positive."""
    text_indices = np.arange(len(lengths))
    n_states = scores.shape[1]
    flat_indices = text_indices.repeat(lengths) * n_states + labels
    votes = np.bincount(flat_indices, is_known, len(text_indices) * n_states).reshape(
        -1, n_states
    )
    winners = votes.argmax(axis=1)
    masked_scores = np.where((labels == winners.repeat(lengths))[:, None], scores, 0)
    log_likelihoods = np.add.reduceat(
        masked_scores, lengths_to_offsets(lengths)[:-1], dtype=float
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    return winners, votes[text_indices, winners] / lengths * odds[
        text_indices, winners
    ] / odds.sum(axis=1)
