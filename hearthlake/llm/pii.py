"""Detection and redaction of personally identifiable information (PII), including obfuscated forms.

A chain of transducers normalises homoglyphs, spelled-out digits and obfuscated forms of ``@`` and ``.``. Each records
the source offsets of its replacements. The detectors run on the original text and again on the normalised text, and
spans from the second pass are mapped back through the chain to offsets in the original.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.documents import sanitize_text, unpack_with_text
from hearthlake.llm.tasks import as_arrow_type, per_slice_udf

PII_TYPES = ("email", "ip", "card", "phone")

# English digit names, indexed by value.
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Cyrillic and Greek letters and some symbols that look like ASCII but that Unicode does not normalise to it.
_HOMOGLYPHS = {
    **dict(
        zip(
            "асԁеһіјӏорԛѕԝхуАВСЕНІЈКМОРЅТХУ",
            "acdehijlopqswxyABCEHIJKMOPSTXY",
            strict=True,
        )
    ),
    **dict(zip("αικορυνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "aikopuvABEHIKMNOPTXYZ", strict=True)),
    **dict(zip("。｡−", "..-", strict=True)),
}


class Span(NamedTuple):
    """A PII match, in source code point offsets. ``plain`` means the standard patterns match it without normalisation."""

    kind: str
    start: int
    end: int
    plain: bool


def find_personal_data(text: Column | str) -> Column:
    """Return an array of ``Span`` structs, sorted by start and then in ``PII_TYPES`` order. Null text has no spans.

    Plain spans are the leftmost non-overlapping matches of each PII type; matches that fail validation are dropped.
    Other spans are added only if they extend the coverage. Spans of different types may overlap.
    """
    return _apply_to_candidates(
        find_spans,
        [],
        "array<struct<kind: string, start: int, end: int, plain: boolean>>",
        text,
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``[EMAIL]``. No rows are dropped.

    Overlapping spans share one placeholder. Null text and text without PII are left unchanged.
    """
    redacted = _apply_to_candidates(
        lambda text: redact(text) if find_spans(text) else None, None, "string", "text"
    )
    return unpack_with_text(
        docs.select(F.struct("*").alias("row"), redacted.alias("redacted")), "redacted"
    )


@dataclass(frozen=True)
class RewriteResult:
    """A transducer's output text and edits. Each edit is ``(output_start, output_end, source_start, source_end)``."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def in_source(self, start: int, end: int) -> tuple[int, int]:
        """Map an output span to the smallest source span that produced it."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, pos: int) -> tuple[int, int]:
        n_prior_edits = bisect_right(self.edits, pos, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[n_prior_edits - 1] if n_prior_edits else (0, 0, 0, 0)
        )
        return (
            (source_start, source_end)
            if pos < end
            else (source_end + pos - end, source_end + pos - end + 1)
        )


@dataclass(frozen=True)
class Transducer:
    """Applies a regex substitution and records the offsets of each edit."""

    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def __call__(self, text: str) -> RewriteResult:
        edits, offset_delta = [], 0

        def replace(match: re.Match) -> str:
            nonlocal offset_delta
            new_text = self.replacement(match)
            if new_text != match[0]:
                edits.append(
                    (
                        match.start() + offset_delta,
                        match.start() + offset_delta + len(new_text),
                        *match.span(),
                    )
                )
                offset_delta += len(new_text) - len(match[0])
            return new_text

        return RewriteResult(self.pattern.sub(replace, text), edits)


@dataclass(frozen=True)
class Detector:
    """Finds the regex matches that pass a validation check."""

    kind: str
    pattern: regex.Pattern
    accepts: Callable[[str], bool]

    def __call__(self, text: str) -> Iterator[tuple[int, int]]:
        return (
            match.span()
            for match in self.pattern.finditer(text)
            if self.accepts(match[0])
        )


@cache
def _fold_to_ascii(character: str) -> str:
    """Return the character's ASCII equivalent, an empty string if it is invisible, or itself if it has no equivalent."""
    match unicodedata.category(character):
        case "Cf":
            return ""
        case "Pd":
            return "-"
        case "Nd":
            return str(unicodedata.decimal(character))
    normalised = unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else _HOMOGLYPHS.get(character, character)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether the text has 12 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _bracketed_pattern(alternatives: str) -> str:
    return rf" {{0,2}}[\[({{<] ?(?:{alternatives}) ?[\])}}>] {{0,2}}"


_DIGIT_NAME = "|".join(_DIGIT_NAMES)
_UNUSUAL_CHAR = "[^\x00-\x7fÀ-ɏ]"
_DOT = rf"{_bracketed_pattern(r'dot|\.')}|[ _-]dot[ _-]"
# A bare "at" is a common word, so it only matches before a domain whose dot is also obfuscated.
_AT = (
    rf"{_bracketed_pattern('at|@')}| @ |[ _-]at[ _-](?=[a-z0-9.-]{{1,253}}?(?:{_DOT}))"
)
_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE

TRANSDUCERS = (
    Transducer(re.compile(_UNUSUAL_CHAR), lambda match: _fold_to_ascii(match[0])),
    Transducer(
        re.compile(
            rf"\b({_DIGIT_NAME})\b(?:[ ,-]{{1,2}}(?=(?:{_DIGIT_NAME})\b))?",
            _IGNORE_CASE_FLAGS,
        ),
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(re.compile(r"\bplus ?(?=[0-9])", _IGNORE_CASE_FLAGS), lambda _: "+"),
    Transducer(re.compile(_AT, _IGNORE_CASE_FLAGS), lambda _: "@"),
    Transducer(re.compile(_DOT, _IGNORE_CASE_FLAGS), lambda _: "."),
)
# The standard patterns. Lookbehinds and possessive quantifiers keep long runs linear-time without changing the matches.
PLAIN_DETECTORS = (
    Detector(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda _: True,
    ),
    Detector("ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    Detector("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    Detector("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
)
# The last two match conventionally formatted numbers where the standard pattern would also consume an adjacent number.
DETECTORS = (
    *PLAIN_DETECTORS,
    Detector("card", regex.compile(r"\b[2-6][0-9]{14,15}\b"), _is_card_number),
    Detector(
        "phone",
        regex.compile(r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}\b"),
        _is_phone_number,
    ),
)
# Prefilter: every PII match has a digit or an @, so text that fails this pattern has none, even after normalisation.
_CANDIDATE_PATTERN = (
    rf"(?i)[0-9@\[({{<]|\b(?:{_DIGIT_NAME})\b|[ _-]dot[ _-]|(?-i:{_UNUSUAL_CHAR})"
)


def find_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans in a single text."""
    spans = [
        Span(detector.kind, *offsets, True)
        for detector in PLAIN_DETECTORS
        for offsets in detector(text)
    ]
    rewrites = []
    for transducer in TRANSDUCERS:
        rewrites.append(transducer(rewrites[-1].text if rewrites else text))
    for detector in DETECTORS:
        for offsets in detector(rewrites[-1].text):
            for rewrite in reversed(rewrites):
                offsets = rewrite.in_source(*offsets)
            spans.append(Span(detector.kind, *offsets, False))

    deduplicated = []
    max_end_by_type = dict.fromkeys(PII_TYPES, 0)
    for span in sorted(spans, key=lambda span: (span.start, -span.end, not span.plain)):
        if span.plain or span.end > max_end_by_type[span.kind]:
            deduplicated.append(span)
            max_end_by_type[span.kind] = max(max_end_by_type[span.kind], span.end)
    return sorted(
        deduplicated,
        key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end),
    )


def redact(text: str) -> str:
    """Replace PII with placeholders. A second pass catches matches that were hidden by an adjacent match's digits."""
    for _ in range(2):
        parts, max_end = [], 0
        for span in find_spans(text):
            if span.start >= max_end:
                parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
            max_end = max(max_end, span.end)
        text = "".join([*parts, text[max_end:]])
    return text


def _apply_to_candidates(
    func: Callable[[str], Any], default: Any, result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to the texts that pass a fast PII prefilter, and return ``default`` for the rest."""
    arrow_type = as_arrow_type(result_type)

    def process_slice(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _CANDIDATE_PATTERN), texts, None
        ).to_pylist()
        return pa.array(
            [func(candidate) if candidate else default for candidate in candidates],
            arrow_type,
        )

    return per_slice_udf(process_slice, result_type)(sanitize_text(text))
