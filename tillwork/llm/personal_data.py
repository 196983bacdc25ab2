"""Personal data (PII) detection using regexes for fixed formats and a skip-chain tagger.

The regexes match email addresses, IPv4 addresses, card numbers and international phone numbers.
The tagger adds names, secrets and local phone numbers, labelling all mentions of an entity
consistently within a document. It never modifies or overrides a regex match.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.corpus import Columns, describe
from tillwork.llm.planted_entities import generate_synthetic_examples
from tillwork.llm.skip_chain import SkipChainTagger, Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# Anchoring to the first digit of a run gives the same matches and keeps long runs linear-time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def fit_tagger(
    documents: DataFrame,
    annotated: DataFrame | None = None,
    max_examples: int = 2500,
    max_line_chars: int = 300,
    max_annotated_chars: int = 10_000,
) -> SkipChainTagger:
    """Train the tagger on ``max_examples`` corpus samples with injected synthetic entities.

    Sampled lines have at most ``max_line_chars`` characters. ``annotated`` can add up to
    ``max_examples`` more examples of at most ``max_annotated_chars`` characters. Each has a
    ``text`` and its ``spans``, with a ``kind`` and ``start`` and ``end`` offsets in code points.
    """
    examples = generate_synthetic_examples(documents, max_examples, max_line_chars)
    if annotated is not None:
        valid_annotations = annotated.select("text", "spans").dropna()
        valid_annotations = valid_annotations.filter(
            F.length("text") <= max_annotated_chars
        )
        examples += [
            (row.text, [(span.kind, span.start, span.end) for span in row.spans])
            for row in valid_annotations.orderBy(F.xxhash64("text")).take(max_examples)
        ]
    return SkipChainTagger.fit(examples)


def find_personal_data(documents: DataFrame, tagger: SkipChainTagger) -> DataFrame:
    """Return ``doc_id`` and its PII ``spans``, sorted by start and then kind, for each input row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern``
    flag for regex matches. Regex matches of different kinds may overlap. Null and empty texts have
    no spans, and texts are never truncated. Duplicate rows get the same result, ids may be null,
    other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    sanitized = _sanitize_utf8(documents)
    return describe(
        sanitized,
        lambda texts: {"spans": _find_all_spans(tagger, texts)},
        f"spans {_SPANS_TYPE}",
    )


def redact_personal_data(documents: DataFrame, tagger: SkipChainTagger) -> DataFrame:
    """Like :func:`find_personal_data`, but add ``text`` with each span replaced by ``[KIND]``."""

    def redact_batch(texts: list[bytes]) -> Columns:
        spans_by_text = _find_all_spans(tagger, texts)
        return {
            "spans": spans_by_text,
            "text": [
                _redact_spans(text.decode(), spans)
                for text, spans in zip(texts, spans_by_text)
            ],
        }

    return describe(
        _sanitize_utf8(documents), redact_batch, f"spans {_SPANS_TYPE}, text string"
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that validate, by start and kind."""
    spans = [("email", *span) for span in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span[1])


def _sanitize_utf8(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )


def _find_all_spans(tagger: SkipChainTagger, texts: list[bytes]) -> list[list[tuple]]:
    spans_by_text = []
    for text, tagger_spans in zip(texts, tagger.tag(texts)):
        pattern_spans = find_pattern_spans(text.decode())
        starts = [start for _, start, _ in pattern_spans]
        max_ends = [0, *accumulate((end for _, _, end in pattern_spans), max)]
        extra_spans = [
            span
            for span in tagger_spans
            if max_ends[bisect_left(starts, span[2])] <= span[1]
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in extra_spans
        ]
        spans_by_text.append(sorted(spans, key=lambda span: span[1]))
    return spans_by_text


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning back from the domain to avoid quadratic time on long words."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()
        else:
            cursor = domain.start()


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15
