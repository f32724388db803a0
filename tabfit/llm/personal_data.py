"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their scores. Patterns that are common in ordinary text have a base score below the
threshold, so they are reported only when a supporting context word is nearby.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.columns import column
from tabfit.llm.columns import text_or_empty
from tabfit.llm.workers import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

# Context words that make a well-formed value less likely to be PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {"dummy", "example", "invoice", "isbn", "order", "serial", "version"}
)

_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` finds leftmost non-overlapping candidates; if ``confirm`` rejects one, its
    substrings are not retried. ``hint`` is an RE2 prefilter used to skip texts in bulk, and must
    match every text containing a valid span. ``context`` lists words that boost the score.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[Span]:
        """Yield all validated spans in ``text``, regardless of score."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                yield Span(self.kind, start, end, self._score_near(f"{before} {after}"))

    def _score_near(self, context_text: str) -> float:
        words = set(_WORD_PATTERN.findall(context_text.lower()))
        bonus = 0 if words.isdisjoint(self.context.split()) else CONTEXT_BONUS
        penalty = 0 if words.isdisjoint(NEGATIVE_CONTEXT_WORDS) else CONTEXT_PENALTY
        return round(min(max(self.score + bonus - penalty, 0.0), 1.0), 6)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_card_number(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone_number(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text).packed[0] != 0
    except ValueError:
        return False


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(text: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(text, (3, 7, 1) * 3)) % 10 == 0
    )


# Matches are anchored to the start of a character run or the end of the previous match. This finds
# the same spans as trying every position, but in linear time regardless of run length.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint=r"@[A-Za-z0-9-]",
        score=0.9,
        context="contact email mail mailto write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        score=0.75,
        context="address client host ip login server",
        confirm=_is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=r"[0-9]([ -]?[0-9]){13}",
        score=0.8,
        context="amex card credit debit mastercard payment visa",
        confirm=_is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.75,
        context="call cell fax mobile phone tel telephone",
        confirm=_is_phone_number,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        hint=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        score=0.85,
        context="account bank iban transfer",
        confirm=passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])",
        hint=r"[0-9A-Fa-f]{4}(:[0-9A-Fa-f]{0,4}){3}",
        score=0.6,
        context="address client host ip ipv login server",
        confirm=_is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        score=0.4,
        context="security social ssn taxpayer",
        confirm=_is_social_security_number,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        hint=r"[0-9]{9}",
        score=0.2,
        context="aba routing",
        confirm=_is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        context="call cell fax mobile phone tel telephone",
    ),
)


def detect_pii(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's id and PII ``spans``, sorted by start offset and then recognizer order.

    Spans of different kinds may overlap. Null or empty texts have no spans, long texts are never
    truncated, and duplicate rows are preserved. No shuffle is required. At the default
    ``min_score``, context words cannot suppress a match from ``CORE_RECOGNIZERS``.
    """

    def detect_batch(texts: pa.LargeBinaryArray) -> list[list[Span]]:
        return _find_spans(texts, recognizers, min_score)

    spans = map_texts(
        docs.sparkSession, text_or_empty(text_column), detect_batch, _SPANS_TYPE
    )
    return docs.select(column(id_column), spans.alias("spans"))


def redact(
    docs: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Null text stays null.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def redact_batch(texts: pa.LargeBinaryArray) -> list[str]:
        return list(
            map(
                _redact_spans,
                texts.to_pylist(),
                _find_spans(texts, recognizers, min_score),
            )
        )

    redacted = map_texts(
        docs.sparkSession, text_or_empty(text_column), redact_batch, pa.string()
    )
    return docs.withColumn(
        text_column, F.when(column(text_column).isNotNull(), redacted)
    )


def _find_spans(
    texts: pa.LargeBinaryArray, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ):
            spans = recognizer.spans(texts[row_index].as_py().decode(errors="replace"))
            spans_by_row[row_index] += (
                span for span in spans if span.score >= min_score
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _redact_spans(content: bytes, spans: Sequence[Span]) -> str:
    text = content.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
