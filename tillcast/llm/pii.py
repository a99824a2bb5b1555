"""Detect and redact PII in text using regex matching, checksum validation and context-word scoring.

Every pattern runs in time linear in the text length, even on very long words or digit runs.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import unpack_binary_array
from tillcast.llm.texts import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {"invoice", "isbn", "order", "serial", "sku", "tracking", "version"}
)

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Pattern-based detector for one kind of PII.

    A match validated by ``confirms`` gets ``score`` as its base score. A nearby word from ``cues`` raises the score;
    otherwise a negative context word lowers it. If ``certain`` is set, matches are reported regardless of score. If
    ``lead`` is set, a match must be preceded by one or more of its characters and is extended left to include them.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    cues: str
    certain: bool = False
    lead: str = ""

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost, non-overlapping matches that pass validation. Rejected matches are not retried."""
        min_start = 0
        for match in re.finditer(self.pattern, text):
            start, end = match.span()
            if self.lead:
                start = min_start + len(text[min_start:start].rstrip(self.lead))
                if start == match.start():
                    min_start = start
                    continue
            min_start = end
            if self.confirms(text[start:end]):
                yield Span(self.kind, start, end, self._score(text, start, end))

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        words = set(_WORD_PATTERN.findall(context.lower()))
        context_sign = (
            1
            if words.intersection(self.cues.split())
            else -1 if words & NEGATIVE_CONTEXT_WORDS else 0
        )
        return round(min(max(self.score + CONTEXT_WEIGHT * context_sign, 0.0), 1.0), 2)


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` pass the Luhn checksum."""
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether ``value`` has a plausible IBAN length and passes the ISO 13616 mod-97 check."""
    compact = value.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str) -> bool:
    return 13 <= len(_extract_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3 and bool(_extract_digits(value))


def _is_ssn(value: str) -> bool:
    area, group, serial = re.split("[ -]", value)
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = "call fax mobile phone tel telefon telephone teléfono téléphone"
_IP_CONTEXT_WORDS = "address client host ip ipv server"

# Listed in output order. The two grouped recognizers match numbers adjacent to other digits or without a country code.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "contact email mail",
        True,
        _EMAIL_LOCAL_PART_CHARS,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, _CARD_CONTEXT_WORDS, True
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, _PHONE_CONTEXT_WORDS, True
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4})\b",
        is_iban,
        0.9,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "grouped_card",
        r"[2-6](?<![\w.-].)[0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
        passes_luhn,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "grouped_phone",
        r"(?:\+1 \(|\()[0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[0-9](?<![\w.-].)[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}\b",
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        _is_ssn,
        0.4,
        "social ssn",
    ),
    Recognizer(
        "sin",
        r"[1-79](?<![\w-].)[0-9]{2}([ -]?)[0-9]{3}\1[0-9]{3}(?![\w-])",
        passes_luhn,
        0.3,
        "insurance",
    ),
    Recognizer(
        "ipv6",
        r":[0-9A-Fa-f:]{2,37}+(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
        lead=string.hexdigits,
    ),
)


def find_pii_spans(
    text: str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> list[Span]:
    """Return the PII spans in ``text``, ordered by recognizer and then start offset.

    Unless its recognizer is ``certain``, a span must reach ``min_score`` and not be fully covered by earlier spans.
    """
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in recognizer.find(text):
            if recognizer.certain or (
                span.score >= min_score and 0 in covered[span.start : span.end]
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_pii_spans(
    docs: DataFrame, *, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end and score of each PII match, without a shuffle.

    Texts are scanned in full, and a null or empty text has no spans. All rows are kept, including duplicates.
    An existing ``spans`` column is overwritten, and all other columns are preserved. Empty input yields no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row_index in np.flatnonzero(_may_contain_pii(texts)):
            spans_by_row[row_index] = [
                span._asdict()
                for span in find_pii_spans(texts[row_index].as_py(), min_score)
            ]
        return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    return docs.withColumn("spans", map_texts(text, lambda: detect_spans, return_type))


def with_redacted_text(
    docs: DataFrame,
    output_col: str = "redacted",
    *,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``output_col`` containing the text with PII masked, or null if ``with_pii_spans`` would find none.

    Texts are scanned in full, and a null or empty text yields null. All rows are kept, including duplicates.
    An existing ``output_col`` is overwritten, and all other columns are preserved. Empty input yields no rows.
    """

    def redact(texts: pa.Array) -> pa.Array:
        masked = [None] * len(texts)
        for row_index in np.flatnonzero(_may_contain_pii(texts)):
            if spans := find_pii_spans(original := texts[row_index].as_py(), min_score):
                masked[row_index] = mask_spans(original, spans)
        return pa.array(masked, pa.string())

    return docs.withColumn(output_col, map_texts(text, lambda: redact, "string"))


def _may_contain_pii(texts: pa.Array) -> np.ndarray:
    """Flag texts containing a digit or ``@``. Every PII kind requires one, so most prose can skip the regex scan."""
    data, offsets = unpack_binary_array(texts)
    return (
        np.diff(
            np.flatnonzero((data - ord("0") < 10) | (data == ord("@"))).searchsorted(
                offsets
            )
        )
        > 0
    )
