"""Test PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, read_sample_table
from tests.support import create_df, rows
from tillcast.llm import pii, queries

FRAGMENTS = [
    *"@.. -+_(é1",
    "a",
    "@b.c",
    "255",
    "256",
    "007",
    ".1.2",
    "4111111111111111",
]


def luhn_checksum(digits):
    return (
        sum(
            int("0246813579"[int(digit)] if i % 2 else digit)
            for i, digit in enumerate(digits[::-1])
        )
        % 10
    )


REFERENCE_RECOGNIZERS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and luhn_checksum(digits) == 0,
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RECOGNIZERS[kind][1](match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_optimised_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3]
        for span in pii.find_pii_spans(text)
        if span.kind in REFERENCE_RECOGNIZERS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("🙂 ann.b@mail.example.com, 192.0.2.1.", "🙂 [EMAIL], [IP]."),
        ("4111 1111 1111 1111 or 4111 1111 1111 1112", "[CARD] or 4111 1111 1111 1112"),
        (
            "GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432",
            "[IBAN] or GB83WEST12345698765432",
        ),
        ("+1 (202) 555-0143 4111111111111111", "[GROUPED_PHONE] [GROUPED_CARD]"),
        ("call 020 7946 0958", "call [LOCAL_PHONE]"),
        ("part 020 7946 0958", "part 020 7946 0958"),
        ("SSN 219-09-9999, not 000-09-9999", "SSN [SSN], not 000-09-9999"),
        ("order (202) 555-0143", "order (202) 555-0143"),
        ("at 2001:db8::7 since 12:30:45", "at [IPV6] since 12:30:45"),
        (
            "Licence 2.0, of 2024-03-01, costs 1,299.00 @ 5%",
            "Licence 2.0, of 2024-03-01, costs 1,299.00 @ 5%",
        ),
    ],
)
def test_masking_depends_on_checksums_and_context(text, masked):
    assert pii.mask_spans(text, pii.find_pii_spans(text)) == masked


def test_context_adjusts_ip_score_without_dropping_span():
    assert [
        pii.find_pii_spans(f"{word} 10.0.0.1")[0].score
        for word in ("server", "see", "version")
    ] == [0.9, 0.6, 0.3]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "@a.a", "+1(", "a:", "AB12 "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start = time.process_time()
    pii.find_pii_spans(unit * 100_000 + "@")
    assert time.process_time() - start < 5


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, *["é" * 50_000 + " a@b.example"] * 2]
    df = create_df(
        spark, "text string, spans int, redacted int", [(text, 1, 2) for text in texts]
    )
    actual = rows(pii.with_redacted_text(pii.with_pii_spans(df)))
    span = {"kind": "email", "start": 50_001, "end": 50_012, "score": 0.9}
    assert [row["spans"] for row in actual] == [[]] * len(EDGE_CASE_TEXTS) + [
        [span]
    ] * 2
    assert [row["redacted"] for row in actual] == [None] * len(EDGE_CASE_TEXTS) + [
        "é" * 50_000 + " [EMAIL]"
    ] * 2
    assert (
        rows(pii.with_redacted_text(pii.with_pii_spans(create_documents_df(spark, []))))
        == []
    )


def test_sample_corpus_matches_reference_spans(spark, small_dir):
    rows_by_id = {
        row["doc_id"]: row for row in rows(queries.personal_data(spark, small_dir))
    }
    assert any(row["spans"] for row in rows_by_id.values())
    for doc in read_sample_table(small_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_RECOGNIZERS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        ]
        assert row["base_sha256"] == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row["spans"].startswith(serialised)
