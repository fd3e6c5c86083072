"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from clareira.llm import pii, queries
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    evaluate_column_function,
    records,
)


def is_valid_card_number(digits: str) -> bool:
    luhn_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(digits[::-1])
    )
    return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: is_valid_card_number(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [*"a@@..-+ 019_é😀", "b.c", "x@y.z", "255", "256", "4111 ", "1.2.3.4"]
TEXT_FRAGMENTS += [" at ", " dot ", "one"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference(text):
    spans = pii.spans_in(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_obfuscated_identifiers_map_to_original_offsets(spark):
    obfuscated_identifiers = [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane at example dot org"),
        ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "j\N{CYRILLIC SMALL LETTER A}ne\N{ZERO WIDTH SPACE}(AT)example.com"),
        ("email", "jane@ex\N{GREEK SMALL LETTER ALPHA}mple.com"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "four one one one 1111 ١١١١ 1111"),
        ("phone", "plus one five five five, zero one zero-nine nine nine nine"),
    ]
    texts = [
        f"😀 ﬁne (at) home: {text}; bye\N{SOFT HYPHEN}"
        for _, text in obfuscated_identifiers
    ]
    results = evaluate_column_function(spark, pii.identifier_spans, texts)
    for (kind, identifier), text, spans in zip(obfuscated_identifiers, texts, results):
        assert [
            (s["kind"], text[s["start"] : s["end"]], s["disguised"]) for s in spans
        ] == [(kind, identifier, True)]


def test_word_at_before_plain_domain_is_detected_as_email():
    addresses = [
        "jane at example.com",
        "jane dot doe at example.com",
        "j.li AT mail.example.co.uk",
    ]
    addresses += ["jane dot look at example.org", "jane.li at example.de"]
    addresses.append("jane.li [at] example.de")
    for address in addresses:
        for prefix, suffix in [("", ""), ("Write to me at ", "."), ("(", " at noon)")]:
            span = pii.Span("email", len(prefix), len(prefix + address), disguised=True)
            assert pii.spans_in(prefix + address + suffix) == [span]


def test_word_at_before_website_or_filename_is_not_detected_as_email():
    texts = [
        "Available at example.com.",
        "manuals at www.example.com",
        "code at example.com/app",
    ]
    texts += [
        "crash at main.cpp",
        "tea at 4.30",
        "Look at example.com",
        " at example.com",
    ]
    common_phrases = [
        "the bug at setup.py",
        "notes at README.md",
        "yesterday at amazon.com",
    ]
    texts += [
        *common_phrases,
        *(f"We saw {phrase}." for phrase in common_phrases),
        "a sale at example.com",
    ]
    assert [pii.spans_in(text) for text in texts] == [[]] * len(texts)
    assert pii.spans_in("Contact ola at example.pl") == [
        pii.Span("email", 8, 25, disguised=True)
    ]
    assert pii.spans_in("Jane at jane.li@example.com") == [pii.Span("email", 8, 27)]


def test_handles_null_empty_pii_free_and_very_long_texts(spark):
    pii_free_texts = [
        None,
        "",
        "look at example.com, one or two dots",
        "1" * 300_000,
        "a" * 300_000 + "@",
    ]
    *pii_free_results, long_text_spans = evaluate_column_function(
        spark, pii.identifier_spans, [*pii_free_texts, "x " * 200_000 + "a@b.co"]
    )
    assert pii_free_results == [[]] * len(pii_free_texts)
    assert [(span["start"], span["end"]) for span in long_text_spans] == [
        (400_000, 400_006)
    ]


def test_overlapping_spans_are_redacted_once(spark):
    texts = ["j\N{CYRILLIC SMALL LETTER O}e@example.com or 10.0.0.1.", None, ""]
    assert evaluate_column_function(spark, pii.redact, texts) == [
        "<email> or <ip>.",
        None,
        "",
    ]


def test_report_counts_unobfuscated_spans_and_lists_all_spans(spark, tmp_path):
    rows = [(1, "a@b.co, c [at] d.org, 10.0.0.1"), *EDGE_CASE_ROWS]
    documents(spark, rows, "found", "spans").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = records(queries.personal_data(spark, str(tmp_path)))
    assert len(report) == len(rows)
    assert [row for row in report if row["spans"]] == [
        {
            "doc_id": 1,
            **{"n_email": 1, "n_ip": 1, "n_card": 0, "n_phone": 0},
            "base_sha256": hashlib.sha256(b"email:0:6,ip:22:30").hexdigest(),
            "spans": "email:0:6,email:8:20,ip:22:30",
            "n_disguised": 1,
        }
    ]
