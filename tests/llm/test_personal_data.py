"""Tests for personal data (PII) detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventfold.llm import queries
from eventfold.llm.deobfuscation import normalise
from eventfold.llm.personal_data import (
    detect_identifiers,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.rows import sort_nulls_first, collect_rows, collect_sorted_rows

FRAGMENTS = [
    *"a1.@+- (_",
    ".255",
    ".256",
    "0.007",
    "b.c",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
    "é",
    "😀",
    "１",
]
OBFUSCATIONS = [
    " [at] ",
    "(dot)",
    " dot ",
    " at ",
    "one ",
    " two",
    "\u200b",
    "&#64;",
    "%40",
    "İ",
    "о",
    "plus ",
]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def reference_search(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub(r"\D", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_unobfuscated_findings_match_full_text_search():
    rng, kinds = random.Random(0), set()
    for _ in range(20_000):
        text = "".join(
            rng.choices(rng.sample(FRAGMENTS + OBFUSCATIONS, 6), k=rng.randrange(25))
        )
        assert [
            finding[:3] for finding in detect_identifiers(text) if not finding.disguised
        ] == reference_search(text)
        kinds |= {kind for kind, _, _ in reference_search(text)}
    assert kinds == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize(
    "written, kind, value",
    [
        ("ann [at] example [dot] com", "email", "ann@example.com"),
        ("Ann(AT)mail.example{.}org", "email", "ann@mail.example.org"),
        ("ann dot lee at example dot com", "email", "ann.lee@example.com"),
        ("ann_at_example_dot_com", "email", "ann@example.com"),
        ("ann @ example . com", "email", "ann@example.com"),
        ("ana (arroba) example (punto) es", "email", "ana@example.es"),
        ("аnn＠ехаmрlе。соm", "email", "ann@example.com"),
        ("ann\u200b@\u200d­example.com", "email", "ann@example.com"),
        ("&#97;nn&#x40;example&period;co&#109;", "email", "ann@example.com"),
        ("ann%40example.com", "email", "ann@example.com"),
        ("192[.]0[.]2[.]17", "ip", "192.0.2.17"),
        ("192 dot zero dot two dot seven", "ip", "192.0.2.7"),
        ("one nine two dot zero dot two dot one seven", "ip", "192.0.2.17"),
        ("４１１１–１１１１–１１１１–１１１１", "card", "4111-1111-1111-1111"),
        ("Four one one one 1111 1111 111one", "card", "4111 1111 1111 1111"),
        ("٤١١١١١١١١١١١١١١١", "card", "4111111111111111"),
        ("plus one (five five five) zero one zero-0199", "phone", "+1 (555) 010-0199"),
        (
            "plus one five five five zero one zero zero one nine nine",
            "phone",
            "+15550100199",
        ),
        ("＋49 fünf fünf fünf null eins null 0199", "phone", "+49 555010 0199"),
        ("ann AT example.com", "email", "ann@example.com"),
        ("annDOTleeATexampleDOTcom", "email", "ann.lee@example.com"),
        ("a n n . l e e @ e x a m p l e . c o m", "email", "ann.lee@example.com"),
        (
            "ann underscore lee at my dash example dot com",
            "email",
            "ann_lee@my-example.com",
        ),
        ("1 9 2 . 0 . 2 . 1 7", "ip", "192.0.2.17"),
        ("one ninety-two dot zero dot two dot seventeen", "ip", "192.0.2.17"),
        (
            "two hundred and three dot oh dot one hundred thirteen dot two hundred",
            "ip",
            "203.0.113.200",
        ),
        ("l92.O.2.I7", "ip", "192.0.2.17"),
        ("l92 [dot] O [dot] 2 [dot] l", "ip", "192.0.2.1"),
        ("4lll 1I11 11l1 111l", "card", "4111 1111 1111 1111"),
        (
            "forty-one eleven dash 1111 dash double one eleven dash triple one one",
            "card",
            "4111-1111-1111-1111",
        ),
        ("plus one triple five oh one oh oh one double nine", "phone", "+15550100199"),
        ("+l (555) O1O-Ol99", "phone", "+1 (555) 010-0199"),
    ],
)
def test_obfuscated_identifier_maps_to_source_span(written, kind, value):
    prefix = "İ😀\u200b one two &#38; (dot) says:\u200b"
    assert detect_identifiers(f"{prefix}{written}\u200b, then") == [
        (kind, len(prefix), len(prefix) + len(written), True, value)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at one or two.",
        "We laughed at the dot com boom. At noon . Then",
        "follow @example.com and one two three",
        "order 411111111111111 one day",
        "price plus 123456789",
        "Oh, twenty of them made a dash for it, one hundred and ten in all.",
        "LOOK AT EXAMPLE.COM and the token x9ATbc.ey",
        "contact us at example.com",
        "see part 1.2.3.i or 1.2.3.low",
        "a b c . d e f g",
    ],
)
def test_no_false_positives_in_prose(text):
    assert detect_identifiers(text) == []


def test_reports_both_plain_and_enclosing_obfuscated_identifiers():
    assert detect_identifiers("ann dot lee@example.com or +1 555 010 0199 one day") == [
        ("email", 0, 23, True, "ann.lee@example.com"),
        ("email", 8, 23, False, "lee@example.com"),
        ("phone", 27, 42, False, "+1 555 010 0199"),
    ]


def test_detects_address_with_bare_at_after_email_label():
    assert detect_identifiers("E-mail: ann at example.com.") == [
        ("email", 8, 26, True, "ann@example.com")
    ]


def test_letter_to_digit_substitution_preserves_findings_and_email_addresses():
    assert detect_identifiers("four111 1111 1111 1111 o2") == [
        ("card", 0, 22, True, "4111 1111 1111 1111")
    ]
    assert detect_identifiers("lo1 [at] example.com") == [
        ("email", 0, 20, True, "lo1@example.com")
    ]


def test_parses_all_spelled_out_ip_octets():
    under_twenty = "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()
    under_twenty += "sixteen seventeen eighteen nineteen".split()
    tens = "twenty thirty forty fifty sixty seventy eighty ninety".split()

    def spell_number(number: int) -> str:
        if number >= 100:
            return f"{under_twenty[number // 100]} hundred" + (
                f" and {spell_number(number % 100)}" if number % 100 else ""
            )
        return (
            under_twenty[number]
            if number < 20
            else tens[number // 10 - 2]
            + f"-{under_twenty[number % 10]}" * (number % 10 > 0)
        )

    for number in range(300):
        text = " dot ".join(map(spell_number, (10, number, 0, number)))
        assert detect_identifiers(text) == [
            ("ip", 0, len(text), True, f"10.{number}.0.{number}")
        ] * (number <= 255)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS + OBFUSCATIONS) | st.characters(codec="utf-8"),
        max_size=20,
    ).map("".join)
)
def test_normalisation_preserves_source_span_order(text):
    normalised = normalise(text)
    spans = [
        normalised.source_span(pos, pos + 1) for pos in range(len(normalised.text))
    ]
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    assert offsets == sorted(offsets) and all(start < end for start, end in spans)
    for character, (start, end) in zip(normalised.text, spans):
        assert end - start > 1 or character == normalise(text[start]).text


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "a@", "+1(", " ", "one ", "a-at-", "а\u200b", "[at]"]
    + ["l1", "1.o", "a " * 99 + ". ", "aDOT", "a AT ", "mail:", "six hundred and "],
)
def test_scans_long_adversarial_texts_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        detect_identifiers(unit * (500_000 // len(unit)) + ", ann@example.com")[0].value
        == "ann@example.com"
    )
    assert time.process_time() - start_time < 10


def test_detection_and_redaction_handle_edge_case_rows(spark):
    text = "😀 ann dot lee@example.com, 192(.)0(.)2(.)1 and +4222222222222."
    rows = [*EDGE_CASE_ROWS, (1, text), (1, text)]
    source_df = with_conflicting_columns(
        make_documents(spark, rows), "personal_data", "n_masked"
    )
    findings_df = find_personal_data(source_df).selectExpr(
        "doc_id", "size(personal_data)", "spans"
    )
    assert collect_sorted_rows(findings_df) == sort_nulls_first(
        (doc_id, 5 * (doc_id == 1), "extra") for doc_id, _ in rows
    )
    expected = [(*row, 0) for row in EDGE_CASE_ROWS] + [
        (1, "😀 [EMAIL], [IP] and [PHONE].", 3)
    ] * 2
    assert collect_sorted_rows(
        redact_personal_data(source_df), "doc_id", "text", "n_masked"
    ) == sort_nulls_first(expected)
    assert (
        collect_rows(find_personal_data(source_df.limit(0)))
        == collect_rows(redact_personal_data(source_df.limit(0)))
        == []
    )


def test_personal_data_findings_match_reference(spark, data_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read(spark, data_dir), "doc_id", "text"
    ):
        findings = reference_search(text)
        kind_counts, serialised = Counter(kind for kind, _, _ in findings), ",".join(
            "%s:%d:%d" % span for span in findings
        )
        counts = [kind_counts[kind] for kind in ("email", "ip", "card", "phone")]
        all_spans = ",".join(
            "%s:%d:%d" % finding[:3] for finding in detect_identifiers(text or "")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised.encode()).hexdigest(),
                all_spans,
            )
        )
    assert (
        collect_sorted_rows(queries.personal_data_findings(spark, data_dir)) == expected
    )
