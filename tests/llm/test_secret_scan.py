"""Tests for secret scanning. Every credential is synthetic or a published example of its format."""

from __future__ import annotations

import hashlib
import re
import string
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from eventfold.llm.secret_scan import (
    GENERIC_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.rows import sort_nulls_first, collect_rows, collect_sorted_rows

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    "PassWord",
    "passwd",
    "secret",
    "ſecret",
    "token",
    "toKen",
    "api_key",
    "apikey",
    "AKIA",
    "akia",
    "=",
    ":",
]
FRAGMENTS += [
    " ",
    "'",
    '"',
    "\n",
    "é",
    "😀",
    "0123abcd",
    "deadbeef",
    "ABCDEF12",
    "QRSTUVW7",
    "x",
    "f",
    "-_./+",
]


def reference_search(text: str) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def encode_digits(value: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[value // len(alphabet) ** pos % len(alphabet)]
        for pos in reversed(range(width))
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert SecretScanner(GENERIC_RULES).scan(text) == reference_search(text)


def test_checksummed_formats_require_valid_checksum():
    body = "MadeUpForThisTestOnlyMadeUpXyz"
    checksum = encode_digits(
        zlib.crc32(body.encode()),
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        6,
    )
    key = bytes.fromhex("0488ade4") + bytes(9) + bytes(range(65))
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    base58 = "".join(sorted(set(string.digits + string.ascii_letters) - set("0OIl")))
    valid_tokens = {
        "github": f"ghp_{body}{checksum}",
        "npm": f"npm_{body}{checksum}",
        "wallet": encode_digits(int.from_bytes(key), base58, 111),
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    for kind, token in valid_tokens.items():
        assert SecretScanner().scan(f"é {token}.") == [(kind, 2, 2 + len(token))]
        assert (
            SecretScanner().scan(token[:-1] + ("Q" if token[-1] != "Q" else "P")) == []
        )


def test_edge_case_rows_are_preserved_with_no_findings(spark):
    rows = [(1, "x" * 200_000 + "😀 token = 0123456789abcdef01"), *EDGE_CASE_ROWS]
    result_df = find_secrets(
        with_conflicting_columns(make_documents(spark, rows), "Secrets")
    )
    actual = collect_sorted_rows(
        result_df.selectExpr("doc_id", "secrets.kind", "secrets.start")
    )
    assert actual == sort_nulls_first(
        [(1, ["assign", "hex"], [200_002, 200_010])]
        + [(row[0], [], []) for row in EDGE_CASE_ROWS]
    )
    assert find_secrets(make_documents(spark, [])).count() == 0


def test_redacts_overlapping_secrets_once_and_preserves_other_text(spark):
    rows = [
        (1, "é secret: '0123456789abcdef01' and AKIA" + "Q" * 16 + "!"),
        *EDGE_CASE_ROWS,
    ]
    redacted_df = redact_secrets(make_documents(spark, rows))
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_nulls_first(
        [(1, "é [REDACTED]' and [REDACTED]!"), *EDGE_CASE_ROWS]
    )
    assert collect_rows(find_secrets(redacted_df).filter("size(secrets) > 0")) == []
