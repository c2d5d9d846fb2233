"""Detect credentials in text with a keyword prefilter, anchored regexes and checksum validation.

A single Aho-Corasick pass over a normalised copy of the text finds every candidate position.
A rule's regex runs only at those positions, and formats that embed a checksum are also validated against it.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventfold.llm.batches import add_computed_columns, text_bytes

MASK = "[REDACTED]"
SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# Alphabets that the token formats use to encode their checksums.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# The generator of Bech32's BCH code, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Texts and keywords get the same normalisation: lowercase, with every hex digit mapped to 0. This lets
# the prefilter find hex strings, which have no fixed prefix, by searching for a run of zeros.
_FOLD_TABLE = bytes(
    (
        ord("0")
        if chr(code) in string.hexdigits
        else ord(chr(code).lower()) if code < 128 else code
    )
    for code in range(256)
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of `pattern` that passes `accepts` must start with one of `keywords` (case-insensitive).
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool]


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match[1].encode()) == _decode_base_n(match[2], _BASE62)


def _has_valid_base58_checksum(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _has_valid_bech32_checksum(match: re.Match) -> bool:
    prefix = match[1].lower().encode()
    data = map(_BECH32.index, match[2].lower())
    values = [
        *(code >> 5 for code in prefix),
        0,
        *(code & 31 for code in prefix),
        *data,
    ]
    checksum = 1
    for value in values:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
)
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})",
        _has_valid_crc32,
    ),
    SecretRule(
        "npm", ("npm_",), r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})", _has_valid_crc32
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        f"[xyzt]prv[{_BASE58}]{{107}}",
        _has_valid_base58_checksum,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        f"(AGE-SECRET-KEY-)1([{_BECH32.upper()}]{{58}})",
        _has_valid_bech32_checksum,
    ),
)
RULES = GENERIC_RULES + CHECKSUM_RULES


class SecretScanner:
    """Scans text for secrets using precompiled regexes and a keyword automaton."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_fold_text, rule.keywords):
                self._keywords.add_word(
                    keyword,
                    [*self._keywords.get(keyword, []), (len(keyword), rule_idx)],
                )
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret, sorted by start offset and then by rule order."""
        hits = self._keywords.iter(_fold_text(text))
        candidates = sorted(
            (end_idx + 1 - length, rule_idx)
            for end_idx, entries in hits
            for length, rule_idx in entries
        )
        last_match_end = [0] * len(self._rules)
        secrets = []
        for start, rule_idx in candidates:
            if start >= last_match_end[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                last_match_end[rule_idx] = match.end()
                if self._rules[rule_idx].accepts(match):
                    secrets.append((self._rules[rule_idx].kind, start, match.end()))
        return secrets


def _fold_text(text: str) -> str:
    # Encode each code point as one byte so that offsets match the original text.
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode()


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add a `secrets` column with the kind, start and end of each full match (code points, end exclusive).

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Matches
    that fail their rule's validation are dropped. Rows are scanned independently with no shuffle,
    so duplicate rows and null ids need no special handling. Null or empty text yields no secrets,
    and empty input yields empty output. Each text is held in memory in full, plus one entry per keyword hit.
    """

    def scan_chunk(scanner: SecretScanner, chunk: list[bytes]):
        return {
            "secrets": [scanner.scan(text.decode(errors="replace")) for text in chunk]
        }

    return add_computed_columns(
        documents,
        f"secrets {SECRETS_SCHEMA}",
        scan_chunk,
        text_bytes(),
        per_task=lambda: SecretScanner(rules),
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each secret in `text` with `mask` and add an `n_secrets` column.

    Overlapping secrets share a single mask. Null texts and texts without secrets are unchanged.
    """

    def redact_chunk(scanner: SecretScanner, chunk: list[bytes], null_flags):
        texts, counts = [], []
        for raw, is_null in zip(chunk, null_flags.to_pylist()):
            text = raw.decode(errors="replace")
            secrets = scanner.scan(text)
            parts, cursor = [], 0
            for _, start, end in secrets:
                if start >= cursor:
                    parts += [text[cursor:start], mask]
                cursor = max(cursor, end)
            texts.append(None if is_null else "".join(parts) + text[cursor:])
            counts.append(len(secrets))
        return {"text": texts, "n_secrets": counts}

    schema = "text string, n_secrets long"
    return add_computed_columns(
        documents,
        schema,
        redact_chunk,
        text_bytes(),
        col("text").isNull(),
        per_task=lambda: SecretScanner(rules),
    )
