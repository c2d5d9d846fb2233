"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

Detection runs on both the original text and the text normalised by the `deobfuscation` transducers.
Spans in the normalised text are mapped back to source offsets, so an obfuscated identifier is masked
in full and the surrounding text is unchanged.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventfold.llm.batches import add_computed_columns, text_bytes
from eventfold.llm.deobfuscation import (
    DEFAULT_TRANSDUCERS,
    NormalisedText,
    Transducer,
    normalise,
    decode_lookalike_digits,
)

FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, disguised: boolean, value: string>>"


class Finding(NamedTuple):
    """A detected identifier: its source span in code points (end exclusive) and its deobfuscated `value`."""

    kind: str
    start: int
    end: int
    disguised: bool
    value: str


@dataclass(frozen=True)
class Detector:
    """Detects one kind of identifier by matching `pattern` and validating each match with `accepts`.

    cue:   prefilter regex that must be found in every text containing a match.
    inner: character class of the pattern's leading repetition. If the pattern fails at the first of a
           run of these characters it fails at the rest, so skipping them keeps the search linear.
    more:  extra transducers for this kind only. The normalised text is searched before and after applying them.
    """

    kind: str
    pattern: str
    accepts: Callable[[str], bool]
    cue: str
    inner: str | None = None
    more: tuple[Transducer, ...] = ()

    def matches(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches that pass validation."""
        if not re.search(self.cue, text):
            return
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.inner}){self.pattern}")
            if self.inner
            else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            position = match.end()
            if self.accepts(match[0]):
                yield match


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_ipv4_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


_NUMERIC_TRANSDUCERS = (decode_lookalike_digits,)
DETECTORS = (
    Detector(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        "@",
        "[A-Za-z0-9._%+-]",
    ),
    Detector(
        "ip",
        r"[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        r"\.[0-9]",
        "[0-9]",
        more=_NUMERIC_TRANSDUCERS,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        "[0-9]",
        more=_NUMERIC_TRANSDUCERS,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
        r"\+",
        more=_NUMERIC_TRANSDUCERS,
    ),
)


def detect_identifiers(
    text: str,
    detectors: Sequence[Detector] = DETECTORS,
    transducers: Sequence[Transducer] = DEFAULT_TRANSDUCERS,
) -> list[Finding]:
    """Return the identifiers in a text, ordered by detector, then by start and end."""
    normalised = normalise(text, transducers)
    findings = []
    variants = {
        extra_transducers: normalised.after(extra_transducers)
        for extra_transducers in {detector.more for detector in detectors}
    }
    for detector in detectors:
        detector_findings = [
            Finding(detector.kind, *match.span(), False, match[0])
            for match in detector.matches(text)
        ]
        detector_findings = _merge_obfuscated_findings(
            detector_findings, detector, normalised
        )
        if variants[detector.more].text != normalised.text:
            detector_findings = _merge_obfuscated_findings(
                detector_findings, detector, variants[detector.more]
            )
        findings += detector_findings
    return findings


def _merge_obfuscated_findings(
    findings: list[Finding], detector: Detector, normalised: NormalisedText
) -> list[Finding]:
    """Merge matches from `normalised` into the sorted `findings`, skipping any contained in an existing finding."""
    prefix_max_ends = [0, *accumulate((finding.end for finding in findings), max)]
    new_findings = []
    for match in detector.matches(normalised.text):
        start, end = normalised.source_span(*match.span())
        if (
            prefix_max_ends[
                bisect_right(findings, start, key=lambda finding: finding.start)
            ]
            < end
        ):
            new_findings.append(Finding(detector.kind, start, end, True, match[0]))
    return sorted(findings + new_findings)


def find_personal_data(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    transducers: Sequence[Transducer] = DEFAULT_TRANSDUCERS,
) -> DataFrame:
    """Add a `personal_data` column with the `Finding`s in each full text, ordered by kind, then by start and end.

    Unobfuscated identifiers are always reported. An identifier found only in the normalised text is
    reported as `disguised`, unless it is contained in an unobfuscated finding of the same kind.

    A null or empty text has no findings, and empty input gives empty output. Rows are scanned independently
    with no shuffle, so duplicate rows get identical results and other columns may be null. Time and memory
    are linear in the text length.
    """

    def scan_chunk(chunk: list[bytes]):
        return {
            "personal_data": [
                detect_identifiers(
                    text.decode(errors="replace"), detectors, transducers
                )
                for text in chunk
            ]
        }

    return add_computed_columns(
        documents, f"personal_data {FINDINGS_SCHEMA}", scan_chunk, text_bytes()
    )


def redact_personal_data(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    transducers: Sequence[Transducer] = DEFAULT_TRANSDUCERS,
) -> DataFrame:
    """Replace each identifier in `text` with a placeholder such as `[EMAIL]`, and add the mask count as `n_masked`.

    Overlapping findings share one mask, taken from the earliest finding (the longest on ties). Texts without
    findings, including nulls, are unchanged. Other edge cases are handled as in `find_personal_data`.
    """

    def redact_chunk(chunk: list[bytes], null_mask):
        texts, counts = [], []
        for raw_text, is_null in zip(chunk, null_mask.to_pylist()):
            text = raw_text.decode(errors="replace")
            parts = []
            position = 0
            for finding in sorted(
                detect_identifiers(text, detectors, transducers),
                key=lambda f: (f.start, -f.end),
            ):
                if finding.start >= position:
                    parts += [
                        text[position : finding.start],
                        f"[{finding.kind.upper()}]",
                    ]
                position = max(position, finding.end)
            texts.append(None if is_null else "".join(parts) + text[position:])
            counts.append(len(parts) // 2)
        return {"text": texts, "n_masked": counts}

    return add_computed_columns(
        documents,
        "text string, n_masked long",
        redact_chunk,
        text_bytes(),
        col("text").isNull(),
    )
