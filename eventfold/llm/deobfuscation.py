"""Deobfuscate identifiers in text while tracking each character's source offset.

A transducer takes a text and returns the rewritten text with its `Alignment`. `normalise` applies a
sequence of transducers; spans in its output map back to the source through the alignments in reverse order.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

# Cyrillic, Greek and punctuation homoglyphs of ASCII characters. Width and style variants,
# digits from other scripts, dashes and spaces are resolved with the Unicode database instead.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "КκΚ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТΤ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
    ".": "。｡",
    "-": "−",
}
# Words for the digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# English words for 10 to 19, the tens from 20 to 90, and repeated digits.
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# Aliases recognised for each symbol inside brackets, as in "[at]".
_SYMBOL_NAMES = {
    "@": ("@", "at", "arobase", "arroba"),
    ".": (".", "dot", "point", "punkt", "punto"),
    "-": ("dash", "hyphen"),
    "_": ("underscore",),
}
# Lowercased letters that look like digits.
_LETTER_TO_DIGIT = {"o": "0", "l": "1", "i": "1"}

_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_WORD_TO_VALUE = {name: int(digit) for name, digit in _WORD_TO_DIGIT.items()} | {
    "oh": 0
}
_WORD_TO_VALUE |= dict(zip(_TEENS + _TENS, [*range(10, 20), *range(20, 100, 10)]))
_WORD_TO_SYMBOL = {
    name: symbol for symbol, names in _SYMBOL_NAMES.items() for name in names
}
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass
class Alignment:
    """Output offsets and source spans of the replacements made by a transducer."""

    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    sources: list[tuple[int, int]] = field(default_factory=list)

    def origin(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at `position`."""
        edit_index = bisect_right(self.starts, position) - 1
        if edit_index >= 0 and position < self.ends[edit_index]:
            return self.sources[edit_index]
        shift = (
            self.sources[edit_index][1] - self.ends[edit_index]
            if edit_index >= 0
            else 0
        )
        return position + shift, position + shift + 1


Transducer = Callable[[str], tuple[str, Alignment]]


@dataclass(frozen=True)
class NormalisedText:
    """Deobfuscated text with the alignments that map it back to the original."""

    text: str
    alignments: Sequence[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span back to the original text. The span must not be empty."""
        for alignment in reversed(self.alignments):
            start = alignment.origin(start)[0]
            end = alignment.origin(end - 1)[1]
        return start, end

    def after(self, transducers: Sequence[Transducer]) -> NormalisedText:
        """Apply additional transducers, preserving the mapping to the original text."""
        result = normalise(self.text, transducers)
        return NormalisedText(result.text, [*self.alignments, *result.alignments])


def make_regex_transducer(
    pattern: str,
    replacement: Callable[[re.Match], str],
    cues: Sequence[str] = ("",),
    within: str | None = None,
) -> Transducer:
    """Build a transducer that replaces matches of `pattern`, optionally only inside matches of `within`.

    `cues` is a substring prefilter: texts that contain none of the cues are not searched.
    """
    regex = re.compile(pattern)
    scope_regex = within and re.compile(within)

    def iter_matches(text: str) -> Iterator[re.Match]:
        if not scope_regex:
            return regex.finditer(text)
        return (
            match
            for scope in scope_regex.finditer(text)
            for match in regex.finditer(text, *scope.span())
        )

    def transduce(text: str) -> tuple[str, Alignment]:
        alignment = Alignment()
        parts = []
        input_pos = 0
        output_pos = 0
        for match in iter_matches(text) if any(cue in text for cue in cues) else ():
            if (new_text := replacement(match)) != match[0]:
                parts += [text[input_pos : match.start()], new_text]
                alignment.starts.append(output_pos + match.start() - input_pos)
                input_pos = match.end()
                output_pos = alignment.starts[-1] + len(new_text)
                alignment.ends.append(output_pos)
                alignment.sources.append(match.span())
        return "".join([*parts, text[input_pos:]]), alignment

    return transduce


class _CanonicalCharMap(dict):
    """Lazily populated map from each code point to a single canonical lowercase character."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        normalised = unicodedata.normalize("NFKC", character).lower()
        if (digit := unicodedata.digit(character, None)) is not None:
            normalised = str(digit)
        by_category = {
            "Cf": _ZERO_WIDTH_SPACE,
            "Mn": _ZERO_WIDTH_SPACE,
            "Me": _ZERO_WIDTH_SPACE,
            "Pd": "-",
            "Zs": " ",
        }
        self[code] = by_category.get(
            unicodedata.category(character),
            normalised if len(normalised) == 1 else character,
        )
        return self[code]


_CANONICAL_CHARS = _CanonicalCharMap(
    {
        ord(glyph): canonical
        for canonical, glyphs in _HOMOGLYPHS.items()
        for glyph in glyphs
    }
)
_NON_LATIN1_LETTER_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\xff]")


def fold_homoglyphs(text: str) -> tuple[str, Alignment]:
    """Replace each character with its canonical lowercase form, preserving offsets."""
    return (
        text.translate(_CANONICAL_CHARS)
        if _NON_LATIN1_LETTER_PATTERN.search(text)
        else text.lower()
    ), Alignment()


_LETTER = r"[^\W\d_]"
_UNIT = f"(?:{'|'.join(_DIGIT_NAMES[0].split()[1:])})"
_TWO_DIGITS = f"(?:{'|'.join(_TENS)})(?:[ -]{_UNIT})?|{'|'.join(_TEENS)}"
_THREE_DIGITS = f"{_UNIT}[ -]hundred(?:(?: and)?[ -](?:{_TWO_DIGITS}|{_UNIT}))?"
_REPEATED_DIGIT = f"(?:{'|'.join(_REPEAT_COUNTS)})[ -](?:{_UNIT}|zero|oh)"
_NUMERAL = rf"(?<!{_LETTER})(?:{_THREE_DIGITS}|{_TWO_DIGITS}|{_REPEATED_DIGIT}|oh|{'|'.join(_WORD_TO_DIGIT)})(?!{_LETTER})"
_GAP = r"(?P<gap>[ ().\[\]-]{0,3}(?:dot[ ()\[\]]{1,3})?)"
_NUMBER_BEFORE = re.compile(rf"(?:(?P<figure>[0-9])|\+|{_NUMERAL}){_GAP}\Z")
_NUMBER_AFTER = re.compile(rf"{_GAP}(?:(?P<figure>[0-9])|{_NUMERAL})")
_MAX_NEIGHBOUR_LENGTH = 24


def _replace_spelled_number(match: re.Match) -> str:
    return (
        _words_to_digits(match["name"])
        if match["space"] or _has_adjacent_number(match)
        else match[0]
    )


def _words_to_digits(phrase: str) -> str:
    first, *rest = phrase.replace("-", " ").split()
    if first in _REPEAT_COUNTS:
        return str(_WORD_TO_VALUE[rest[0]]) * _REPEAT_COUNTS[first]
    return str(
        _WORD_TO_VALUE[first] * (100 if "hundred" in rest else 1)
        + sum(_WORD_TO_VALUE.get(word, 0) for word in rest)
    )


def _has_adjacent_number(match: re.Match) -> bool:
    before = _NUMBER_BEFORE.search(
        match.string, max(match.start() - _MAX_NEIGHBOUR_LENGTH, 0), match.start()
    )
    after = _NUMBER_AFTER.match(match.string, match.end())
    if before and after:
        return True
    # Treat a single number word next to digits, as in "555 0100 one day", as ordinary prose.
    neighbour = before or after
    return neighbour is not None and not (
        neighbour["figure"] and neighbour["gap"] in (" ", ". ")
    )


decode_escapes = make_regex_transducer(
    r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&(?:commat|period|plus|nbsp);|%(?:40|2[BbEe])",
    lambda match: html.unescape(unquote(match[0])),
    cues="&%",
)
# Uppercase AT and DOT in lowercase text. An unspaced AT requires a later DOT, since random tokens can contain either.
decode_uppercase_symbols = make_regex_transducer(
    r"(?<=[a-z0-9])(?: AT (?=[a-z0-9-]{1,63}\.[a-z])|AT(?=[a-z0-9.-]{1,255}DOT[a-z])|DOT(?=[a-z0-9]))",
    lambda match: _WORD_TO_SYMBOL[match[0].strip().lower()],
    cues=(" AT ", "DOT"),
)
remove_invisible_chars = make_regex_transducer(
    f"{_ZERO_WIDTH_SPACE}+", lambda match: "", cues=_ZERO_WIDTH_SPACE
)
collapse_spaced_chars = make_regex_transducer(
    " ",
    lambda match: "",
    cues=(" @ ", " . "),
    within=r"(?<!\w)(?:[a-z0-9_%+-] ){1,64}+[.@] (?:[a-z0-9._%+@-] ){3,}[a-z0-9](?!\w)",
)
decode_bare_separators = make_regex_transducer(
    r" (?<=[a-z0-9] )(dash|hyphen|underscore) (?=[a-z0-9])",
    lambda match: _WORD_TO_SYMBOL[match[1]],
    cues=(" dash ", " hyphen ", " underscore "),
)
# Only applies before a possible country code.
decode_plus = make_regex_transducer(
    rf"(?:plus(?<!\wplus) ?|\+ )(?=[0-9]{{1,3}}[ (.-]|{_NUMERAL})",
    lambda match: "+",
    cues=("plus", "+ "),
)
decode_spelled_digits = make_regex_transducer(
    rf"(?P<name>{_NUMERAL})(?P<space> (?={_NUMERAL}))?", _replace_spelled_number
)
decode_bracketed_symbols = make_regex_transducer(
    rf" {{0,3}}[\[({{<] ?({'|'.join(map(re.escape, _WORD_TO_SYMBOL))}) ?[\])}}>] {{0,3}}",
    lambda match: _WORD_TO_SYMBOL[match[1]],
    cues="[({<",
)
# The word "at" is common in prose, so decode it only if the following domain also has an obfuscated dot.
decode_bare_at = make_regex_transducer(
    r"[ _-]at[ _-](?!(?:a|the|this|that) )(?=[a-z0-9.-]{1,255}(?:[ _-]dot[ _-]| {0,3}[\[({<] ?(?:dot|\.)))"
    r"| {1,3}@ {1,3}",
    lambda match: "@",
    cues=("dot", ".]", ".)", ".}", ".>", " @ "),
)
# After a "mail:" or "contact:" label, decode "at" even if the domain is not obfuscated.
decode_labelled_at = make_regex_transducer(
    " at ",
    lambda match: "@",
    cues=("mail:", "contact:"),
    within=r"(?:mail|contact): ?[a-z0-9._%+-]{1,64}+ at [a-z0-9-]{1,63}+\.[a-z]",
)
decode_bare_dot = make_regex_transducer(
    r"(?<=[a-z0-9])(?:[ _-]dot[ _-]| \. )(?=[a-z0-9])",
    lambda match: ".",
    cues=("dot", " . "),
)
# For numeric identifiers only. Applies to tokens with a digit and no other letters, IP octets and country codes.
decode_lookalike_digits = make_regex_transducer(
    f"[{''.join(_LETTER_TO_DIGIT)}]",
    lambda match: _LETTER_TO_DIGIT[match[0]],
    cues="0123456789",
    within=r"\b(?:[oli]*+[0-9][0-9oli]*+|(?<=[0-9]\.)[ol]{1,3}(?:\.[ol]{1,3}){0,2}|(?<=\+)[li])\b",
)

DEFAULT_TRANSDUCERS = (
    decode_escapes,
    decode_uppercase_symbols,
    fold_homoglyphs,
    remove_invisible_chars,
    collapse_spaced_chars,
    decode_bare_separators,
    decode_plus,
    decode_spelled_digits,
    decode_bare_at,
    decode_labelled_at,
    decode_bracketed_symbols,
    decode_bare_dot,
)


def normalise(
    text: str, transducers: Sequence[Transducer] = DEFAULT_TRANSDUCERS
) -> NormalisedText:
    """Apply the transducers in order and return the resulting text with its alignments."""
    alignments = []
    for transduce in transducers:
        text, alignment = transduce(text)
        if alignment.starts:
            alignments.append(alignment)
    return NormalisedText(text, alignments)
