"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords. A small parser then
expands each anchor into a candidate span and validates it. Parsers never rescan text they have already consumed, so the
running time is linear in the length of the text.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.text import make_text_udf

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_OR_COLON = frozenset(string.hexdigits + ":")
_DIGITS = re.compile(r"[0-9]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]++)++", re.IGNORECASE
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_GROUPS = re.compile(
    r"(?<![0-9])(?:[2-6][0-9]{14,15}|[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_COLON_GROUPS = re.compile(r"[0-9A-Fa-f:]++")


class _ParseResult(NamedTuple):
    """The offset at which a parser resumes scanning, and the valid spans it found."""

    resume: int
    spans: Iterable[tuple[int, int]] = ()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match in ``text``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in ``_PARSERS`` order.
    Spans of the same kind never overlap, but spans of different kinds may. A null or empty text has no spans. Rows are
    processed independently, so duplicate rows, null ids and empty input are preserved. An existing ``spans`` column is
    replaced.
    """
    scanner = _Scanner()
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], pa.list_(span_type)
        )

    return docs.withColumn(
        "spans",
        make_text_udf(scan, "array<struct<kind string, start long, end long>>")("text"),
    )


def redact_text(text: Column) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the kind of the first. Nulls and texts without PII are returned unchanged.
    """
    scanner = _Scanner()

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redact(text) for text in texts.to_pylist()], pa.string()
        )

    return F.coalesce(make_text_udf(redact, "string")(text), text)


class _Scanner:
    def __init__(self):
        parsers_by_anchor = defaultdict(list)
        for priority, (kind, anchors, parse) in enumerate(_PARSERS):
            for anchor in {
                variant
                for keyword in anchors
                for variant in (keyword, keyword.upper(), keyword.title())
            }:
                parsers_by_anchor[anchor].append((priority, kind, parse))
        self._anchors = [
            (len(anchor), parsers) for anchor, parsers in parsers_by_anchor.items()
        ]
        self._automaton = ahocorasick.Automaton()
        for anchor_id, anchor in enumerate(parsers_by_anchor):
            self._automaton.add_word(anchor, anchor_id)
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = []
        resume_offsets = defaultdict(int)
        for last_index, anchor_id in self._automaton.iter(text):
            length, parsers = self._anchors[anchor_id]
            anchor_start = last_index + 1 - length
            for priority, kind, parse in parsers:
                if anchor_start >= resume_offsets[kind]:
                    resume_offsets[kind], spans = parse(
                        text, resume_offsets[kind], anchor_start, last_index + 1
                    )
                    matches.extend((start, priority, kind, end) for start, end in spans)
        return [(kind, start, end) for start, _, kind, end in sorted(matches)]

    def redact(self, text: str) -> str | None:
        """Return the redacted text, or None if it has no PII, to avoid sending unchanged text back to the JVM."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def _extend_left(
    text: str, floor: int, start: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    if not 12 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= len(_extract_digits(candidate)) <= 15


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_secret(candidate: str) -> bool:
    return not candidate.rstrip(".!?").isalpha()


def _parse_email(text: str, floor: int, at: int, after: int) -> _ParseResult:
    start = _extend_left(text, floor, at, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, after)
    return (
        _ParseResult(domain.end(), [(start, domain.end())])
        if domain and start < at
        else _ParseResult(after)
    )


def _parse_obfuscated_email(text: str, floor: int, at: int, after: int) -> _ParseResult:
    local_end = at - 1 if text.endswith(" ", floor, at) else at
    start = _extend_left(text, floor, local_end, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, after)
    return (
        _ParseResult(domain.end(), [(start, domain.end())])
        if domain and start < local_end
        else _ParseResult(after)
    )


def _parse_ipv4(text: str, floor: int, at: int, after: int) -> _ParseResult:
    if not (match := _DOTTED_QUAD.match(text, at)):
        return _ParseResult(_DIGITS.match(text, at).end())
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return _ParseResult(
        match.end(),
        (
            [match.span()]
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            else []
        ),
    )


def _parse_ipv6(text: str, floor: int, at: int, after: int) -> _ParseResult:
    start = _extend_left(text, floor, at, _HEX_OR_COLON)
    end = _COLON_GROUPS.match(text, at).end()
    candidate = text[start:end]
    inside_word = (
        text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum()
    )
    if inside_word or len(_extract_digits(candidate)) < 3:
        return _ParseResult(end)
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return _ParseResult(end)
    return _ParseResult(end, [(start, end)])


def _parse_card(text: str, floor: int, at: int, after: int) -> _ParseResult:
    match = _DIGIT_RUN.match(text, at)
    return _ParseResult(match.end(), [match.span()] if _is_card(match[0]) else [])


def _parse_embedded_card(text: str, floor: int, at: int, after: int) -> _ParseResult:
    """Find card numbers embedded in a longer digit sequence that is not itself a valid card number."""
    match = _DIGIT_RUN.match(text, at)
    groups = () if _is_card(match[0]) else _CARD_GROUPS.finditer(text, at, match.end())
    return _ParseResult(
        match.end(), [group.span() for group in groups if _is_card(group[0])]
    )


def _parse_phone(text: str, floor: int, at: int, after: int) -> _ParseResult:
    match = _PHONE.match(text, at)
    return _ParseResult(after, [match.span()] if match and _is_phone(match[0]) else [])


def _parse_embedded_phone(text: str, floor: int, at: int, after: int) -> _ParseResult:
    """Find a phone number followed by other numbers, taking as many whole digit groups as fit in 15 digits."""
    match = _PHONE.match(text, at)
    num_digits, spans = 0, []
    for group in _DIGITS.finditer(text, at, match.end()) if match else ():
        num_digits += len(group[0])
        if num_digits > 15:
            return _ParseResult(after, spans)
        if num_digits >= 9:
            spans = [(at, group.end())]
    return _ParseResult(after)


def _make_regex_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool, *, lead: int | None = None
) -> Callable[..., _ParseResult]:
    """Build a parser for the first capture group. Matching starts after the anchor, or ``lead`` characters before it."""
    compiled = re.compile(pattern)

    def parse(text: str, floor: int, at: int, after: int) -> _ParseResult:
        match = compiled.match(text, after if lead is None else max(floor, at - lead))
        return (
            _ParseResult(match.end(), [match.span(1)] if is_valid(match[1]) else [])
            if match
            else _ParseResult(floor)
        )

    return parse


_NUMBER_LABEL = r"(?i: ?(?:number|nummer|no\.?|nr\.?|#))?[ :=#]{1,3}"
_STREET_SUFFIX = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd)"

# Entries are (kind, anchors, parser). Anchors also match in upper and title case.
_PARSERS = (
    ("email", ["@"], _parse_email),
    ("ip", string.digits, _parse_ipv4),
    ("card", string.digits, _parse_card),
    ("phone", ["+"], _parse_phone),
    ("embedded_card", string.digits, _parse_embedded_card),
    ("embedded_phone", ["+"], _parse_embedded_phone),
    ("spelled_email", ["[at]", "(at)"], _parse_obfuscated_email),
    ("network_address", [":"], _parse_ipv6),
    (
        "street_address",
        string.digits,
        _make_regex_parser(
            rf"\b([0-9]{{1,5}}(?: [A-Z][a-z]{{1,20}}){{1,3}} {_STREET_SUFFIX})\b",
            lead=0,
        ),
    ),
    (
        "local_phone",
        ["tel", "phone", "fax"],
        _make_regex_parser(
            rf"{_NUMBER_LABEL}([0-9(][ ()./0-9-]{{7,20}}[0-9])\b", _is_phone
        ),
    ),
    ("login", ["://"], _make_regex_parser(r"([^\s/@:]{1,256}:[^\s/@]{1,256})@")),
    (
        "iban",
        string.digits,
        _make_regex_parser(
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _is_iban,
            lead=2,
        ),
    ),
    (
        "account",
        ["account", "acct", "konto", "compte", "cuenta"],
        _make_regex_parser(rf"{_NUMBER_LABEL}([0-9][0-9-]{{4,24}}[0-9])\b"),
    ),
    (
        "national_id",
        ["ssn", "social security"],
        _make_regex_parser(
            rf"{_NUMBER_LABEL}((?!000|666|9)[0-9]{{3}}-?(?!00)[0-9]{{2}}-?(?!0000)[0-9]{{4}})\b"
        ),
    ),
    (
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "api-key", "apikey"],
        _make_regex_parser(r"""["']? ?[:=] ?["']?([^\s"',;]{6,}+)""", _is_secret),
    ),
    (
        "access_key",
        ["AKIA", "ghp_"],
        _make_regex_parser(r"\b(AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b", lead=0),
    ),
)
