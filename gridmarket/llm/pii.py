"""Detect and mask PII using regex matching, checksum validation and context-word scoring.

The ``BASE_KINDS`` are reported whenever their pattern matches and validation passes. The other
kinds are more prone to false positives and are reported only if their score reaches a threshold.
Every pattern is written to run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from gridmarket.llm.batches import map_values, to_utf8_bytes

BASE_KINDS = ("email", "ip", "card", "phone")

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.35

# Words suggesting that a nearby number identifies a product or transaction rather than a person.
NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part serial sku tracking version".split()
)

_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,score:double>>"
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_PREFILTER_PATTERN = re.compile(r"[0-9@:]")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_IBAN_PATTERN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


class Recogniser(NamedTuple):
    """The candidate finder, validator, base score and score-boosting words for one kind of PII."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context: str


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the length and mod-97 check digits of an IBAN (ISO 7064)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(found: str) -> str:
    return re.sub(r"[^0-9]+", "", found)


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_likely_secret(found: str) -> bool:
    return len(set(found)) >= 10 and 0 < len(_extract_digits(found)) < len(found)


def _make_regex_finder(pattern: str) -> CandidateFinder:
    """Build a finder for leftmost non-overlapping matches, or their capture group if present."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each @.

    Trying every start position in a long word would take quadratic time.
    """
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()
        else:
            cursor = domain.start()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN candidate spans.

    A match may extend into the following words, so it is trimmed until its checksum passes.
    """
    for match in _IBAN_PATTERN.finditer(text):
        account = match[0]
        while " " in account and not passes_mod97(account):
            account = account.rpartition(" ")[0]
        yield match.start(), match.start() + len(account)


_IP_CONTEXT_WORDS = "address adresse client host ip login server"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

RECOGNISERS = (
    Recogniser(
        "email", _find_emails, bool, 0.85, "contact correo courriel email kontakt mail"
    ),
    Recogniser(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recogniser(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.7,
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    Recogniser(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban", _find_ibans, passes_mod97, 0.9, "account bank compte cuenta iban konto"
    ),
    Recogniser(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        _make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
        "security social ssn taxpayer",
    ),
    Recogniser(
        "local_number",
        _make_regex_finder(r"[(0-9](?<![\w+].)[ ().0-9-]{8,22}[0-9](?!\w)"),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "secret",
        _make_regex_finder(r"""[=:] ?["']?([A-Za-z0-9+/_-]{20,}+)"""),
        _is_likely_secret,
        0.3,
        "apikey bearer key passwd password secret token",
    ),
)


def scan_text(text: str, threshold: float = 0.5) -> list[Span]:
    """Return the PII spans in a text, sorted by start offset and then by ``RECOGNISERS`` order.

    Spans of different ``BASE_KINDS`` may overlap. A span of any other kind is dropped if it is
    fully covered by matches from earlier recognisers.
    """
    if not _PREFILTER_PATTERN.search(text):
        return []
    spans = []
    covered = bytearray(len(text))
    for recogniser in RECOGNISERS:
        for start, end in recogniser.propose(text):
            if not recogniser.confirm(text[start:end]):
                continue
            score = _score_span(recogniser, text, start, end)
            if recogniser.kind in BASE_KINDS or (
                score >= threshold and 0 in covered[start:end]
            ):
                spans.append(Span(recogniser.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _score_span(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(_WORD_PATTERN.findall(context.lower()))
    context_sign = bool(words.intersection(recogniser.context.split())) - bool(
        words & NON_PII_CONTEXT_WORDS
    )
    return round(
        min(1.0, max(0.0, recogniser.score + CONTEXT_WEIGHT * context_sign)), 2
    )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` (kind, start, end, score) and masked ``text`` per row.

    Texts are scanned in full, with no shuffle. A null or empty text has no spans and is returned
    unchanged. Null ids and duplicate rows pass through, other columns are ignored, and empty input
    gives empty output.
    """

    def scan_and_mask(content: bytes) -> tuple[list[Span], str | None]:
        text = content.decode(errors="replace")
        spans = scan_text(text, threshold)
        return spans, mask_spans(text, spans) if spans else None

    scan_result = map_values(
        scan_and_mask, f"spans {_SPANS_SCHEMA}, masked string", to_utf8_bytes("text")
    )
    return docs.select("doc_id", "text", scan_result.alias("found")).select(
        "doc_id", "found.spans", coalesce("found.masked", "text").alias("text")
    )
