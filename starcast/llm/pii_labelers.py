"""Candidate PII span extraction and the labeling functions that vote on the candidates.

Every pattern runs in time linear in the line length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

# Kinds with a format that can be validated are listed first.
HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*HIGH_CONFIDENCE_KINDS, "national_id", "secret", "name")

YES, ABSTAIN, NO = 1, 0, -1

# Gazetteers: common given names, words that indicate a place or organisation, common e-mail TLDs,
# and well-known card issuer and API key prefixes.
GIVEN_NAMES = frozenset(
    """ahmed alice ana andrea andrew anna antonio barbara camille carlos carmen charles chen daniel
    david elena elizabeth emily emma fatima george hans helen isabel ivan james jane jean jennifer
    jessica john jorge jose josé joseph juan julia karen klaus laura linda lisa lucas luis maria
    maría marie mark mary matthew michael miguel mohammed nicolas olga patricia paul pedro peter
    pierre priya richard robert sarah sophie stefan susan thomas ursula wei william yuki""".split()
)
PUBLIC_ENTITY_WORDS = frozenset(
    """airport avenue bank bridge church college commons company corporation foundation hospital
    hotel institute library licence license museum park school station street university""".split()
)
EMAIL_TLDS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")
CARD_PREFIXES = (
    "30",
    "34",
    "36",
    "37",
    "38",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "65",
)
API_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Keywords that typically precede each kind of PII, and those that precede a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": {"contact", "correo", "courriel", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "server"},
    "card": {"amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa"},
    "phone": {
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    },
    "national_id": {"security", "social", "ssn", "taxpayer"},
    "secret": {"key", "passwd", "password", "passwort", "pwd", "secret", "token"},
    "name": {
        "dear",
        "dr",
        "frau",
        "herr",
        "madame",
        "monsieur",
        "mr",
        "mrs",
        "ms",
        "name",
        "señor",
    },
}
NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "build checksum commit invoice isbn md5 order page serial sha sha256 sku version".split()
)

_CONTEXT_CHARS = 40
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W_]+")

_NUMBER = re.compile(r"\(?[0-9]++(?:(?:[ .-]|\) ?| ?\()[0-9]++)*")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)+"
)
_SECRET_TOKEN = re.compile(
    r"(?:(?<=[=:])|(?<=[=:] ))[\w+-]{8,}|(?<![\w-])[\w-]{20,}", re.ASCII
)
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_NAME = re.compile(rf"\b(?=({_CAPITALISED} {_CAPITALISED})\b)")
_STANDARD_FORMATS = {
    "email": re.compile(r".+(?:@|[\[(]at[\])]).+"),
    "ip": re.compile(r"[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3}"),
    "phone": re.compile(
        r"\+.+|\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?: [0-9]{2,8})+"
    ),
    "national_id": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "secret": re.compile(r"A[A-Z0-9]{19}|[a-z_]{2,8}[_-](?=.*[0-9])[A-Za-z0-9]{20,}"),
}
_DATE_OR_AMOUNT = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}.*|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}|[12][0-9]{3}-[12][0-9]{3}"
    r"|[0-9]+\.[0-9]+|[1-9][0-9]{0,2}(?:[ .][0-9]{3})+"
)

# Every line that contains a candidate matches this pattern, so all other lines can be skipped.
LINE_PREFILTER_PATTERN = (
    rf"[0-9@]|[A-Z]{{2}}|[\[(]at[\])]|{_CAPITALISED} {_CAPITALISED}"
)


@dataclass(frozen=True)
class Candidate:
    """A candidate span and up to three preceding words. ``certain`` spans are always reported."""

    kind: str
    start: int
    end: int
    certain: bool
    text: str
    words_before: tuple[str, ...]
    is_embedded: bool

    @classmethod
    def at(
        cls, line: str, kind: str, start: int, end: int, certain: bool
    ) -> "Candidate":
        """Build a candidate from ``line[start:end]`` and its surrounding context."""
        before = line[max(start - _CONTEXT_CHARS, 0) : start]
        after = line[end : end + 1]
        is_embedded = any(
            char.isalnum() or char in ("/", "_") for char in (before[-1:], after)
        )
        words = tuple(_WORD.findall(before.lower())[-3:])
        return cls(kind, start, end, certain, line[start:end], words, is_embedded)


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def find_high_confidence_spans(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield each high-confidence kind's leftmost non-overlapping matches that pass validation."""
    last_email_end = 0
    for domain in _DOMAIN.finditer(line):
        start = max(last_email_end, line.rfind("@", 0, domain.start()) + 1)
        start += len(line[start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield "email", start, (last_email_end := domain.end())
    if _DIGIT.search(line):
        for match in _IP.finditer(line):
            if all(map(_is_octet, match[0].split("."))):
                yield "ip", *match.span()
        for match in _CARD.finditer(line):
            if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                yield "card", *match.span()
        for match in _PHONE.finditer(line):
            if 8 <= len(_extract_digits(match[0])) <= 15:
                yield "phone", *match.span()


def find_ambiguous_spans(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for spans that loosely match a PII format."""
    if "at]" in line or "at)" in line:
        yield from (
            ("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(line)
        )
    for match in _SECRET_TOKEN.finditer(line):
        if _DIGIT.search(match[0]) or (match[0].isupper() and match[0].isalpha()):
            yield "secret", *match.span()
    for match in _NUMBER.finditer(line):
        digits = _extract_digits(match[0])
        if _STANDARD_FORMATS["national_id"].fullmatch(match[0]):
            yield "national_id", *match.span()
        elif 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
        elif 7 <= len(digits) <= 12 and not _IP.search(match[0]):
            yield "phone", *match.span()
    yield from (("name", *match.span(1)) for match in _NAME.finditer(line))


def find_candidates(line: str) -> Iterator[Candidate]:
    """Yield a line's high-confidence spans, then the ambiguous spans that do not overlap them."""
    covered_mask = bytearray(len(line))
    for kind, start, end in find_high_confidence_spans(line):
        covered_mask[start:end] = b"\1" * (end - start)
        yield Candidate.at(line, kind, start, end, True)
    for kind, start, end in find_ambiguous_spans(line):
        if covered_mask.find(1, start, end) < 0:
            yield Candidate.at(line, kind, start, end, False)


def usual_form(span: Candidate) -> int:
    """Regex labeler: vote YES for a standard format, NO for a date or amount matched as a phone."""
    if span.kind == "phone" and _DATE_OR_AMOUNT.fullmatch(span.text):
        return NO
    pattern = _STANDARD_FORMATS.get(span.kind)
    return YES if pattern and pattern.fullmatch(span.text) else ABSTAIN


def validated(span: Candidate) -> int:
    """Regex labeler: vote YES for a span that passed high-confidence validation."""
    return YES if span.certain else ABSTAIN


def listed_part(span: Candidate) -> int:
    """Gazetteer labeler: vote YES for a known given name, e-mail TLD, card or API key prefix.

    A card number with an unknown issuer prefix gets a NO.
    """
    if span.kind == "name":
        return YES if span.text.split()[0].lower() in GIVEN_NAMES else ABSTAIN
    if span.kind == "email":
        return YES if span.text.lower().endswith(EMAIL_TLDS) else ABSTAIN
    if span.kind == "card":
        return YES if span.text.startswith(CARD_PREFIXES) else NO
    return YES if span.text.startswith(API_KEY_PREFIXES) else ABSTAIN


def public_name(span: Candidate) -> int:
    """Gazetteer labeler: vote NO for the name of a place or organisation."""
    return (
        NO if PUBLIC_ENTITY_WORDS.intersection(span.text.lower().split()) else ABSTAIN
    )


def announced(span: Candidate) -> int:
    """Context labeler: vote YES or NO based on the nearest preceding context keyword."""
    window_size = 2 if span.kind == "name" else 3
    for word in reversed(span.words_before[-window_size:]):
        if word in CONTEXT_KEYWORDS[span.kind]:
            return YES
        if word in NEGATIVE_CONTEXT_KEYWORDS:
            return NO
    return ABSTAIN


def embedded(span: Candidate) -> int:
    """Context labeler: vote NO for a span that is part of a longer token or a path."""
    return NO if span.is_embedded else ABSTAIN


LABELERS = (usual_form, validated, listed_part, public_name, announced, embedded)
