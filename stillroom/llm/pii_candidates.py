"""PII candidate generation: strict patterns, high-recall patterns, and span feature extraction.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "secret", "national_id", "iban", "birth_date")
CONTEXT_CHARACTERS = 40


class Span(NamedTuple):
    """A PII kind and its half-open range of code points, ``[start, end)``."""

    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A regex for one PII kind. ``gate`` is an RE2 prefilter: texts that don't match it are skipped.

    The span is the named group ``value`` if the regex defines one, otherwise the whole match.
    """

    kind: str
    gate: str
    regex: re.Pattern
    is_valid: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[Span]:
        group = self.regex.groupindex.get("value", 0)
        return (
            Span(self.kind, *match.span(group)) for match in self.regex.finditer(text)
        )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid (ISO 13616)."""
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in value[4:] + value[:4]
                if character != " "
            )
        )
        % 97
    )


def _is_card(value: str) -> bool:
    return 13 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in re.findall("[0-9]+", value))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ssn(value: str) -> bool:
    return bool(
        re.fullmatch(
            r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", extract_digits(value)
        )
    )


_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_ADJACENT_EMAIL = re.compile(_EMAIL)


class _EmailPattern(Pattern):
    """Attempts a match only at the start of a run of address characters, or right after the previous match."""

    def spans(self, text: str) -> Iterator[Span]:
        position = 0
        while match := _ADJACENT_EMAIL.match(text, position) or self.regex.search(
            text, position
        ):
            yield Span(self.kind, *match.span())
            position = match.end()


def _compile_ascii(regex: str) -> re.Pattern:
    return re.compile(regex, re.ASCII)


# Matches that pass validation are always treated as PII and bypass the model.
STRICT_PATTERNS = (
    _EmailPattern("email", "@", _compile_ascii(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")),
    Pattern(
        "ip", r"\d\.\d+\.\d", _compile_ascii(r"\d(?<!\d\d)\d*+(?:\.\d++){3}"), _is_ipv4
    ),
    Pattern("card", r"\d([ -]?\d){12}", _compile_ascii(r"\d(?:[ -]?\d)++"), _is_card),
    Pattern("phone", r"\+\d", _compile_ascii(r"\+\d[ ().\d-]+\d"), _is_phone),
)

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_SECRET_NAME = "pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|private)[_ -]?key|credentials?"
_KEY_PREFIX = (
    "AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ"
)
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_DATE = (
    rf"\d{{1,4}}[./-]\d\d?[./-]\d{{2,4}}|\d\d? {_MONTH} \d{{4}}|{_MONTH} \d\d?, \d{{4}}"
)
_DIGIT_SEQUENCE = r"\d([ ()./-]{0,2}\d){6}"

# High-recall patterns with many false positives and overlaps. Here ``is_valid`` is a model feature, not a filter.
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        r"(?i)[\[({]at[\])}]| dot |[\[({]dot| @ ",
        _compile_ascii(
            rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[a-z\d-]{{1,63}}+(?:{_DOT}[a-z\d-]{{2,63}}+){{1,4}}"
        ),
    ),
    Pattern(
        "ip",
        r"\d\[\.\]\d",
        _compile_ascii(r"\b\d{1,3}(?:(?:\[\.\]|\.)\d{1,3}){3}\b"),
        _is_ipv4,
    ),
    Pattern(
        "ip",
        r":[[:xdigit:]]*:",
        _compile_ascii(r"(?i)(?<![\w:])[\da-f]{1,4}(?::[\da-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
    ),
    Pattern(
        "card",
        _DIGIT_SEQUENCE,
        _compile_ascii(r"\d(?<!\w\d)(?:[ ./-]{0,2}\d){12,18}\b"),
        _is_card,
    ),
    Pattern(
        "phone",
        _DIGIT_SEQUENCE,
        _compile_ascii(r"[+(\d](?<![\w+(].)\d(?:[ ()./-]{0,2}\d){5,14}\b"),
        _is_phone,
    ),
    Pattern(
        "national_id",
        _DIGIT_SEQUENCE,
        _compile_ascii(r"\d(?<!\w\d)\d\d[ -]?\d\d[ -]?\d{4}\b"),
        _is_ssn,
    ),
    Pattern(
        "iban",
        r"\b[A-Z]{2}\d\d",
        _compile_ascii(r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"),
        lambda value: iban_remainder(value) == 1,
    ),
    Pattern("birth_date", _DATE, _compile_ascii(rf"\b(?:{_DATE})\b")),
    Pattern(
        "secret",
        rf"\b({_KEY_PREFIX})",
        _compile_ascii(rf"\b(?:{_KEY_PREFIX})[\w-]{{8,}}+(?:\.[\w-]{{8,}}+)*+"),
    ),
    Pattern(
        "secret",
        rf"(?i)({_SECRET_NAME})[\"']? *[:=]",
        _compile_ascii(
            rf"(?i)(?:{_SECRET_NAME})[\"']? {{0,3}}[:=] {{0,3}}[\"']?(?P<value>[^\s\"',;]{{4,}}+)"
        ),
    ),
    Pattern(
        "secret",
        "://[^ ]*:[^ ]*@",
        _compile_ascii(r"://[^\s:/@]{1,64}+:(?P<value>[^\s:/@]{1,128}+)@"),
    ),
    Pattern(
        "secret",
        r"\d[\w+/-]{11}|[\w+/-]{11}\d",
        _compile_ascii(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{24,}+={0,2}"),
    ),
    Pattern(
        "secret",
        "PRIVATE KEY-----",
        _compile_ascii(
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
        ),
    ),
)

# Keywords that indicate a PII kind, or a non-PII value, when they appear shortly before a span.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "secret": (
        "password",
        "secret",
        "token",
        "key",
        "bearer",
        "authorization",
        "passwort",
        "contraseña",
    ),
    "national_id": ("ssn", "social security", "tax id", "national id"),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "dob",
        "birthday",
        "geboren",
        "né le",
        "nacimiento",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "tracking",
        "ref",
        "ticket",
        "part",
        "total",
        "build",
    ),
    *(
        "commit",
        "sha256",
        "md5",
        "checksum",
        "uuid",
        "mac",
        "published",
        "updated",
        "released",
        "population",
    ),
)


def _compile_keywords(keywords: tuple[str, ...]) -> re.Pattern:
    return re.compile(rf"(?<![^\W_])(?:{'|'.join(keywords)})(?![^\W_])", re.IGNORECASE)


_CONTEXT_PATTERNS = {
    kind: _compile_keywords(keywords) for kind, keywords in CONTEXT_KEYWORDS.items()
}
_NON_PII_PATTERN = _compile_keywords(NON_PII_KEYWORDS)
_PLACEHOLDER = re.compile(
    r"(?i)x{4}|\*{3}|\.{3}|your|changeme|redacted|^[$<{%]|\w[(\[]|^(none|null|true|false)$"
)
_COMMON_DOMAIN = re.compile(r"(?i)\b(com|org|net|edu|gov|io|info|de|fr|es|uk)$")


def extract_span_features(text: str, span: Span, pattern_index: int) -> list[float]:
    """Return a feature vector describing the span's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    token_lengths = [len(token) for token in re.findall(r"[^\W_]+", value)] or [0]
    character_counts = Counter(value)

    def character_fraction(predicate: Callable[[str], bool]) -> float:
        return sum(
            count
            for character, count in character_counts.items()
            if predicate(character)
        ) / len(value)

    def keyword_proximity(regex: re.Pattern) -> int:
        return max(
            (
                CONTEXT_CHARACTERS - len(left_context) + match.end()
                for match in regex.finditer(left_context)
            ),
            default=0,
        )

    pii_proximity = keyword_proximity(_CONTEXT_PATTERNS[span.kind])
    non_pii_proximity = keyword_proximity(_NON_PII_PATTERN)
    return [
        *(index == pattern_index for index in range(len(CANDIDATE_PATTERNS))),
        CANDIDATE_PATTERNS[pattern_index].is_valid(value),
        *(
            len(value),
            len(extract_digits(value)),
            len(token_lengths),
            token_lengths[0],
            token_lengths[-1],
            max(token_lengths),
        ),
        *map(
            character_fraction,
            (str.isdigit, str.isupper, str.islower, "0123456789abcdef".__contains__),
        ),
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in character_counts.values()
        ),
        *(character_counts[separator] for separator in " .-/([:"),
        value[0] in "+0",
        bool(_PLACEHOLDER.search(value)),
        bool(_COMMON_DOMAIN.search(value[-6:])),
        *(pii_proximity, non_pii_proximity, pii_proximity - non_pii_proximity),
        bool(re.search(r"[:=] ?[\"']?$", left_context)),
        bool(re.search(r"\d[ .,:/)-]{0,2}$", left_context))
        or bool(re.match(r"[ .,:/-]?\d", right_context)),
    ]
