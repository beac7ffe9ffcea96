"""Synthetic annotated sentences for training a span model when no annotated corpus is available.

Each sentence is filler text around one value: either PII or a non-PII look-alike. All values are randomly generated.
"""

import random
import re
import string
from collections.abc import Iterator

from stillroom.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Template syntax: "<9:4>" expands to four characters from alphabet "9", and "<a:3-8>" to three to eight from "a".
_ALPHABETS = {
    "9": string.digits,
    "2": "2345678",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "b": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#&_",
}
_DATE_TEMPLATES = (
    "19<9:2>-0<2:1>-1<9:1>",
    "1<9:1>/0<2:1>/19<9:2>",
    "<2:1>.<2:1>.200<9:1>",
    "<2:1> May 19<9:2>",
    "June <2:1>, 19<9:2>",
)

# Values identifiable as PII from their format alone.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "<a:3-9> [at] <a:4-9> [dot] com",
        "<a:3-9>(at)<a:4-9>.org",
        "<a:2-6>.<a:3-8> at <a:4-9> dot net",
    ),
    "ip": (
        "2001:<h:3-4>:<h:4>::<h:2-4>",
        ":".join(["<h:3-4>"] * 8),
        "1<9:2>[.]<2:2>[.]<9:1>[.]1<9:2>",
    ),
    "card": (
        "4<9:3>.<9:4>.<9:4>.<9:4>",
        "5<9:3>/<9:4>/<9:4>/<9:4>",
        "4<9:3>  <9:4>  <9:4>  <9:4>",
    ),
    "phone": (
        "(<2:3>) <2:3>-<9:4>",
        "<2:3>-<2:3>-<9:4>",
        "<2:3>.<2:3>.<9:4>",
        "0<2:1> <9:2> <9:2> <9:2> <9:2>",
    ),
    "secret": (
        "AKIA<A:16>",
        "ghp_<b:36>",
        "sk-<b:32-48>",
        "xoxb-<9:11>-<b:24>",
        "AIza<b:35>",
        "eyJ<b:17>.<b:40>.<b:43>",
    ),
    "national_id": ("1<9:2>-<2:2>-<2:4>", "4<9:2>-<2:2>-<2:4>"),
    "iban": (
        "DE00 <9:4> <9:4> <9:4> <9:4> <9:2>",
        "FR00<9:23>",
        "GB00<A:4><9:14>",
        "ES00 <9:4> <9:4> <9:4> <9:4> <9:4>",
    ),
}
# Values labelled as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ("<9:4> <9:4> <9:4> <9:4>", "<9:16>"),
    "phone": ("<9:10>", "<2:3>-<9:4>", "0<9:2-4> <9:6-8>", "<9:3> <9:3> <9:3-4>"),
    "secret": ("<h:32>", "<h:40>", "<h:64>", "<b:24-60>"),
    "national_id": ("2<2:8>", "3<9:2> <2:2> <2:4>"),
    "birth_date": _DATE_TEMPLATES,
}
_NON_PII_TEMPLATES = (
    *(
        "<9:7-19>",
        "978-<9:1>-<9:4>-<9:4>-<9:1>",
        "19<9:2>-20<9:2>",
        "<9:1-3>.<9:3>.<9:3>",
        "<9:1-2>.<9:6-15>",
    ),
    *(
        "<9:1-3> <9:1-3> <9:1-3> <9:1-3> <9:1-3>",
        "<9:1-2>.<9:1-2>.<9:2-4>",
        "<9:3>.<9:1-3>.<9:1-3>.<9:1-3>.<9:1>",
    ),
    *(
        "1<9:1>:3<9:1>:0<9:1>",
        ":".join(["<h:2>"] * 6),
        "<h:8>-<h:4>-<h:4>-<h:4>-<h:12>",
        "XK<9:2><A:8-20>",
    ),
    *(
        "<a:3-8>/<a:4-9>/<a:4-9>_<9:1-4>/<a:8-12>",
        "<a:6-9>-<a:6-9>-<a:6-9>-20<9:2>",
        "sk-<a:8-12>",
        "ASIAN-<a:7-9>",
    ),
    *(
        "<a:3-7> at the dot <a:5-9>",
        "<a:3-8> @ <9:1-2>.<9:2>",
        "AKIA" + "X" * 16,
        "ghp_" + "x" * 36,
        *_DATE_TEMPLATES,
    ),
)
# (prefix, suffix) pairs that surround a secret, followed by the secret and non-secret values that fill them.
_SECRET_CONTEXTS = (
    *(
        ("password=", ""),
        ("Password: ", ""),
        ('token = "', '"'),
        ('"api_key": "', '",'),
        ("secret: '", "'"),
    ),
    *(("DB_PASSWD=", ";"), ("postgres://admin:", "@db.invalid/main")),
)
_SECRET_TEMPLATES = ("<p:8-20>", "<h:12-64>", "<b:12-48>", "<a:4-9><9:2-4>")
_NON_SECRET_TEMPLATES = (
    "********",
    "xxxxxxxx",
    "changeme",
    "None",
    "${<a:4-9>}",
    "your_<a:3-8>",
    "get_<a:3-8>()",
    "<a:4-9>",
)
_PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN {0}-----\n<b:64>\n<b:64>\n<b:20-64>\n-----END {0}-----".format(
        "PRIVATE KEY"
    )
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic sentences, each paired with its PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        prefix, value, suffix, kind = _generate_phrase(rng)
        prefix = f"{_generate_filler(rng)} {prefix}".lstrip()
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        yield f"{prefix}{value}{suffix}{rng.choice([' ', ' ', '\n', ', '])}{_generate_filler(rng)}", spans


def _generate_phrase(rng: random.Random) -> tuple[str, str, str, str | None]:
    """Return a random (prefix, value, suffix, kind) tuple, where kind is None for non-PII values."""

    def sample_keyword_prefix(keywords: tuple[str, ...], probability: float) -> str:
        keyword = rng.choice([str.lower, str.capitalize, str.upper])(
            rng.choice(keywords)
        )
        return (
            keyword + rng.choice([" ", ": ", " is ", " number ", " me on ", " no. "])
            if rng.random() < probability
            else ""
        )

    scenario = rng.choices(
        ["evident", "cued", "uncued", "harmless", "setting", "block"],
        [25, 18, 18, 22, 16, 1],
    )[0]
    if scenario == "evident":
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        return (
            sample_keyword_prefix(CONTEXT_KEYWORDS[kind], 0.4),
            _with_check_digits(_fill_template(_UNAMBIGUOUS_TEMPLATES[kind], rng), kind),
            "",
            kind,
        )
    if scenario in ("cued", "uncued"):
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(_AMBIGUOUS_TEMPLATES[kind], rng)
        return (
            (sample_keyword_prefix(CONTEXT_KEYWORDS[kind], 1), value, "", kind)
            if scenario == "cued"
            else (sample_keyword_prefix(NON_PII_KEYWORDS, 0.5), value, "", None)
        )
    if scenario == "setting":
        (prefix, suffix), is_secret = rng.choice(_SECRET_CONTEXTS), rng.random() < 0.6
        return (
            prefix,
            _fill_template(
                _SECRET_TEMPLATES if is_secret else _NON_SECRET_TEMPLATES, rng
            ),
            suffix,
            "secret" if is_secret else None,
        )
    if scenario == "block":
        return "", _fill_template((_PRIVATE_KEY_TEMPLATE,), rng), "", "secret"
    return (
        sample_keyword_prefix(NON_PII_KEYWORDS, 0.4),
        _fill_template(_NON_PII_TEMPLATES, rng),
        "",
        None,
    )


def _fill_template(templates: tuple[str, ...], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return re.sub(r"<(\w):(\d+)(?:-(\d+))?>", expand_placeholder, rng.choice(templates))


def _generate_filler(rng: random.Random) -> str:
    return " ".join(
        _fill_template(("<a:1-4>", "<a:3-9>", "<a:3-9>.", "<a:3-9>,"), rng)
        for _ in range(rng.randint(0, 6))
    )


def _with_check_digits(value: str, kind: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )
