"""PII span detection: rule-based matching, candidate generation and feature extraction.

Every pattern runs in linear time, and none matches across a line feed.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

# Prefilter: a line that does not match this pattern has no rule-based matches or candidates.
TRIGGER = r"[0-9@]|[\[(][aA][tT][\])]"

_CONTEXT_CHARS = 40
_MAX_NUMBER_GROUPS = 6


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) << (position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


# Formats that are always redacted. (*SKIP) avoids retrying inside a run of characters that cannot match.
_DETERMINISTIC_RULES = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        lambda value: 16 <= len(digits := _extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
_AT = r" ?@ ?| ?[\[(]at[\])] ?"
_DOT = r"\.| ?[\[(]dot[\])] ?"
# High-recall patterns whose matches must be confirmed by the model.
_CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}(?:{_AT})(?:[\w-]{{1,63}}(?:{_DOT})){{1,8}}\w+",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ("ssn", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"),
    ("secret", r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20,}"),
)
_COMPILED_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]
_NUMBER_GROUP = re.compile(r"\+?(?:\([0-9]{1,5}\)[0-9]*|[0-9]+)(?:[.-][0-9]+){0,5}")
_TRIGGER = re.compile(TRIGGER)
_DATE = re.compile(
    r"(?:19|20)\d\d[.-][01]\d[.-][0-3]\d(?!\d)|[0-3]\d[.-][0-3]\d[.-](?:19|20)\d\d",
    re.ASCII,
)
_VALIDATORS = {
    "ip": _is_ip,
    "card": lambda value: passes_luhn(_extract_digits(value)),
    "iban": lambda value: iban_remainder(value) == 1,
    "ssn": lambda value: "000" < value[:3] < "900" and value[:3] != "666",
}

# Context keywords for each PII kind, in English, French, German and Spanish.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "address", "host", "server", "client", "adresse", "servidor"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "payment",
        "carte",
        "kreditkarte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    "iban": ("iban", "account", "transfer", "compte", "konto", "cuenta"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "secret": (
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "commit",
    "checksum",
    "sha256",
    "md5",
    "serial",
    "sku",
    "total",
    "price",
    "date",
    "page",
    "tracking",
    "facture",
    "rechnung",
    "pedido",
)


def _compile_keyword_pattern(keywords: tuple[str, ...]) -> re.Pattern:
    return re.compile(rf"(?<![^\W_])(?:{'|'.join(keywords)})(?![^\W_])")


_CUE_PATTERNS = {
    kind: _compile_keyword_pattern(keywords) for kind, keywords in CUES.items()
}
_NON_PII_PATTERN = _compile_keyword_pattern(NON_PII_CUES)


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that matches `TRIGGER`."""
    end = 0
    while match := _TRIGGER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def certain_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield a line's leftmost non-overlapping rule matches per kind. Matches that fail validation are not retried."""
    for kind, (pattern, is_valid) in _DETERMINISTIC_RULES.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text, start, end)
            if is_valid(match[0])
        )


def candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield all candidate PII spans in a line. Candidates may overlap.

    Any short sequence of digit groups separated by single spaces may be a phone or card number, so a
    number is detected even when it is adjacent to another.
    """
    for kind, pattern in _COMPILED_CANDIDATE_PATTERNS:
        yield from (
            Span(kind, *match.span()) for match in pattern.finditer(text, start, end)
        )
    recent_groups, last_end = [], start
    for group in _NUMBER_GROUP.finditer(text, start, end):
        is_adjacent = group.start() == last_end + 1 and text[last_end] == " "
        recent_groups = [
            (group.start(), len(_extract_digits(group[0]))),
            *(recent_groups[: _MAX_NUMBER_GROUPS - 1] if is_adjacent else []),
        ]
        n_digits, last_end = 0, group.end()
        for group_start, n_group_digits in recent_groups:
            n_digits += n_group_digits
            if 7 <= n_digits <= 15:
                yield Span("phone", group_start, last_end)
            if 13 <= n_digits <= 19:
                yield Span("card", group_start, last_end)


def _distance_to_cue(cue_pattern: re.Pattern, left_context: str) -> int:
    return min(
        (
            len(left_context) - match.end()
            for match in cue_pattern.finditer(left_context)
        ),
        default=_CONTEXT_CHARS,
    )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return the format and context features of a candidate span."""
    value = text[span.start : span.end]
    right_context = text[span.end : span.end + 2]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    groups = re.findall("[0-9]+", value) or [""]
    pii_cue_distance = _distance_to_cue(_CUE_PATTERNS[span.kind], left_context)
    non_pii_cue_distance = _distance_to_cue(_NON_PII_PATTERN, left_context)
    format_features = [
        *(span.kind == kind for kind in KINDS),
        _VALIDATORS.get(span.kind, bool)(value),
        len(value),
        sum(map(len, groups)),
        len(groups),
        *(
            len(group)
            for group in (
                groups[0],
                groups[-1],
                min(groups, key=len),
                max(groups, key=len),
            )
        ),
        int(groups[0][:1] or -1),
        *map(value.count, "+(.- :/"),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.isalpha, value)) / len(value),
        bool(_DATE.search(value)),
    ]
    context_features = [
        left_context[-1:].isalnum() or right_context[:1].isalnum(),
        left_context[-2:-1].isdigit() or left_context.endswith(") "),
        right_context[1:].isdigit() or right_context == " (",
        left_context.endswith(("'", '"')),
        pii_cue_distance,
        non_pii_cue_distance,
        pii_cue_distance < non_pii_cue_distance,
    ]
    return format_features + context_features
