"""Synthetic labelled sentences for training the PII model when no annotated corpus is available.

All values are randomly generated rather than taken from real people. Each sentence contains PII or a
similar-looking hard negative, with or without a preceding cue word.
"""

import string
from collections.abc import Iterator
from random import Random

from fundmill.llm.pii_spans import (
    CUES,
    NON_PII_CUES,
    KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)

# Template placeholders: # is a digit, % a digit from 2 to 9, ^ a hex digit, * an alphanumeric, & 0-255 and ~ a word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII without a cue word. ? is a card's Luhn check digit, and ?? an IBAN's check digits.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~##@~#.~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.de",
        "~.~ (at) ~ (dot) net",
        "~é@~.fr",
    ),
    "ip": (
        "&.&.&.&",
        "2001:^^^:^^^^:^:^^:^^^^:^^^:^^^^",
        "fe80::^^^:^^^^:^^^^",
        "2a0#:^^^^::^^",
    ),
    "card": (
        "4##############?",
        "%##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "37## ###### ####?",
        "34############?",
    ),
    "phone": (
        "+1 (%##) ###-####",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+44 ## #### ####",
        "+49 ### #######",
        "0% ## ## ## ##",
        "+%##########",
        "1-8##-###-####",
        "0%# #### ####",
    ),
    "iban": (
        "DE??##################",
        "DE?? #### #### #### #### ##",
        "ES?? #### #### #### #### ####",
        "GB??BANK##############",
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###", "5##-#%-###%"),
    "secret": ("sk_live_#" + 24 * "*", "sk-#" + 40 * "*"),
}
# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4###########?",),
    "phone": ("%#########", "%## ### ###", "%##-####", "0%## #######", "%## ### ####"),
    "ssn": ("1## %# %###",),
    "secret": ("#" + 39 * "^", "#" + 31 * "^", "#" + 63 * "^", "#" + 23 * "*"),
}
_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "20##-0%-2# 1#:3#:4#",
    "19## 19## 20##",
    "19##-20##",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "%######",
    "%#######",
    "#.#######",
    "###.######",
    "% ### ###",
    "%#.###.###",
    "## ### # #### ##",
    "#.## ##.# #.### ##.##",
    "%%%.%%%.9##.#",
    "&.&.&.&.&.&",
    "1#:2#:3#",
    "%##############!",
    "%### #### #### ###!",
    "~ @ #.##",
    "~/~/~/~/20##/~",
    "~-~-~-~-~-##",
    "~_~_~_~_~#",
    "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^",
    "# # # # # # # # #",
    "%# %# %# %# %# %#",
    26 * "#",
)
_CUE_CONNECTORS = (" ", ": ", " is ", " number ", " me at ", " = ", ' = "', "=", '": "')


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return _generate_word(rng)
        return (
            str(rng.randrange(256))
            if char == "&"
            else rng.choice(_ALPHABETS.get(char, char))
        )

    value = "".join(map(expand_placeholder, template))
    if "??" in value:
        return value.replace(
            "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
        )
    if value.endswith(("?", "!")):
        # A trailing ! stands for an invalid check digit.
        digits = "".join(filter(str.isdigit, value))
        return value[:-1] + next(
            digit
            for digit in string.digits
            if passes_luhn(digits + digit) == value.endswith("?")
        )
    return value


def _generate_mention(rng: Random) -> tuple[str, str, str | None]:
    """Return a random (prefix, value, kind) tuple, where kind is None for non-PII values."""
    kind = rng.choice((*KINDS, "phone", "card"))
    random_draw = rng.random()
    pii_cue, non_pii_cue = (
        rng.choice(words) + rng.choice(_CUE_CONNECTORS)
        for words in (CUES[kind], NON_PII_CUES)
    )
    if random_draw < 0.35:
        return (
            rng.choice(["", "", non_pii_cue]),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
            None,
        )
    if random_draw < 0.65 and kind in _AMBIGUOUS_TEMPLATES:
        value = _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng)
        value = value.upper() if rng.random() < 0.2 else value
        return rng.choice(
            [
                (pii_cue, value, kind),
                (pii_cue, value, kind),
                ("", value, None),
                (non_pii_cue, value, None),
            ]
        )
    value = _fill_template(rng.choice(_DISTINCTIVE_TEMPLATES[kind]), rng)
    if random_draw > 0.95 and kind in ("phone", "ssn") and value[0].isdigit():
        return non_pii_cue, value, None
    return rng.choice(["", pii_cue]), value, kind


def generate_synthetic_examples(
    n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic sentences with their PII spans. Some sentences contain two adjacent values."""
    rng = Random(seed)
    for _ in range(n_examples):
        text = "".join(f"{_generate_word(rng)} " for _ in range(rng.randrange(7)))
        spans = []
        for _ in range(rng.choice([1, 1, 2])):
            prefix, value, kind = _generate_mention(rng)
            text += prefix + value
            if kind:
                spans.append(Span(kind, len(text) - len(value), len(text)))
            text += (
                '" '
                if prefix.endswith('"')
                else rng.choice([" ", " ", " ", ", ", ". "])
            )
        yield text + _generate_word(rng), spans
