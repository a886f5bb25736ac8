"""Synthetic training sentences for the PII model, for teams that have no annotated data yet.

All values are randomly generated. The examples mix PII with hard negatives (numbers and phrases that
only resemble PII), both with and without context keywords.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from footfall.actions import local_frame

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Template placeholders: # is any digit, % a digit from 2 to 9, ~ a hexadecimal digit and * a word.
_PII_TEMPLATES = {
    "email": [
        "*.*@*.com",
        "*##@*.org",
        "* [at] * [dot] com",
        "*.*(at)*.de",
        "* at * dot org",
        "*[at]*.net",
    ],
    "ip": [
        "1%#.%#.#.1##",
        "%#.1##.%#.%",
        "2~~~:~~~:~~~~::~~~",
        "2~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~:~~~~",
        "2~~~:~~~::#",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "%###############",
    ],
    "phone": [
        "+1 (%##) %##-####",
        "+4# ## ########",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%## #######",
        "(0%#) ########",
    ],
    "iban": [
        "DE00 #### #### #### #### ##",
        "ES00####################",
        "FR00 #### #### #### #### #### ###",
    ],
    "ssn": ["%##-##-####", "1##-##-####", "0##-##-####"],
}
# Templates that count as PII only when preceded by a context keyword.
_AMBIGUOUS_PII_TEMPLATES = {
    "phone": ["%##%######", "%## ### ###", "%##-####"],
    "ssn": ["%########", "%## ## ####"],
}
_PII_CONTEXT_PREFIXES = {
    "email": ["Email:", "write to", "contact", "Kontakt:", "courriel :", "correo"],
    "ip": ["IP", "login from", "client address", "host", "Adresse"],
    "card": ["card number", "Visa", "payment with", "Kreditkarte", "carte", "tarjeta"],
    "phone": [
        "Phone:",
        "Tel.",
        "call me on",
        "mobile",
        "Telefon",
        "appelez le",
        "llame al",
        "fax",
    ],
    "iban": ["IBAN", "bank account", "transfer to", "Konto", "compte", "cuenta"],
    "ssn": ["SSN", "SSN:", "social security number", "taxpayer number"],
}
_DATE_TEMPLATES = [
    "20##-0%-1#",
    "1#.0%.19##",
    "1#/0%/20##",
    "19##-20##",
    "1#:3#:4#",
    "16###########",
    "19##",
    "20##",
]
_AMOUNT_TEMPLATES = [
    "%#.##",
    "%##.###.###",
    "%# ### ###",
    "%#-%#",
    "1##-%##",
    "%#.######",
    "+%.##",
    "+% ###",
    "%####",
]
_CODE_TEMPLATES = [
    "978-#-###-#####-#",
    "#.#.%###.%##",
    "%###############",
    "%### #### #### ####",
    "%######",
    "%#####",
]
_MISC_TEMPLATES = [
    "## ## ## ## ## ## ##",
    "AB## #### #### ####",
    "~~:~~:~~:~~:~~:~~",
    "~~~~a##############b~~~~",
]
_LONG_NUMBER_TEMPLATES = ["#" * 22, "4" + "#" * 40, "#### #### #### #### #### ####"]
_HARD_NEGATIVE_TEMPLATES = [
    *_DATE_TEMPLATES,
    *_AMOUNT_TEMPLATES,
    *_CODE_TEMPLATES,
    *_MISC_TEMPLATES,
    *_LONG_NUMBER_TEMPLATES,
    *_AMBIGUOUS_PII_TEMPLATES["phone"],
    *_AMBIGUOUS_PII_TEMPLATES["ssn"],
]
_NON_PII_CONTEXT_PREFIXES = [
    "order",
    "Invoice no.",
    "ISBN",
    "version",
    "serial",
    "tracking",
    "ticket",
    "total",
    "date",
    "$",
]
_UNITS = ["kg", "USD", "%", "bytes", "people", "points"]


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {"#": string.digits, "%": "23456789", "~": "0123456789abcdef"}
    return re.sub(
        "[#%~*]",
        lambda match: (
            _random_word(rng) if match[0] == "*" else rng.choice(alphabets[match[0]])
        ),
        template,
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        reversed_digits = [
            int(digit) for digit in reversed(value[:-1]) if digit.isdigit()
        ]
        checksum = sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2]
        ) + sum(reversed_digits[1::2])
        return f"{value[:-1]}{-checksum % 10}"
    if kind == "iban":
        number = "".join(
            str(int(character, 36))
            for character in (value[4:] + value[:4]).replace(" ", "")
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"
    return value


def _generate_pii_value(kind: str | None, has_prefix: bool, rng: random.Random) -> str:
    templates = (
        _PII_TEMPLATES[kind]
        + (_AMBIGUOUS_PII_TEMPLATES.get(kind, []) if has_prefix else [])
        if kind
        else _HARD_NEGATIVE_TEMPLATES
    )
    return _with_check_digits(kind, _fill_template(rng.choice(templates), rng))


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    """Generate a sentence with one value, or occasionally two adjacent values, and return it with its PII spans."""
    kind = rng.choice([*_PII_TEMPLATES, "phone", "phone", *[None] * 9])
    has_prefix = rng.random() < 0.5
    words = [_random_word(rng) for _ in range(rng.randrange(5))]
    spans = []
    if has_prefix:
        words.append(
            rng.choice(_PII_CONTEXT_PREFIXES.get(kind, _NON_PII_CONTEXT_PREFIXES))
        )
    extra_specs = (
        [(rng.choice(list(_PII_TEMPLATES)), False)]
        if kind and rng.random() < 0.3
        else []
    )
    for value_kind, value_has_prefix in [(kind, has_prefix), *extra_specs]:
        start = sum(len(word) + 1 for word in words)
        value = _generate_pii_value(value_kind, value_has_prefix, rng)
        words.append(value + rng.choice(["", "", ",", "."]))
        spans += (
            [{"kind": value_kind, "start": start, "end": start + len(value)}]
            if value_kind
            else []
        )
    if not kind and rng.random() < 0.15:
        words.append(rng.choice(_UNITS))
    return (
        " ".join([*words, *(_random_word(rng) for _ in range(rng.randrange(4)))]),
        spans,
    )


def generate_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with annotated PII ``spans``. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    return local_frame(
        spark, (_generate_example(rng) for _ in range(count)), ANNOTATED_SCHEMA
    )
