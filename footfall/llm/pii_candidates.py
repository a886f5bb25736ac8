"""PII candidate generation, and extraction of format and context features.

The generators are tuned for recall and run independently, so their spans can overlap.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.expressions import let, find_regex_matches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|kontakt|courriel|correo",
    "ip": r"\bip|host|server|client|address|login|adresse",
    "card": "card|visa|amex|payment|billing|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|cell|fax|handy|appel|llam|móvil",
    "iban": "iban|account|transfer|bank|konto|compte|cuenta",
    "ssn": r"ssn|social security|taxpayer|\btax id",
}
_NON_PII_CONTEXT_PATTERN = "order|invoice|isbn|version|serial|tracking|part|ticket|ref|total|price|score|date|page|build|sku|time"
_UNIT_PATTERN = (
    r"^ ?(?:[%€$]|(?:kg|km|ms|mb|usd|eur|bytes|points|people|items|views)\b)"
)
_DATE_PATTERN = r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:1\d|20)\d\d-(?:1\d|20)\d\d)\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 13 to 19 digits and passes the Luhn check."""

    def passes_luhn(digits: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        terms = F.transform(
            reversed_digits,
            lambda digit, i: F.when(i % 2 == 0, digit).otherwise(doubled[digit]),
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    """Check whether the value matches the IBAN format and has valid check digits."""

    def passes_mod97(account: Column) -> Column:
        rotated = F.split(
            F.concat(F.substring(account, 5, 30), F.substring(account, 1, 4)), ""
        )
        numbers = F.transform(
            rotated, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.when(
            account.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"), remainder == 1
        ).otherwise(False)

    return let(F.replace(value, F.lit(" ")), passes_mod97)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind, applied only to texts that pass the prefilter named by ``clue``.

    Matches that pass the ``certain`` validator are accepted regardless of the model score.
    """

    kind: str
    clue: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


_PREFILTERS = {
    "at": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "spelled": lambda text: text.contains("[at]")
    | text.contains("(at)")
    | text.contains("dot "),
}
_NAME = "[A-Za-z0-9._%+-]"
_AT_PATTERN = r"(?: ?\[at\] ?| ?\(at\) ?| at (?=[\w-]++ dot ))"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
# Possessive quantifiers and leading lookbehinds prevent quadratic backtracking and deep recursion on long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        "spelled",
        rf"(?<!{_NAME}){_NAME}++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<!\w)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,8}(?:[ .-]\d{2,5}){0,3}(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})[ .-]?\d{3,8}(?:[.-]\d{2,5})?(?!\w)",
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator("ssn", "digit", r"(?<![\w-])\d{3}([ -]?)\d\d\1\d{4}(?![\w-])"),
)


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators, each with its ``kind``, value, context and ``base`` flag."""

    def apply_generator(generator: CandidateGenerator, flags: Column) -> Column:
        def build_candidate(match: Column) -> Column:
            fields = (
                match[name].alias(name)
                for name in ("start", "end", "value", "before", "after")
            )
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                *fields,
                generator.certain(match.value).alias("base"),
            )

        spans = F.transform(
            find_regex_matches(text, F.lit(generator.pattern)), build_candidate
        )
        return F.when(flags[generator.clue], spans).otherwise(F.array())

    prefilter_flags = F.struct(
        *(prefilter(text).alias(name) for name, prefilter in _PREFILTERS.items())
    )
    return let(
        prefilter_flags,
        lambda flags: F.concat(
            *(apply_generator(generator, flags) for generator in CANDIDATE_GENERATORS)
        ),
    )


def features(candidate: Column) -> Column:
    """Build a candidate's feature vector, starting with a one-hot encoding of its kind in ``KINDS`` order."""
    value = candidate.value
    before = F.lower(candidate.before)
    after = F.lower(candidate.after)
    digits = _extract_digits(value)
    kind_features = [candidate.kind == name for name in KINDS]
    format_features = [
        F.length(value),
        F.length(digits),
        F.size(F.array_distinct(F.split(digits, ""))),
        F.ascii(digits),
        F.regexp_count(value, F.lit("[A-Za-z0-9]+")),
        F.length(F.regexp_extract(value, "[A-Za-z0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[A-Za-z0-9]+", 0)),
        *(value.contains(separator) for separator in (" ", ".", "-", "::")),
        value.rlike(r"[\[(]"),
        value.rlike(_DATE_PATTERN),
        _is_card_number(value),
        _is_iban(value),
        candidate.base,
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(candidate.kind == name, before.rlike(pattern))
                for name, pattern in _CONTEXT_PATTERNS.items()
            )
        ),
        before.rlike(rf"\b(?:{_NON_PII_CONTEXT_PATTERN})\b.{{0,12}}$"),
        after.rlike(_UNIT_PATTERN),
        before.rlike(r"(?:\w|\d[ .,:/-]|[$€#])\z"),
        after.rlike(r"^(?:\w|[ .,:/-]\d)"),
    ]
    return F.array(
        *(
            feature.cast("double")
            for feature in kind_features + format_features + context_features
        )
    )
