"""Column expressions that extract candidate PII spans and their features.

*Base* patterns are strictly validated, and every valid match is treated as PII. The other patterns are deliberately
broad and overlap with the base patterns and with each other; a classifier filters their matches.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.llm.array_folds import prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

# Access key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk-", "xoxb-")

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidatePattern:
    """A PII regex. Matches must contain one of ``hints``, or a digit if there are none; other texts are skipped."""

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    base: bool = False


# Possessive quantifiers and lookbehinds do not change the matches. They keep runtime linear and stack depth constant.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        base=True,
    ),
    CandidatePattern("ip", r"(?<!\d)\d++\.\d++\.\d++\.\d++", base=True),
    CandidatePattern("card", r"\d(?:[ -]?\d)++", base=True),
    CandidatePattern("phone", r"\+\d[ ().\d-]+\d", base=True),
    CandidatePattern(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        ("[at", "(at", " at "),
    ),
    CandidatePattern(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])", (":",)
    ),
    CandidatePattern("card", r"(?<!\d)\d{13,19}+(?!\d)"),
    CandidatePattern("card", r"(?<!\d)\d{4}[ -]\d(?:[ -]?\d){8,14}(?!\d)"),
    CandidatePattern("phone", r"(?<!\d)[+(]?\d[ ().\d-]{5,18}\d(?!\d)"),
    CandidatePattern("national_id", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    CandidatePattern(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)"
    ),
    CandidatePattern("secret", r"(?<![\w-])(?=[\w-]{16})[A-Za-z_-]*+\d[\w-]*+"),
    CandidatePattern(
        "secret", rf"(?<![\w-])(?:{'|'.join(KEY_PREFIXES)})[\w-]{{12,}}+", KEY_PREFIXES
    ),
    CandidatePattern("secret", r"""(?<=[=:] ?["']?)[^\s"',;]{6,}+""", ("=", ":")),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII values.
CONTEXT_KEYWORDS = {
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "móvil"),
    "national_id": ("ssn", "social security", "taxpayer", "passport"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "key",
        "bearer",
        "passwort",
    ),
    "harmless": (
        "order",
        "invoice",
        "tracking",
        "isbn",
        "serial",
        "version",
        "commit",
        "sha",
        "md5",
        "item",
        "ticket",
    ),
}

_CHAR_COUNT_PATTERNS = (r"\d", "[A-Z]", "[a-z]", " ", r"\.", "-", ":", "[()]")
_FORMAT_PATTERNS = (
    r"^\p{XDigit}+$",
    r"^[+0]",
    r"^97[89]",
    r"^(?:19|20)\d\d[ .-]|[.-](?:19|20)\d\d$",
    r"[\[(]at[\])]|dot",
    rf"^(?:{'|'.join(KEY_PREFIXES)})",
)
_LEFT_CONTEXT_PATTERNS = (
    r"[\w./-]\z",
    r"""[=:] ?["']?\z""",
    *(
        rf"(?i)(?<![a-z])(?:{'|'.join(words)})(?: number| no| is)?[^a-z]{{0,5}}\z"
        for words in CONTEXT_KEYWORDS.values()
    ),
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^\w|^[.,:/-]\d",
    r"(?i)^ ?(?:[$€£]|usd|eur|kg|km|bytes)(?![\w$])",
)


def _extract_matches(text: Column, spec: CandidatePattern) -> Column:
    """Return the pattern's matches and the unmatched text around them (``gaps``), or null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        metadata = F.lit(spec.kind).alias("kind"), F.lit(spec.base).alias("base")
        found = F.struct(
            *metadata, values.alias("values"), F.split(text, spec.pattern).alias("gaps")
        )
        return F.when(F.size(values) > 0, found)

    matches = evaluate_once(
        F.regexp_extract_all(text, F.lit(spec.pattern), 0), with_gaps
    )
    return (
        F.when(reduce(or_, map(text.contains, spec.hints)), matches)
        if spec.hints
        else matches
    )


def _locate_matches(found: Column) -> Column:
    """Derive match offsets and context from the gaps, as indexing into a long text per span would be quadratic."""
    values, gaps = found["values"], found["gaps"]

    def build_candidate(ends: Column, value: Column, i: Column) -> Column:
        return F.struct(
            found["kind"].alias("kind"),
            found["base"].alias("base"),
            (ends[i + 1] - F.length(value)).alias("start"),
            ends[i + 1].alias("end"),
            value.alias("value"),
            F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
        )

    ends = prefix_scan(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)), add
    )
    return evaluate_once(
        ends,
        lambda offsets: F.transform(
            values, lambda value, i: build_candidate(offsets, value, i)
        ),
    )


def find_candidate_spans(text: Column) -> Column:
    """Find candidates: ``kind``, ``base``, ``start`` and ``end`` (code points), ``value``, ``before`` and ``after``."""
    hinted = F.array(
        *(_extract_matches(text, spec) for spec in CANDIDATE_PATTERNS if spec.hints)
    )
    numeric = F.array(
        *(_extract_matches(text, spec) for spec in CANDIDATE_PATTERNS if not spec.hints)
    )
    all_matches = F.concat(
        hinted, F.when(text.rlike(r"\d"), numeric).otherwise(F.array())
    )
    return F.flatten(
        F.transform(
            F.filter(all_matches, lambda matches: matches.isNotNull()), _locate_matches
        )
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D+", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), total % 10 == 0
    ).otherwise(False)


def is_valid_base_match(candidate: Column) -> Column:
    """Check whether a base pattern match is a valid value of its kind."""
    kind = candidate["kind"]
    value = candidate["value"]
    has_valid_octets = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", _is_card_number(value))
        .when(kind == "phone", F.length(_extract_digits(value)).between(9, 15))
        .otherwise(True)
    )


def features(candidate: Column) -> Column:
    """Build an integer feature vector from the candidate's kind, value format and surrounding context."""
    value = candidate["value"]
    feature_columns = [
        *(candidate["kind"] == kind for kind in KINDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS),
        F.length(F.regexp_extract(value, r"\d+", 0)),
        F.length(F.regexp_extract(F.reverse(value), r"\d+", 0)),
        _is_card_number(value),
        *map(value.rlike, _FORMAT_PATTERNS),
        *map(candidate["before"].rlike, _LEFT_CONTEXT_PATTERNS),
        *map(candidate["after"].rlike, _RIGHT_CONTEXT_PATTERNS),
    ]
    return F.array(*(feature.cast("int") for feature in feature_columns))
