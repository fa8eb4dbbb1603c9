"""Detect and redact personally identifiable information (PII).

Each rule matches candidate spans with a regex, validates them, and adjusts their score using
nearby context words. Validated matches of the four base rules are always reported. The other rules
add a span only if its score reaches the threshold and earlier matches do not fully cover it.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from changewake.llm import validators
from changewake.llm.corpus import replace_text
from changewake.llm.text import map_texts

THRESHOLD = 0.5
CONTEXT_WEIGHT = 0.35
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24

# Context words that boost the score of each PII kind. Key order sorts spans with the same start.
POSITIVE_CONTEXT_WORDS = {
    "email": {"email", "mail", "mailto", "contact", "write"},
    "ip": {"ip", "address", "host", "client", "server", "login"},
    "card": {"card", "credit", "debit", "visa", "mastercard", "amex", "payment"},
    "phone": {"phone", "telephone", "tel", "mobile", "cell", "call", "fax"},
    "iban": {"iban", "account", "bank", "transfer"},
    "routing": {"routing", "aba", "rtn"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
}
PII_KINDS = tuple(POSITIVE_CONTEXT_WORDS)
# Context words that lower the score because they suggest a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = set(
    "build invoice isbn order part serial sku tracking version".split()
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: "regex.Pattern"
    confirms: Callable[[str], bool]
    score: float
    base: bool = False


def _compile_with_boundaries(pattern: str) -> regex.Pattern:
    return regex.compile(rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])")


_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_LOCAL_NUMBER = r"[0-9]{3}[ .-][0-9]{4}"

# A match that fails after a character run would also fail from any offset inside it. (*SKIP)
# avoids those retries, which keeps the search linear without changing the results.
_EMAIL = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IPV4 = regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}")
_DIGIT_RUN = regex.compile(r"[0-9](?:[ -]?[0-9]++)++")
_INTERNATIONAL_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# The base patterns consume digits greedily, so they miss a number that is adjacent to another.
# These patterns match the common formats explicitly.
_FORMATTED_CARD = _compile_with_boundaries(
    r"[2-6][0-9]{3}(?:[0-9]{10,15}|([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))"
)
_FORMATTED_PHONE = _compile_with_boundaries(
    rf"(?:(?:\+[0-9]{{1,3}} ?)?\([0-9]{{3}}\) ?|\+[0-9]{{1,3}}[ .-][0-9]{{3}}[ .-]){_LOCAL_NUMBER}"
)
_BARE_PHONE = _compile_with_boundaries(
    rf"[0-9]{{3}}[ .-]{_LOCAL_NUMBER}|[0-9]{{10,11}}"
)
_IPV6 = _compile_with_boundaries(
    r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}"
)
_SSN = _compile_with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")

RULES = (
    Rule("email", _EMAIL, bool, 0.9, base=True),
    Rule("ip", _IPV4, validators.is_ipv4, 0.6, base=True),
    Rule("card", _DIGIT_RUN, validators.is_card, 0.7, base=True),
    Rule("phone", _INTERNATIONAL_PHONE, validators.is_phone, 0.7, base=True),
    Rule("iban", _compile_with_boundaries(_IBAN), validators.is_iban, 0.9),
    Rule("card", _FORMATTED_CARD, validators.is_card, 0.9),
    Rule("phone", _FORMATTED_PHONE, validators.is_phone, 0.9),
    Rule("ip", _IPV6, validators.is_ipv6, 0.6),
    Rule("ssn", _SSN, validators.is_social_security_number, 0.5),
    Rule("phone", _BARE_PHONE, validators.is_phone, 0.3),
    Rule(
        "routing",
        _compile_with_boundaries("[0-9]{9}"),
        validators.is_routing_number,
        0.2,
    ),
)

# Every match contains one of these characters, and no match spans multiple lines.
_PREFILTER = re.compile("[0-9@:]")
_WORD = re.compile("[a-z]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool


_SPANS_TYPE = pa.list_(
    pa.struct(
        zip(
            Span._fields,
            (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()),
        )
    )
)


def find_spans(text: str, threshold: float = THRESHOLD) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start and kind.

    Offsets are in code points, end exclusive. Spans of different kinds may overlap.
    """
    spans = []
    for line_start, line_end in _find_candidate_lines(text):
        covered = bytearray(line_end - line_start)
        for rule in RULES:
            for match in rule.pattern.finditer(text, line_start, line_end):
                if not rule.confirms(match[0]):
                    continue
                score = _score_match(rule, text, *match.span())
                match_slice = slice(
                    match.start() - line_start, match.end() - line_start
                )
                if rule.base or (score >= threshold and not all(covered[match_slice])):
                    spans.append(Span(rule.kind, *match.span(), score, rule.base))
                    covered[match_slice] = b"\1" * len(match[0])
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER.search(text, end):
        newline = text.find("\n", match.start())
        end = len(text) if newline < 0 else newline
        yield text.rfind("\n", 0, match.start()) + 1, end


def _score_match(rule: Rule, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
    words = set(_WORD.findall(context.lower()))
    context_sign = bool(words & POSITIVE_CONTEXT_WORDS[rule.kind]) - bool(
        words & NEGATIVE_CONTEXT_WORDS
    )
    return min(max(rule.score + context_sign * CONTEXT_WEIGHT, 0.0), 1.0)


def redact(text: str, threshold: float = THRESHOLD) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans are merged under the first one's kind."""
    parts, cursor = [], 0
    for span in find_spans(text, threshold):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def detect_pii(text: str | Column = "text", threshold: float = THRESHOLD) -> Column:
    """Return an array of ``kind, start, end, score, base`` structs, empty for null or empty text."""

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(value, threshold) for value in texts.to_pylist()], _SPANS_TYPE
        )

    return map_texts(detect_batch, from_arrow_type(_SPANS_TYPE).simpleString(), text)


def redact_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Redact the text of every row, including duplicates. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact(value, threshold) for value in texts.to_pylist()], pa.string()
        )

    return replace_text(docs, map_texts(redact_batch, "string", "text"))
