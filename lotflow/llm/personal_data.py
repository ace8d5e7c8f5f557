"""Detect personal data (PII) using regex matching, checksum validation and context keyword scoring.

Every pattern runs in linear time, even on long runs of letters or digits. All operators are
map-only.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotflow.llm.spans import Span, sort_and_prune_spans, mask_spans, with_spans

BASE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3

# Context keywords that raise the score of a nearby match of that kind.
_EMAIL_KEYWORDS = frozenset("email mail mailto contact write reply".split())
_IP_KEYWORDS = frozenset("ip address host client server login".split())
_CARD_KEYWORDS = frozenset(
    "card credit debit visa mastercard amex cvv expiry cartão tarjeta carte kreditkarte".split()
)
_PHONE_KEYWORDS = frozenset(
    "phone tel telephone mobile cell call fax telefone teléfono téléphone telefon".split()
)
_BANK_KEYWORDS = frozenset(
    "iban account bank transfer bic swift konto cuenta compte conta".split()
)
_TAXPAYER_KEYWORDS = frozenset("cpf taxpayer contribuinte".split())
_SSN_KEYWORDS = frozenset("ssn social security".split())
# Context keywords that suggest a nearby number is a non-personal identifier.
_NON_PII_KEYWORDS = frozenset(
    "version build release section isbn order invoice serial sku tracking lot".split()
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=((?:\x20?[A-Z0-9]){11,30})\b)")
_PII_PREFILTER = re.compile("[0-9@]")
_NOT_DIGITS = re.compile("[^0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")


def with_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add `personal_data`, the ordered PII spans of each text. Null, empty and PII-free texts get an empty list.

    Validated spans of `BASE_KINDS` are always reported, in that order if they share a start offset. Other
    kinds must score at least `min_score`, which some reach only with a context keyword nearby.
    """
    return with_spans(
        docs, "personal_data", partial(find_personal_data, min_score=min_score)
    )


def redact_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Mask all personal data in `text`. All rows are kept, and null text stays null."""
    return mask_spans(docs, partial(find_personal_data, min_score=min_score))


def find_personal_data(text: str, min_score: float = 0.5) -> list[Span]:
    if not _PII_PREFILTER.search(text):
        return []
    spans = (
        Span(
            rule.kind,
            start,
            end,
            _score_match(rule, text, start, end),
            rule.kind in BASE_KINDS,
        )
        for rule in _RULES
        for start, end in rule.propose(text)
        if rule.confirm(text[start:end])
    )
    return sort_and_prune_spans(
        span for span in spans if span.is_base or span.score >= min_score
    )


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 7064 checksum of an international bank account number (IBAN)."""
    compact = iban.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def passes_mod_11(cpf: str) -> bool:
    """Validate the two check digits of a Brazilian taxpayer number (CPF)."""
    values = [int(digit) for digit in _extract_digits(cpf)]
    weighted_sums = (
        sum(value * (end + 1 - index) for index, value in enumerate(values[:end]))
        for end in (9, 10)
    )
    check_digits = [weighted_sum * 10 % 11 % 10 for weighted_sum in weighted_sums]
    return check_digits == values[9:] and len(set(values)) > 1


class _Rule(NamedTuple):
    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting_words: frozenset[str]


def _score_match(rule: _Rule, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
    context_words = set(_LETTERS.findall(context.lower()))
    evidence = bool(context_words & rule.supporting_words) - bool(
        context_words & _NON_PII_KEYWORDS
    )
    return round(min(rule.score + evidence * _CONTEXT_WEIGHT, 1.0), 2)


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain; matching the local part first is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield a span ending at each group boundary, longest first, since capitals or digits may follow the IBAN."""
    for match in _IBAN.finditer(text):
        yield match.start(), match.end(1)
        yield from (
            (match.start(), end)
            for end in reversed(range(*match.span(1)))
            if text[end] == " "
        )


def _extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_issued_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _number(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a finder for matches of `pattern` that are neither preceded nor followed by a digit."""
    return _make_regex_finder(f"(?<![0-9])(?:{pattern})(?![0-9])")


_NATIONAL_PHONE = (
    r"(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,5}[\x20.-][0-9]{4}"
)
_IPV6 = r"(?<![\w:])[0-9A-Fa-f]{4}(?::{1,2}[0-9A-Fa-f]{1,4}){1,7}\b"

_RULES = (
    _Rule("email", _find_emails, bool, 0.9, _EMAIL_KEYWORDS),
    _Rule("ip", _number(r"[0-9]++(?:\.[0-9]++){3}"), _is_ipv4, 0.6, _IP_KEYWORDS),
    _Rule(
        "card",
        _make_regex_finder(r"[0-9](?:[\x20-]?[0-9])++"),
        _is_card,
        0.7,
        _CARD_KEYWORDS,
    ),
    _Rule(
        "phone",
        _make_regex_finder(r"\+[0-9][\x20().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        _PHONE_KEYWORDS,
    ),
    _Rule("iban", _find_iban_candidates, passes_mod_97, 0.8, _BANK_KEYWORDS),
    # The greedy card and phone patterns can consume an adjacent number and fail validation. These two are fallbacks.
    _Rule(
        "pan",
        _number(r"[0-9]{15,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}"),
        _is_card,
        0.6,
        _CARD_KEYWORDS,
    ),
    _Rule(
        "tel",
        _number(rf"\+[0-9]{{1,3}}[\x20.-]?{_NATIONAL_PHONE}"),
        _is_phone,
        0.6,
        _PHONE_KEYWORDS,
    ),
    _Rule("tel", _number(_NATIONAL_PHONE), _is_phone, 0.3, _PHONE_KEYWORDS),
    _Rule(
        "cpf",
        _number(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"),
        passes_mod_11,
        0.8,
        _TAXPAYER_KEYWORDS,
    ),
    _Rule(
        "ssn", _number("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _is_issued_ssn, 0.3, _SSN_KEYWORDS
    ),
    _Rule("ipv6", _make_regex_finder(_IPV6), _is_ipv6, 0.6, _IP_KEYWORDS),
)
