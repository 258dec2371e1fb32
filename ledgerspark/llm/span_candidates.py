"""Find candidate PII spans and extract their format and context features. Executor-side code for `personal_data`.

Every pattern runs in linear time: it either has a bounded length or matches only from the start of a character run.
"""

import math
import re
from collections import Counter
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

# Matches that also pass `is_valid_for_kind` are treated as PII regardless of context.
_CERTAIN_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?)"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"
# High-recall patterns. Matches may overlap, and rejecting false positives is mostly left to the classifier.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        (
            "email",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{0,8}}",
        ),
        ("ip", r"[0-9](?<![0-9]{2})[0-9]{0,3}(?:\[?\.\]?[0-9]{1,4}){3}"),
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
        ("card", r"[0-9](?<![0-9]{2})[0-9]{11,18}(?![0-9])"),
        ("card", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-][0-9]{4,6}){2,3}(?![0-9])"),
        ("phone", r"[+(0-9](?<![0-9]{2})(?:[ ()./-]{0,2}[0-9]){6,15}(?![0-9])"),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
        ("ssn", r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
        (
            "secret",
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?![0-9]++\b)[A-Za-z0-9_+/-]{16,}+={0,2}",
        ),
    ]
]
_MAY_HOLD_EMAIL = re.compile(r"[@\[({](?:(?<=@)|(?i:at)[\])}])")
_MAY_HOLD_OTHERS = re.compile("[0-9]")

_CONTEXT_CHARS = 32
_PII_CUE = re.compile(
    r"\b(?:e?-?mail|contact|call|phone|tel|mobile|fax|card|visa|iban|account|ssn|ip|host)\b"
)
_SECRET_CUE = re.compile(r"token|secret|passw|key\b|bearer")
_NON_PII_CUE = re.compile(
    r"\b(?:order|invoice|isbn|version|release|build|section|commit|sha\d*|md5|checksum|serial|tracking|part|total)\b"
)
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b|(?:1\d|20)\d\d ?- ?\d{4}$"
)
_DIGITS_PATTERN = re.compile("[0-9]+")


class Candidate(NamedTuple):
    """A span in code points, end exclusive. `kind` is an index into `KINDS`, so candidates sort by start and kind."""

    start: int
    kind: int
    end: int
    certain: bool


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidate PII spans in the text, in sorted order."""
    possible_kinds = set(KINDS[:1] if _MAY_HOLD_EMAIL.search(text) else ())
    possible_kinds.update(KINDS[1:] if _MAY_HOLD_OTHERS.search(text) else ())
    candidates = {}
    for is_certain, patterns in (
        (False, _CANDIDATE_PATTERNS),
        (True, _CERTAIN_PATTERNS.items()),
    ):
        for kind, pattern in patterns:
            for match in pattern.finditer(text) if kind in possible_kinds else ():
                if not is_certain or is_valid_for_kind(kind, match[0]):
                    candidates[match.start(), KINDS.index(kind), match.end()] = (
                        is_certain
                    )
    return sorted(
        Candidate(*span, is_certain) for span, is_certain in candidates.items()
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def is_valid_for_kind(kind: str, value: str) -> bool:
    """Check whether a value passes the format, length, range or checksum validation for its PII kind."""
    digit_groups = _DIGITS_PATTERN.findall(value)
    digits = "".join(digit_groups)
    match kind:
        case "email":
            return "@" in value and "." in value.partition("@")[2]
        case "ip":
            return len(digit_groups) == 4 and all(
                not octet[:-3].strip("0") and int(octet[-3:]) <= 255
                for octet in digit_groups
            )
        case "card":
            return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value) == 1
        case "ssn":
            return "000" < digits[:3] < "900"
    return False


def extract_features(text: str, candidate: Candidate) -> list[float]:
    """Build the classifier's feature vector for a candidate span."""
    start, kind, end, _ = candidate
    value = text[start:end]
    before = text[max(0, start - _CONTEXT_CHARS) : start].lower().rjust(2)
    after = text[end : end + 2].ljust(2)
    digit_group_lengths = [len(group) for group in _DIGITS_PATTERN.findall(value)] or [
        0
    ]
    char_counts = Counter(value)

    def char_fraction(predicate) -> float:
        return sum(
            count for char, count in char_counts.items() if predicate(char)
        ) / len(value)

    format_features = [
        len(value),
        sum(digit_group_lengths),
        len(digit_group_lengths),
        digit_group_lengths[0],
        digit_group_lengths[-1],
        max(digit_group_lengths),
        min(digit_group_lengths),
        char_fraction(str.isalpha),
        char_fraction(str.isupper),
        char_fraction("0123456789abcdefABCDEF".__contains__),
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in char_counts.values()
        ),
        *[char_counts[char] for char in " .-(/:["],
        value[0] in "+0",
        bool(_DATE_PATTERN.match(value)),
        is_valid_for_kind(KINDS[kind], value),
    ]
    context_features = [
        before[-1].isalnum() or after[0].isalnum(),
        before[-2].isdigit() or after[1].isdigit(),
        before[-1] in "-./_" or after[0] in "-./_" and after[1].isalnum(),
        before[-1] in "\"'=",
        *[bool(cue.search(before)) for cue in (_PII_CUE, _SECRET_CUE, _NON_PII_CUE)],
    ]
    return [
        float(feature)
        for feature in (
            *[kind == idx for idx in range(len(KINDS))],
            *format_features,
            *context_features,
        )
    ]
