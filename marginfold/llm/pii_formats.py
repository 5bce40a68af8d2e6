"""PII formats: how each kind of value is detected, validated and replaced with another valid value of its format.

A ``recode`` function takes the matched text and returns its pseudonym, or None if validation fails. It permutes the
value regardless of formatting, so ``4111 1111 1111 1111`` and ``4111-1111-1111-1111`` get the same digits.
"""

from __future__ import annotations

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from marginfold.llm.feistel import FeistelCipher

MONTHS = "January February March April May June July August September October November December".split()
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid IPv4 octets by digit count, and the issued area, group and serial ranges of US Social Security numbers.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
SSN_PART_RANGES = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
IPV6_SUFFIX_SPACE = 1 << 112
RUN_CHARS = 128

IPV6_START = "(?i:[23][0-9a-f]{3}|fe80)"
IPV6_GROUP = "(?::[0-9A-Fa-f]{1,4})"
MONTH_PATTERN = "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS) + ")"
CREDENTIAL_PREFIX_PATTERN = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?[ \t]*(?:=|:(?=[ \t]*\S{0,64}?[0-9]))[ \t]*["']?"""


def _replace_matches(text: str, pattern: str, replacements: Iterable[str]) -> str:
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: next(remaining), text)


def _get_alphabet(char: str) -> Sequence[str]:
    """Return the characters in the same Unicode category and 128-code-point block: for ASCII, 0-9, a-z or A-Z."""
    block_start = ord(char) & ~127
    category = unicodedata.category(char)
    return [
        other
        for other in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(other) == category
    ]


def _encrypt_alphanumerics(
    text: str,
    cipher: FeistelCipher,
    get_alphabet: Callable[[str], Sequence[str]] = _get_alphabet,
) -> str:
    """Encrypt each letter and digit within its own alphabet, leaving all other characters unchanged."""
    chars = re.findall(r"[^\W_]", text)
    chunks = [
        chars[start : start + RUN_CHARS] for start in range(0, len(chars), RUN_CHARS)
    ]
    return _replace_matches(
        text,
        r"[^\W_]",
        [
            char
            for chunk in chunks
            for char in cipher.substitute_each(chunk, [*map(get_alphabet, chunk)])
        ],
    )


def luhn_check_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}"


def _pseudonymize_card(text: str, cipher: FeistelCipher) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _encrypt_alphanumerics(digits[1:-1], cipher)
    return _replace_matches(text, "[0-9]", payload + luhn_check_digit(payload))


def _pseudonymize_iban(text: str, cipher: FeistelCipher) -> str | None:
    country = text[:2]
    check_digits = text[2:4]
    account = text[4:].replace(" ", "")
    if iban_check_digits(country, account) != check_digits:
        return None
    account = _encrypt_alphanumerics(account, cipher)
    return _replace_matches(
        text, "[^ ]", country + iban_check_digits(country, account) + account
    )


def _pseudonymize_numbers(
    text: str, valid_ranges: Sequence[Sequence[int]], cipher: FeistelCipher
) -> str | None:
    parts = re.findall("[0-9]+", text)
    if any(
        int(part) not in valid_range for part, valid_range in zip(parts, valid_ranges)
    ):
        return None
    numbers = cipher.substitute_each([*map(int, parts)], valid_ranges)
    return _replace_matches(
        text,
        "[0-9]+",
        [str(number).zfill(len(part)) for number, part in zip(numbers, parts)],
    )


def _pseudonymize_ssn(text: str, cipher: FeistelCipher) -> str | None:
    return _pseudonymize_numbers(text, SSN_PART_RANGES, cipher)


def _pseudonymize_ipv4(text: str, cipher: FeistelCipher) -> str | None:
    return _pseudonymize_numbers(
        text, [OCTET_RANGES[len(octet)] for octet in text.split(".")], cipher
    )


def _pseudonymize_ipv6(text: str, cipher: FeistelCipher) -> str | None:
    """Encrypt all but the first group, which identifies the address type. Compressed and exploded forms are equivalent."""
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    suffix = int(address) % IPV6_SUFFIX_SPACE
    new_address = address - suffix + cipher.substitute(suffix, IPV6_SUFFIX_SPACE)
    formatted = (
        new_address.exploded
        if text.lower() == address.exploded
        else new_address.compressed
    )
    return formatted.upper() if text.isupper() else formatted


def _pseudonymize_phone(text: str, cipher: FeistelCipher) -> str | None:
    """Encrypt all but the country code. Digits that must be 2-9 in a North American number stay in that range."""
    digits = re.sub("[^0-9]", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    country_code = (
        re.match(r"\+([17]|[0-9]{3}(?![0-9])|[0-9]{2})|", text).group(1) or ""
    )
    national_number = digits[len(country_code) :]
    alphabets = [string.digits] * len(national_number)
    for index in (0, 3):
        alphabets[index] = "01" if national_number[index] in "01" else "23456789"
    return _replace_matches(
        text,
        "[0-9]",
        [*country_code, *cipher.substitute_each(national_number, alphabets)],
    )


def _pseudonymize_date(text: str, cipher: FeistelCipher) -> str | None:
    """Encrypt a date. Numeric dates ending in the year are tried month first if they use slashes, otherwise day first."""
    parts = re.findall(r"\w+", text)
    if parts[0].isalpha():
        field_orders = ["mdy"]
    elif len(parts[0]) == 4:
        field_orders = ["ymd"]
    else:
        field_orders = ["mdy", "dmy"] if "/" in text else ["dmy", "mdy"]
    values = [
        (
            int(part)
            if part.isdigit()
            else [name[:3] for name in MONTHS].index(part[:3]) + 1
        )
        for part in parts
    ]
    for order in field_orders:
        try:
            day_index = DATE_ORDINALS.index(
                date(*[values[order.index(field)] for field in "ymd"]).toordinal()
            )
        except ValueError:
            continue
        new_date = date.fromordinal(
            DATE_ORDINALS[cipher.substitute(day_index, len(DATE_ORDINALS))]
        )
        fields = {"y": new_date.year, "m": new_date.month, "d": new_date.day}
        return _replace_matches(
            text,
            r"\w+",
            [
                _format_date_part(part, fields[field])
                for part, field in zip(parts, order)
            ],
        )
    return None


def _format_date_part(part: str, value: int) -> str:
    if part.isdigit():
        return str(value).zfill(len(part))
    return MONTHS[value - 1] if part in MONTHS else MONTHS[value - 1][:3]


def _pseudonymize_email(text: str, cipher: FeistelCipher) -> str:
    """Encrypt all but the top-level domain. Addresses that differ only in case get the same pseudonym."""
    prefix, dot, tld = text.rpartition(".")
    return _encrypt_alphanumerics(prefix.lower(), cipher) + dot + tld.lower()


def _pseudonymize_access_key(text: str, cipher: FeistelCipher) -> str:
    return text[:4] + _encrypt_alphanumerics(text[4:], cipher)


def _pseudonymize_credential(text: str, cipher: FeistelCipher) -> str:
    value_start = re.match(CREDENTIAL_PREFIX_PATTERN, text).end()
    is_hex = re.fullmatch("[0-9a-f]+", text[value_start:])
    return text[:value_start] + _encrypt_alphanumerics(
        text[value_start:],
        cipher,
        (lambda _: "0123456789abcdef") if is_hex else _get_alphabet,
    )


@dataclass(frozen=True)
class PIIFormat:
    """A kind of PII and how to pseudonymize it. ``pattern`` must not contain capturing groups or span lines."""

    kind: str
    pattern: str
    recode: Callable[[str, FeistelCipher], str | None]


def _with_word_boundaries(*patterns: str, then: str = r"(?!\w|[.-][0-9])") -> str:
    """Build a regex that matches any of the patterns, with ASCII digits only, unless inside a longer word or number."""
    return (
        r"(?<!\w)(?<![0-9][.-])(?:"
        + "|".join(patterns).replace(r"\d", "[0-9]")
        + ")"
        + then
    )


PII_FORMATS = (
    PIIFormat(
        "email",
        r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}",
        _pseudonymize_email,
    ),
    PIIFormat(
        "access_key",
        _with_word_boundaries("A[KS]IA[0-9A-Z]{16}"),
        _pseudonymize_access_key,
    ),
    PIIFormat(
        "credential",
        CREDENTIAL_PREFIX_PATTERN + r"""[^\s"']{6,}(?<![.,;])""",
        _pseudonymize_credential,
    ),
    PIIFormat(
        "iban",
        _with_word_boundaries(
            r"[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PIIFormat(
        "card",
        _with_word_boundaries(
            r"[2-6]\d{12,18}",
            r"[2-6]\d{3}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        _pseudonymize_card,
    ),
    PIIFormat("ssn", _with_word_boundaries(r"\d{3}-\d{2}-\d{4}"), _pseudonymize_ssn),
    PIIFormat(
        "ipv4", _with_word_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PIIFormat(
        "ipv6",
        _with_word_boundaries(
            f"{IPV6_START}(?:{IPV6_GROUP}{{7}}|{IPV6_GROUP}{{0,5}}:{IPV6_GROUP}{{1,6}})"
        ),
        _pseudonymize_ipv6,
    ),
    PIIFormat(
        "phone",
        _with_word_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}",
            r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}\d",
        ),
        _pseudonymize_phone,
    ),
    PIIFormat(
        "date",
        _with_word_boundaries(
            r"\d{4}[/-]\d{2}[/-]\d{2}",
            r"\d{1,2}[./-]\d{1,2}[./-]\d{4}",
            rf"{MONTH_PATTERN}\.? \d{{1,2}},? \d{{4}}",
            rf"\d{{1,2}} {MONTH_PATTERN}\.?,? \d{{4}}",
            then=r"(?=T[0-9]|(?!\w|[.-][0-9]))",
        ),
        _pseudonymize_date,
    ),
)
