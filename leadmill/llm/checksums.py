"""Validators that distinguish real identifiers from other strings with the same format.

Each validator takes the raw text, including separators.
"""

import re
from ipaddress import AddressValueError, IPv6Address
from itertools import cycle

_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")

# IBAN length by country code, for members of the Single Euro Payments Area (SEPA).
IBAN_LENGTHS = {
    "AD": 24,
    "AT": 20,
    "BE": 16,
    "BG": 22,
    "CH": 21,
    "CY": 28,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "EE": 20,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GI": 23,
    "GR": 27,
    "HR": 21,
    "HU": 28,
    "IE": 22,
    "IS": 26,
    "IT": 27,
    "LI": 21,
    "LT": 20,
    "LU": 20,
    "LV": 21,
    "MC": 27,
    "MT": 31,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SE": 24,
    "SI": 19,
    "SK": 24,
    "SM": 27,
    "VA": 22,
}


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Check the Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of 10."""
    weighted = (
        int(digit) * weight for digit, weight in zip(reversed(digits), cycle((1, 2)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod 97-10 checksum.

    With the first four characters moved to the end and letters read as numbers (A = 10), the value
    modulo 97 must be 1.
    """
    compact = text.replace(" ", "")
    if not 15 <= len(compact) <= 34 or len(compact) != IBAN_LENGTHS.get(
        compact[:2], len(compact)
    ):
        return False
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def is_routing_number(text: str) -> bool:
    """Validate a US ABA routing number: its nine digits, weighted 3, 7, 1, sum to a positive multiple of 10."""
    total = sum(int(digit) * weight for digit, weight in zip(text, cycle((3, 7, 1))))
    return total > 0 and total % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Reject area numbers and all-zero parts that are never issued. SSNs have no check digit."""
    area, group, serial = re.split("[ -]", text)
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Return whether the text is an IPv6 address in the global unicast range (2000::/3)."""
    try:
        return IPv6Address(text).packed[0] >> 5 == 1
    except AddressValueError:
        return False
