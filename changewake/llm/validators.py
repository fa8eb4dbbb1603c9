"""Format and checksum validators that filter out false-positive identifier matches."""

from ipaddress import AddressValueError, IPv6Address

# Lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(_LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2])
    ) % 10 == 0


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Check for a valid address with at least three groups; ``a::b`` is more often source code."""
    try:
        IPv6Address(text)
    except AddressValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_iban(text: str) -> bool:
    """Check ISO 7064 mod 97-10: moving the first four characters to the end gives remainder 1."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_routing_number(text: str) -> bool:
    """Validate the checksum of a US bank (ABA) routing number."""
    total = sum(
        digit * weight for digit, weight in zip(extract_digits(text), (3, 7, 1) * 3)
    )
    return total > 0 and total % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Check that the SSN is outside the ranges that are never issued."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
