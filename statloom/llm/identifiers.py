"""Detect email addresses, IP addresses, card numbers and phone numbers in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"

_PREFILTER = re.compile("[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


class Mention(NamedTuple):
    """An identifier's span in a text, in code points, and its normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Mention]:
    """Return the valid leftmost, non-overlapping matches of each kind, ordered by kind and start.

    IP octets must be at most 255, card numbers need 16 to 19 digits and a valid Luhn checksum, and
    phone numbers need 8 to 15 digits. Invalid matches are not searched for valid substrings.
    """
    if not _PREFILTER.search(text):
        return []
    mentions = list(_find_emails(text))
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            mentions.append(Mention("ip", *match.span(), ".".join(octets)))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            mentions.append(Mention("card", *match.span(), digits))
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 8 <= len(digits) <= 15:
            mentions.append(Mention("phone", *match.span(), digits))
    return mentions


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Mention]:
    """Find emails by anchoring on ``@``; a forward scan is quadratic on long runs of letters."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Mention("email", start, cursor, text[start:cursor].lower())
