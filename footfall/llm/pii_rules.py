"""Rule-based PII detection. The rules always apply and run in time linear in the text length.

For each kind, the leftmost non-overlapping regex matches are validated. Matches that fail validation
are dropped without retrying a shorter match.
"""

import re
import string
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the kind, start and exclusive end (in code points) of each match, ordered by kind and then start."""
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid number."""
    return sum(
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]+", "", text)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain and extending left, to avoid retrying the regex at every letter."""
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return (
        16 <= len(digits := extract_digits(match)) <= 19
        and luhn_checksum(digits) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15
