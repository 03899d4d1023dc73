"""Anchor strings for PII detection, and the parsers that expand them into spans.

A parser takes ASCII-lowercased text, the start and end offsets of one of its anchors, and
``floor``, the offset up to which it has already scanned. It returns the new floor and the detected
spans. Patterns are only matched at the anchor.
"""

import ipaddress
import re
import string
from collections.abc import Callable

Span = tuple[str, int, int]
Parsed = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], Parsed]

# The first four kinds have a strict format. The ``other_`` kinds cover their alternative formats.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *STRICT_KINDS,
    *(f"other_{kind}" for kind in STRICT_KINDS),
    *("login", "iban", "account", "ssn", "address"),
)

_MAILBOX_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?(?:[a-z0-9-]++(?:\.| ?[\[(]dot[\])] ?))+[a-z]{2,}"
)
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_IPV4_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_DIGIT_SEQUENCE_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS_PATTERN = re.compile(r"[0-9a-f:]*[0-9a-f]|:+")
_LOGIN_PATTERN = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_STREET_ADDRESS_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[a-z]?(?: [^\W\d][\w'.-]*){1,3}\Z"
)
_MAX_ADDRESS_LENGTH = 80
# Words that occur between a number and "road" in a sentence, but not in a street name.
_STREET_NAME_STOPWORDS = frozenset(
    ("a", "across", "down", "from", "in", "of", "on", "the", "to", "up")
)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS_PATTERN.findall(value))


def _find_run_start(
    text: str, end: int, floor: int, chars: frozenset[str] | str
) -> int:
    while end > floor and text[end - 1] in chars:
        end -= 1
    return end


def _parse_email(text: str, start: int, end: int, floor: int) -> Parsed:
    local_start = _find_run_start(text, start, floor, _MAILBOX_CHARS)
    domain = _DOMAIN_PATTERN.match(text, end)
    if local_start == start or not domain:
        return end, []
    return domain.end(), [("email", local_start, domain.end())]


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> Parsed:
    local_end = start - text.endswith(" ", floor, start)
    local_start = _find_run_start(text, local_end, floor, _MAILBOX_CHARS)
    domain = _OBFUSCATED_DOMAIN_PATTERN.match(text, end)
    if local_start == local_end or not domain:
        return end, []
    return domain.end(), [("other_email", local_start, domain.end())]


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> Parsed:
    match = _IPV4_PATTERN.match(text, start)
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    is_valid = match[1] and all(len(octet) == 3 and octet <= "255" for octet in octets)
    return match.end(), [("ip", *match.span())] if is_valid else []


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Parsed:
    ip_start = _find_run_start(text, start, floor, string.hexdigits)
    ip_end = _HEX_GROUPS_PATTERN.match(text, start).end()
    is_in_word = (
        text[ip_start - 1 : ip_start].isalnum() or text[ip_end : ip_end + 1].isalnum()
    )
    if is_in_word or sum(map(bool, text[ip_start:ip_end].split(":"))) < 3:
        return ip_end, []
    try:
        ipaddress.IPv6Address(text[ip_start:ip_end])
    except ValueError:
        return ip_end, []
    return ip_end, [("other_ip", ip_start, ip_end)]


def _parse_card(text: str, start: int, end: int, floor: int) -> Parsed:
    """Match a whole digit sequence as a card number, falling back to card numbers within it."""
    match = _DIGIT_SEQUENCE_PATTERN.match(text, start)
    digits = _extract_digits(match[0])
    if len(digits) < 14:
        return match.end(), []
    if 16 <= len(digits) <= 19 and passes_luhn(digits):
        return match.end(), [("card", *match.span())]
    groups = list(_DIGITS_PATTERN.finditer(text, *match.span()))
    spans = []
    for i, group in enumerate(groups):
        # Card numbers are written without separators or in one of these groupings.
        for layout in ([len(group[0])], [4, 4, 4, 4], [4, 6, 5], [4, 6, 4]):
            parts = groups[i : i + len(layout)]
            number = "".join(part[0] for part in parts)
            is_candidate = 14 <= len(number) <= 19 and (
                number[0] in "3456" or len(group[0]) >= 16
            )
            if (
                is_candidate
                and [len(part[0]) for part in parts] == layout
                and passes_luhn(number)
            ):
                spans.append(("other_card", group.start(), parts[-1].end()))
    return match.end(), spans


def _parse_phone(text: str, start: int, end: int, floor: int) -> Parsed:
    """Match an international phone number, using only the leading groups if more numbers follow."""
    match = _INTERNATIONAL_PHONE_PATTERN.match(text, start)
    if not match:
        return end, []
    n_digits, spans = 0, []
    for group in _DIGITS_PATTERN.finditer(text, *match.span()):
        n_digits += len(group[0])
        if 8 <= n_digits <= 15:
            kind = "phone" if group.end() == match.end() else "other_phone"
            spans = [(kind, start, group.end())]
    return match.end(), spans


def _parse_login(text: str, start: int, end: int, floor: int) -> Parsed:
    match = _LOGIN_PATTERN.match(text, end)
    return end, [("login", *match.span())] if match else []


def _parse_address(text: str, start: int, end: int, floor: int) -> Parsed:
    match = _STREET_ADDRESS_PATTERN.search(
        text, max(floor, start - _MAX_ADDRESS_LENGTH), start
    )
    if (
        not match
        or text[end : end + 1].isalnum()
        or _STREET_NAME_STOPWORDS & set(match[0].split())
    ):
        return end, []
    return end, [("address", match.start(), end)]


def _make_keyword_parser(
    kind: str, pattern: str, is_valid: Callable[[str], bool]
) -> Parser:
    """Build a parser that matches the longest valid sequence of groups following a keyword."""
    prefix_pattern = r"(?: (?:number|no\.?|is))*+[ :#=]{1,4}+"
    regex = re.compile(rf"{prefix_pattern}({pattern})(?![a-z0-9])")

    def parse(text: str, start: int, end: int, floor: int) -> Parsed:
        match = None if text[start - 1 : start].isalnum() else regex.match(text, end)
        value = match[1] if match else ""
        while value and not is_valid(value):
            value = value.rpartition(" ")[0]
        return end, (
            [(kind, match.start(1), match.start(1) + len(value))] if value else []
        )

    return parse


def _is_iban(value: str) -> bool:
    chars = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in chars[4:] + chars[:4])
    return len(chars) >= 15 and int(number) % 97 == 1


def _is_ssn(value: str) -> bool:
    digits = _extract_digits(value)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_parse_local_phone = _make_keyword_parser(
    "other_phone",
    r"[(0-9][ ().0-9-]{5,22}[0-9]",
    lambda value: 7 <= len(_extract_digits(value)) <= 15,
)
_parse_account = _make_keyword_parser(
    "account",
    r"[0-9](?:[ -]?[0-9]){5,19}",
    lambda value: len(_extract_digits(value)) >= 6,
)
_parse_iban = _make_keyword_parser(
    "iban", r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}", _is_iban
)
_parse_ssn = _make_keyword_parser("ssn", r"[0-9]{3}-?[0-9]{2}-?[0-9]{4}", _is_ssn)

ANCHORS: dict[Parser, tuple[str, ...]] = {
    _parse_email: ("@",),
    _parse_obfuscated_email: ("[at]", "(at)", "%40"),
    _parse_ipv4: tuple(string.digits),
    _parse_ipv6: (":",),
    _parse_card: tuple(string.digits),
    _parse_phone: ("+",),
    _parse_local_phone: ("tel", "telephone", "phone", "mobile", "fax", "sms"),
    _parse_login: ("://",),
    _parse_iban: ("iban",),
    _parse_account: ("account", "acct", "routing"),
    _parse_ssn: ("ssn", "social security"),
    _parse_address: (" street", " avenue", " road", " boulevard", " lane"),
}
