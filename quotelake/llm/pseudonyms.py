"""Pseudonyms for personal data in texts that keep each value's format.

A keyed Feistel network permutes all values of one format among themselves.  A
card number becomes another valid card number, a date another date.  Equal
values get equal pseudonyms in every document, so they stay linked, and nobody
without the key can go back.  Only values that pass their own check (check digits,
calendar, ranges) are taken for personal data.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.llm.rows import map_texts, replace_texts

ROUNDS = 8
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = "0123456789abcdef"

_SHAPES = {
    "iban": r"[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?",
    "day": r"\d{4}-\d\d-\d\d | \d\d?[./]\d\d?[./]\d{4}",
    "social": r"\d{3}-\d\d-\d{4}",
    "card": r"\d(?:[ -]?\d){12,18}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4} | \+\d{1,3}(?:[ .-]?\d{2,4}){2,5}",
    "address": r"\d{1,3}(?:\.\d{1,3}){3}",
}
#: Kinds with check digits, which tell where a value ends even if a hyphen and more digits follow.
_CHECKED = ("iban", "card")
_NUMBERS = re.compile(
    r"(?<![\w.+-])(?:" + "|".join(f"(?P<{kind}>{shape}){'(?!-[^0-9])' if kind in _CHECKED else '(?!-)'}" for kind, shape in _SHAPES.items()) + r")(?!\w|\.\d)",
    re.VERBOSE,
)
_EACH = {kind: re.compile(shape, re.VERBOSE) for kind, shape in _SHAPES.items()}
#: How card numbers are written; among other numbers, only such groups are taken for one, or every tenth row of a table would be.
_CARD_GROUPS = re.compile(r"\d{13,19}|\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,4}(?:\1\d{3})?|\d{4}([ -]?)\d{6}\2\d{4,5}")
_EMAIL = re.compile(r"(?<![\w.%+-])(?P<local>[\w.%+-]+)(?=@[\w-]+(?:\.[\w-]+)+)")
_SECRET = re.compile(r"\b(?P<name>AKIA)(?P<value>[A-Z0-9]{16})\b|(?i:(?P<label>\b(?:password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?))(?P<word>[\w+/.-]{8,})")
_SECRET_HINT = re.compile(r"AKIA|(?i:passw|secret|token|api_?key)")


class Feistel:
    """A keyed permutation of digit strings, where every digit may have a radix of its own."""

    def __init__(self, key: bytes):
        self.key = key

    def permute(self, digits: list[int], radices: list[int], kind: str) -> list[int]:
        """Another string of the same radices; different strings never get the same one."""
        half = len(digits) // 2
        parts, sizes = [digits[:half], digits[half:]], [radices[:half], radices[half:]]
        for turn in range(ROUNDS):
            side = (turn + 1) % 2
            seen = f"{kind}/{radices}/{turn}/{parts[1 - side]}".encode()
            stream = hashlib.shake_256(len(self.key).to_bytes(4) + self.key + seen).digest(8 * len(parts[side]))
            parts[side] = [(d + int.from_bytes(stream[8 * i : 8 * i + 8])) % r for i, (d, r) in enumerate(zip(parts[side], sizes[side], strict=True))]
        return parts[0] + parts[1]

    def below(self, value: int, size: int, kind: str) -> int:
        """A permutation of the numbers below ``size``: values outside are permuted on until they fall inside."""
        root = int(size**0.5) + 1
        while True:
            high, low = self.permute([value // root, value % root], [root, root], kind)
            value = high * root + low
            if value < size:
                return value

    def characters(self, text: str, kind: str) -> str:
        """Digits stay digits, small letters small and capitals capital; lower-case hexadecimal stays that."""
        alphabets = [_HEX] if re.fullmatch("[0-9a-f]{16,}", text) else _ALPHABETS
        at = [(i, a, a.index(c)) for i, c in enumerate(text) for a in alphabets if c in a]
        changed = list(text)
        for (i, alphabet, _), digit in zip(at, self.permute([d for *_, d in at], [len(a) for _, a, _ in at], kind), strict=True):
            changed[i] = alphabet[digit]
        return "".join(changed)


def luhn_digit(digits: list[int]) -> int:
    """The check digit that follows the given digits of a card number."""
    return -sum(d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10


def _refill(pattern: str, digits: list[int]) -> str:
    left = iter(digits)
    return "".join(str(next(left)) if c.isascii() and c.isdigit() else c for c in pattern)


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c.isascii() and c.isdigit()]


def _card(text: str, cipher: Feistel) -> str | None:
    digits = _digits(text)
    if luhn_digit(digits[:-1]) != digits[-1] or not any(digits):
        return None
    body = digits[:1] + cipher.permute(digits[1:-1], [10] * (len(digits) - 2), "card")
    return _refill(text, [*body, luhn_digit(body)])


def _phone(text: str, cipher: Feistel) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ .-])|\+\d", text)
    prefix = country[0] if country else ""
    rest = text[len(prefix) :]
    digits = _digits(rest)
    if not 6 <= len(digits) <= 14:
        return None
    return prefix + _refill(rest, cipher.permute(digits, [10] * len(digits), "phone"))


def _address(text: str, cipher: Feistel) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    return ".".join(map(str, cipher.permute(parts, [256] * 4, "address")))


def _social(text: str, cipher: Feistel) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    area -= 1 + (area > 666)
    area, group, serial = cipher.permute([area, group - 1, serial - 1], [898, 99, 9999], "social")
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _day(text: str, cipher: Feistel) -> str | None:
    """Another date; with slashes the month comes first, unless only the other order gives a date."""
    mark = next(c for c in text if not c.isdigit())
    parts = [int(p) for p in re.split("[-./]", text)]
    day_first = mark == "/" and parts[0] > 12
    order, form = {"-": ((0, 1, 2), "%Y-%m-%d"), ".": ((2, 1, 0), "%d.%m.%Y"), "/": ((2, 1, 0), "%d/%m/%Y") if day_first else ((2, 0, 1), "%m/%d/%Y")}[mark]
    try:
        day = datetime.date(*(parts[i] for i in order)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    while True:
        day = cipher.below(day, _DAYS, "day")
        other = datetime.date.fromordinal(_FIRST_DAY + day)
        # a smaller day would read as a month, and two dates could get one pseudonym
        if not day_first or other.day > 12:
            return other.strftime(form)


def _iban_check(country: str, body: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97


def _iban(text: str, cipher: Feistel) -> str | None:
    plain = text.replace(" ", "")
    country, body = plain[:2], plain[4:]
    if len(plain) < 15 or _iban_check(country, body) != int(plain[2:4]):
        return None
    body = cipher.characters(body, "iban")
    left = iter(f"{country}{_iban_check(country, body):02}{body}")
    return "".join(c if c == " " else next(left) for c in text)


_CHANGES: dict[str, Callable[[str, Feistel], str | None]] = {
    "iban": _iban, "day": _day, "social": _social, "card": _card, "phone": _phone, "address": _address,
}


def _personal_value(text: str, match: re.Match, cipher: Feistel) -> tuple[int, str] | None:
    """Where the personal value at the start of ``match`` ends, and its pseudonym.

    A match may have taken in a number that follows the value.  If it fails its
    check, shorter ends between groups of digits are tried, as every kind.
    """
    changed = _CHANGES[match.lastgroup](match[0], cipher)
    if changed is not None:
        return match.end(), changed
    for end in [match.end(), *(match.start() + gap.start() for gap in reversed([*re.finditer(r"(?<=\w)[ -]", match[0])]))]:
        for kind, shape in _EACH.items():
            value = shape.fullmatch(text, match.start(), end)
            if not value or (kind == "card" and not _CARD_GROUPS.fullmatch(value[0])) or (text[end : end + 1] == "-" and kind not in _CHECKED):
                continue
            changed = _CHANGES[kind](value[0], cipher)
            if changed is not None:
                return end, changed
    return None


def _change_numbers(text: str, cipher: Feistel) -> tuple[str, int]:
    """The text with pseudonyms for all values made of digits, and their number."""
    parts, done, at = [], 0, 0
    while match := _NUMBERS.search(text, at):
        found = _personal_value(text, match, cipher)
        if found:
            parts += [text[done : match.start()], found[1]]
            done = at = found[0]
        else:
            at = match.start() + 1
    return "".join([*parts, text[done:]]), len(parts) // 2


def pseudonymize(text: str | None, cipher: Feistel) -> tuple[str | None, int]:
    """The text with a pseudonym for each personal value, and how many there were."""
    count = 0

    def local(match: re.Match) -> str:
        nonlocal count
        count += 1
        return cipher.characters(match[0], "email")

    def secret(match: re.Match) -> str:
        nonlocal count
        count += 1
        return (match["name"] or match["label"]) + cipher.characters(match["value"] or match["word"], "secret")

    if not text:
        return text, 0
    if _SECRET_HINT.search(text):
        text = _SECRET.sub(secret, text)
    if "@" in text:
        text = _EMAIL.sub(local, text)
    if re.search(r"\d\D{0,2}\d", text):
        text, numbers = _change_numbers(text, cipher)
        count += numbers
    return text, count


def pseudonymize_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id, text, n_values`` per row of ``docs (doc_id, text)``: the text with pseudonyms, and their number.

    Card, bank account, phone and social security numbers, internet addresses,
    dates, the local part of mail addresses, and secrets such as access keys are
    replaced.  Null and empty texts stay as they are.
    """
    cipher = Feistel(key)

    def change(texts: pa.Array) -> list[pa.Array]:
        changed = [pseudonymize(t, cipher) for t in texts.to_pylist()]
        return [pa.array([t for t, _ in changed], pa.string()), pa.array([n for _, n in changed], pa.int64())]

    return map_texts(docs, "text string, n_values long", change)


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in every text and all other columns as they are."""
    cipher = Feistel(key)
    return replace_texts(docs, lambda texts: pa.array([pseudonymize(t, cipher)[0] for t in texts.to_pylist()], texts.type))
