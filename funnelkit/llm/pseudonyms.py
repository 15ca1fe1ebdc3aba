"""Format-preserving pseudonyms for personal numbers, addresses and dates.

Each value found in a text is checked (Luhn sum, calendar, octets, number
plan), read as a number within the set of all valid values of its format, and
replaced by its image under a keyed permutation of that set. The same value
gives the same pseudonym in every document and layout, so records stay linked;
without the key nothing leads back. With the key, :func:`restore` undoes it.

The permutation is a Feistel network over the smallest even number of bits
that holds the set, repeated until the result falls inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.llm.common import Memo

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days

#: One alternative per kind; what looks alike but isn't valid stays as it is.
PERSONAL = re.compile(r"""
    (?P<email>(?u:(?<![\w.+-])[^\W_][\w.+-]*)@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}\b)
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
  | (?P<date>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\w/-]|\.\d))
  | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?!\w|-\d))
  | (?P<phone>(?<![\w+])(?:1[ .-]?)?(?:\([2-9]\d\d\)[ ]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\w|-\d)
           | (?<![\w+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w|-\d)
           | (?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){4,14}(?<=\d\d)(?!\w|-\d))
""", re.VERBOSE | re.ASCII)

#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}", re.ASCII)

#: A text without any of these has nothing to replace.
HINT = re.compile(r"@|\d[\d ().+/-]{5,}\d", re.ASCII)


LETTERS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _alike(char: str) -> str:
    """Characters that may stand for ``char``: digits, letters of its case, or beyond ASCII those with nearby codes."""
    near = (chr(c) for c in range(ord(char) & ~63, (ord(char) | 63) + 1)) if char.isalpha() else ()
    return next((s for s in LETTERS if char in s), None) \
        or "".join(c for c in near if c.isalpha() and c.islower() == char.islower() and not c.isascii()) or char


@lru_cache(maxsize=1)
def _days() -> tuple[dict[date, tuple[int, int]], dict[int, list[date]]]:
    """All days of 1900 to 2099 by kind, and the kind and place of each.

    Days of a kind have as many digits in their day and month and can be read
    the same way round, so one may stand for another in any layout.
    """
    kinds: dict[int, list[date]] = {}
    place = {}
    for n in range(DAYS):
        day = FIRST_DAY + timedelta(n)
        kind = 2 * ((day.day > 9) + (day.day > 12)) + (day.month > 9)
        place[day] = kind, len(kinds.setdefault(kind, []))
        kinds[kind].append(day)
    return place, kinds


class Feistel:
    """A keyed permutation of 0 .. size-1 for any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, kind: str, size: int, i: int, half: int, bits: int) -> int:
        said = f"{kind}/{size}/{i}/{half}".encode()
        return int.from_bytes(blake2b(said, key=self.key, digest_size=(bits + 7) // 8).digest()) & (1 << bits) - 1

    def permute(self, kind: str, value: int, size: int, back: bool = False) -> int:
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << bits) - 1
        while True:
            left, right = value >> bits, value & mask
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = right ^ self._round(kind, size, i, left, bits), left
                else:
                    left, right = right, left ^ self._round(kind, size, i, right, bits)
            value = left << bits | right
            if value < size:
                return value


def _luhn(digits: list[int]) -> int:
    """Check digit that completes ``digits``."""
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


def _fill(text: str, digits: list[int]) -> str:
    """``text`` with its digits replaced in order, its layout kept."""
    new = iter(digits)
    return re.sub("[0-9]", lambda _: str(next(new)), text)


class Pseudonyms:
    """Replace the personal values of a text by pseudonyms, or back."""

    def __init__(self, key: bytes, back: bool = False):
        self.feistel, self.back = Feistel(key), back
        self.memo = Memo(lambda found: getattr(self, found[0])(found[1]), 100_000)

    def _mixed(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """Permute values that each run from 0 to below their size, all together."""
        number = total = 0
        for value, size in zip(values, sizes):
            number, total = number * size + value, (total or 1) * size
        number, out = self.feistel.permute(kind, number, total, self.back), []
        for size in reversed(sizes):
            number, value = divmod(number, size)
            out.append(value)
        return out[::-1]

    def email(self, text: str) -> str:
        """The name before the @ changes letter for letter and digit for digit; the domain stays."""
        name, _, domain = text.partition("@")
        kinds = [_alike(c) for c in name]
        places = self._mixed("email", [k.index(c) for k, c in zip(kinds, name)], [len(k) for k in kinds])
        return "".join(k[i] for k, i in zip(kinds, places)) + "@" + domain

    def ip(self, text: str) -> str:
        parts = [int(x) for x in text.split(".")]
        return ".".join(map(str, self._mixed("ip", parts, [256] * 4))) if max(parts) < 256 else text

    def date(self, text: str) -> str:
        """A day of 1900 to 2099; in dates that end in the year the day comes first unless only the month can."""
        fields = re.split("[./-]", text)
        a, b, c = map(int, fields)
        order = "ymd" if "-" in text else "mdy" if b > 12 else "dmy"
        found = dict(zip(order, (a, b, c)))
        try:
            kind, place = _days()[0][date(found["y"], found["m"], found["d"])]
        except (ValueError, KeyError):
            return text
        days = _days()[1][kind]
        new = days[self.feistel.permute(f"date{kind}", place, len(days), self.back)]
        parts = {"y": new.year, "m": new.month, "d": new.day}
        mark = next(c for c in text if not c.isdigit())
        return mark.join(f"{parts[o]:0{len(f)}d}" for o, f in zip(order, fields))

    def ssn(self, text: str) -> str:
        """Areas 001 to 665 and 667 to 899, groups from 01, serials from 0001."""
        area, group, serial = map(int, text.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return text
        area, group, serial = self._mixed("ssn", [area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999])
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def card(self, text: str) -> str:
        """The first digit (the network) stays and the last is the Luhn check digit."""
        digits = [int(c) for c in text if c.isdigit()]
        if _luhn(digits[:-1]) != digits[-1]:
            return text
        body = digits[:1] + self._mixed(f"card{digits[0]}", digits[1:-1], [10] * (len(digits) - 2))
        return _fill(text, [*body, _luhn(body)])

    def phone(self, text: str) -> str:
        """The country code stays; area codes and exchanges of the North American plan still begin with 2 to 9.

        Numbers with +1 outside that plan change digit for digit and stay outside it, so that they can be told apart.
        """
        digits = [int(c) for c in text if c.isdigit()]
        american = len(digits) == 10 and text[0] != "+" or len(digits) == 11 and digits[0] == 1
        if american and min(digits[-10], digits[-7]) >= 2:
            own, sizes, least = digits[-10:], [8, 10, 10] * 2 + [10] * 4, [2, 0, 0] * 2 + [0] * 4
            new = self._mixed("phone", [d - m for d, m in zip(own, least)], sizes)
            return _fill(text, digits[:-10] + [d + m for d, m in zip(new, least)])
        if len(digits) < 8:
            return text
        code = len(COUNTRY.match("".join(map(str, digits)))[0])
        own = digits[code:]
        while True:
            own = self._mixed(f"phone{digits[:code]}", own, [10] * len(own))
            if not american or min(own[0], own[3]) < 2:
                return _fill(text, digits[:code] + own)

    def replace(self, text: str | None) -> str | None:
        if not text or not HINT.search(text):
            return text
        return PERSONAL.sub(lambda m: self.memo[m.lastgroup, m[0]], text)


@lru_cache(maxsize=2)
def _pseudonyms(key: bytes, back: bool) -> Pseudonyms:
    return Pseudonyms(key, back)


def pseudonymize(text: Column, key: bytes, back: bool = False) -> Column:
    """Whole texts with e-mail names, IP addresses, dates, social-security, card and phone numbers replaced.

    A null text stays null. ``key`` has 1 to 64 bytes and is the only secret.
    """

    @F.arrow_udf("string")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = _pseudonyms(key, back)
        for batch in batches:
            yield pa.array([names.replace(x.as_py()) for x in batch], pa.string())

    return replaced(text)


def restore(text: Column, key: bytes) -> Column:
    """Undo :func:`pseudonymize` with the same key."""
    return pseudonymize(text, key, back=True)
