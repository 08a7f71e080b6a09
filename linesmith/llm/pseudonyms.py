"""Personal data replaced by pseudonyms of the same format.

A valid number, date or address is one of finitely many of its format. A keyed Feistel network
permutes them, so the same value gets the same pseudonym in every document, two values never
share one, check digits stay right, and whoever holds the key can turn the pseudonyms back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]*@(?=[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", re.ASCII)
# Stretches that may hold several bank accounts, or several numbers, side by side.
ACCOUNTS = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,}(?!\w)", re.ASCII)
NUMBERS = re.compile(r"(?<![\w.+-])[+(]?[0-9][0-9 ().:/-]{5,}[0-9](?:(?![\w-]|\.\d)|(?=T\d\d:))", re.ASCII)

IBAN = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.ASCII)
ADDRESS = re.compile(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})", re.ASCII)
DATE = re.compile(r"(\d{4})([-/.])(\d{2})\2(\d{2})|(\d{2})([-/.])(\d{2})\6(\d{4})", re.ASCII)
SOCIAL = re.compile(r"(?!000|666|9)(\d{3})-(?!00)(\d{2})-(?!0000)(\d{4})", re.ASCII)
AREAS = [a for a in range(1, 900) if a != 666]
CARD = r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?|\d{4}([ -])\d{6}\2\d{4,5}"

# Layouts that are clear beside other numbers, in the order in which they are tried at a place.
CLEAR = [
    re.compile(rule, re.ASCII)
    for rule in (
        r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
        r"(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})(?!\d)",
        r"\d{3}-\d{2}-\d{4}(?!-?\d)",
        r"\d{13,19}(?!\.?\d)",
        r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{1,3}(?![.:/]?\d)",
        r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?!\.?\d)",
        r"\d{4}([ -])\d{6}\1\d{4,5}(?!\.?\d)",
    )
]
PHONES = [
    re.compile(rule + r"(?![.:/-]?\d)", re.ASCII)
    for rule in (
        r"(?:\+\d{1,3}[ -]?)?(?:\(\d{3}\)[ -]?|\d{3}[ -])\d{3}[ -]\d{4}",
        r"(?:\+\d{1,3}[ -]?)?\(\d{1,5}\)[ -]?\d{3,4}[ -]?\d{3,5}",
        r"\d{3,5}[ -]\d{6,8}",
        r"\d{3}-\d{4}",
    )
]
GROUPS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, repeated until it lands among them."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            source = left if back else right
            data = f"{tweak}:{size}:{i}:{source}".encode()
            noise = int.from_bytes(hashlib.blake2b(data, key=key, digest_size=(half + 7) // 8).digest(), "big") & mask
            left, right = (right ^ noise, left) if back else (right, left ^ noise)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, tweak: str, back: bool = False) -> str:
    """Permute the texts that have the same kinds of characters in the same places."""
    alphabets = [next((g for g in GROUPS if c in g), c) for c in text]
    value, size = 0, 1
    for char, group in zip(text, alphabets):
        value, size = value * len(group) + group.index(char), size * len(group)
    value, out = permute(value, size, key, tweak, back), []
    for group in reversed(alphabets):
        value, place = divmod(value, len(group))
        out.append(group[place])
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that makes the number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _spaced(pattern: str, chars: str) -> str:
    """Put characters back into the places that letters and digits had."""
    rest = iter(chars)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def _date(found: str) -> tuple[int, str] | None:
    """The day that a date names, counted from the first one, and its notation, if it is among those replaced.

    Dates that end with the year are read day first, and month first only where that is no date.
    """
    m = DATE.fullmatch(found)
    sign = m[2] or m[6]
    for order in ("Ymd",) if m[1] else ("dmY", "mdY"):
        notation = sign.join(f"%{x}" for x in order)
        parts = dict(zip(order, map(int, found.split(sign))))
        try:
            number = datetime.date(parts["Y"], parts["m"], parts["d"]).toordinal()
        except ValueError:
            continue
        return (number - FIRST_DAY, notation) if FIRST_DAY <= number <= LAST_DAY else None
    return None


def _kind(found: str) -> str | None:
    """The format in which a number-like text is valid."""
    if m := ADDRESS.fullmatch(found):
        return "address" if all(int(x) < 256 and str(int(x)) == x for x in m.groups()) else None
    if DATE.fullmatch(found):
        return None if _date(found) is None else "date"
    if SOCIAL.fullmatch(found):
        return "social"
    digits = re.sub(r"\D", "", found)
    if re.fullmatch(r"\d+(?:[ -]\d+)*", found) and 13 <= len(digits) <= 19:
        # A card number written in one piece has no part outside it.
        whole = found == digits or not re.search(r"\d{13}", found)
        return "card" if whole and luhn_digit(digits[:-1]) == digits[-1] else None
    if 7 <= len(digits) <= 15 and re.fullmatch(r"\+?\d{0,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d[\d -]*", found) and re.search(r"[+( -]", found):
        return "phone"
    return None


def _pseudonym(kind: str, found: str, key: bytes, back: bool) -> str:
    """The pseudonym of a text that is valid in the format ``kind``."""
    if kind == "email":
        return permute_text(found[:-1], key, kind, back) + "@"
    if kind == "iban":
        plain = found.replace(" ", "")
        account = permute_text(plain[4:], key, kind, back)
        return _spaced(found, plain[:2] + _iban_check(plain[:2], account) + account)
    if kind == "address":
        value = int.from_bytes(bytes(map(int, found.split("."))), "big")
        return ".".join(map(str, permute(value, 1 << 32, key, kind, back).to_bytes(4, "big")))
    if kind == "date":
        number, notation = _date(found)
        while True:
            number = permute(number, LAST_DAY - FIRST_DAY + 1, key, kind, back)
            new = datetime.date.fromordinal(FIRST_DAY + number).strftime(notation)
            # A month-first date gets one that can't be read day first either.
            if _date(new) == (number, notation):
                return new
    if kind == "social":
        area, group, serial = map(int, found.split("-"))
        value = (AREAS.index(area) * 99 + group - 1) * 9999 + serial - 1
        rest, serial = divmod(permute(value, len(AREAS) * 99 * 9999, key, kind, back), 9999)
        return f"{AREAS[rest // 99]:03d}-{rest % 99 + 1:02d}-{serial + 1:04d}"
    digits = re.sub(r"\D", "", found)
    if kind == "card":
        new = permute_text(digits[:-1], key, kind, back)
        return _spaced(found, new + luhn_digit(new))
    # The country code stays; the rest is permuted among numbers of the same length.
    keep = len(re.match(r"\+?(\d{0,3})(?=[ (-])|", found)[1] or "") if found[0] == "+" else 0
    return _spaced(found, digits[:keep] + permute_text(digits[keep:], key, kind, back))


Value = tuple[int, int, str]


def _emails(found: str) -> list[Value]:
    return [(0, len(found), "email")]


def _accounts(found: str) -> list[Value]:
    """Valid bank accounts, each as long as it can be."""
    out, at = [], 0
    for head in re.finditer(r"(?<!\w)[A-Z]{2}[0-9]{2}", found, re.ASCII):
        if head.start() < at or not (m := IBAN.match(found, head.start())):
            continue
        for end in [m.end(), *(i for i in range(m.end() - 1, m.start(), -1) if found[i] == " ")]:
            plain = found[m.start() : end].replace(" ", "")
            if 15 <= len(plain) <= 34 and _iban_check(plain[:2], plain[4:]) == plain[2:4]:
                out.append((m.start(), end, "iban"))
                at = end
                break
    return out


def _clear(found: str, rules: list[re.Pattern]) -> list[Value]:
    """Valid values in one of the layouts, from the left."""
    out, at, end = [], 0, -1
    while start := re.compile(r"(?<!\d)[+(]?\d").search(found, at):
        at = start.start()
        # After a dash or dot, a value begins only where another one has ended.
        if at == end + 1 or at == 0 or found[at - 1] not in ".-":
            tried = (m for rule in rules if (m := rule.match(found, at)))
            if hit := next(((m.end(), kind) for m in tried if (kind := _kind(m[0]))), None):
                out.append((at, *hit))
                at = end = hit[0]
                continue
        at = start.end()
    return out


def _between(found: str, values: list[Value]) -> list[tuple[int, int]]:
    """The stretches outside the values that begin and end like a number."""
    edges = [0, *(x for start, end, _ in values for x in (start, end)), len(found)]
    parts = (re.compile(r"[+(]?\d(?:.*\d)?").search(found, a, b) for a, b in zip(edges[::2], edges[1::2]))
    return [m.span() for m in parts if m]


def _numbers(found: str) -> list[Value]:
    """The values in a stretch of numbers: the whole, unless its parts explain every digit or the whole is none."""
    values = _clear(found, CLEAR)
    for start, end in _between(found, values):
        part = found[start:end]
        if values and (kind := _kind(part)):
            values.append((start, end, kind))
        elif not re.fullmatch(CARD, part):
            values += [(start + a, start + b, kind) for a, b, kind in _clear(part, PHONES)]
    values.sort()
    whole = _kind(found)
    return [(0, len(found), whole)] if whole and (len(values) < 2 or _between(found, values)) else values


STEPS = ((EMAIL, _emails), (ACCOUNTS, _accounts), (NUMBERS, _numbers))


def _replaced(found: str, values: list[Value], find: Callable[[str], list[Value]], key: bytes, back: bool) -> list[str]:
    """Pseudonyms of the values in a stretch.

    Where they would be read as other values than those replaced, they are replaced again, until
    the stretch reads as before. So the way back finds the same values.
    """
    edges = [0, *(x for start, end, _ in values for x in (start, end)), len(found)]
    parts = [found[a:b] for a, b in zip(edges, edges[1:])]
    while True:
        parts[1::2] = [_pseudonym(kind, part, key, back) for part, (_, _, kind) in zip(parts[1::2], values)]
        ends = list(accumulate(map(len, parts)))
        if find("".join(parts)) == [(a, b, kind) for a, b, (_, _, kind) in zip(ends[::2], ends[1::2], values)]:
            return parts[1::2]


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """The text with pseudonyms (with ``back``: with the values they stand for), and the kinds replaced."""
    kinds: list[str] = []

    def run(text: str, step: int) -> str:
        """Replace what one step finds, and leave the text between to the next steps."""
        if step == len(STEPS):
            return text
        rule, find = STEPS[step]
        out, at = [], 0
        for match in rule.finditer(text) if step or "@" in text else ():
            if values := find(match[0]):
                for (start, end, kind), new in zip(values, _replaced(match[0], values, find, key, back)):
                    out += [run(text[at : match.start() + start], step + 1), new]
                    kinds.append(kind)
                    at = match.start() + end
        return "".join([*out, run(text[at:], step + 1)])

    return run(text, 0), kinds


def pseudonymise_documents(
    docs: DataFrame, key: bytes, back: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, ``text`` with pseudonyms, and ``kinds``, the kinds of data replaced, for every row.

    Replaced are valid card numbers, bank accounts, social security numbers, phone numbers,
    internet addresses, dates from 1900 to 2099 (year, day or month first), and the names before the @ of e-mail addresses.
    Numbers that fail their check are left alone. A null text stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if t is None else pseudonymise(t, key, back) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([t for t, _ in done], pa.string()), pa.array([k for _, k in done], pa.list_(pa.string()))],
                ["id", "text", "kinds"],
            )

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id bigint, text string, kinds array<string>")
