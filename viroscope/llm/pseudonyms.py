"""Format-preserving pseudonyms for personal data in texts.

Card, phone and identity numbers, network addresses, dates and e-mail names are replaced by
others of the same format.  A keyed Feistel network permutes all values of a format, so
a value has the same pseudonym in every document, no two values share one, and the key
turns pseudonyms back into values.  Numbers are checked first: a card number gets a
card number with a right check digit, a date gets a date.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.llm.storage import read

KINDS = ("email", "ip", "date", "card", "account", "phone")
ROUNDS = 8

_PHONE = r"(?<![\w+])(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
PHONE = re.compile(_PHONE, re.ASCII)
PERSONAL = re.compile(r"""
    (?<![\w.%+\u00c0-\u1fff-])(?P<email>[\w.%+\u00c0-\u1fff-]{1,64})@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+
  | (?<![\w:.])(?P<ip6>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4})(?![\w:])
  | (?<![\d.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)
  | (?<![\d.-])(?P<date>\d{4}-\d\d-\d\d | \d\d?[./]\d\d?[./]\d{4})(?![\d-])
  | (?<![\w+-])(?P<identity>\d{3}-\d\d-\d{4})(?!-?\w)
  | (?<![\w+])(?P<abroad>\+[1-9](?:[ ./()-]{0,3}\d){7,14})(?!\d)
  | (?<![\w.+-])(?P<national>0\d{1,4}(?:[ ]\d{2,4}){2,4})(?![ .-]?\d)
  | (?<!\d)(?P<card>\d(?:[ -]?\d){12,18})(?!\d)
  | (?P<phone>""" + _PHONE.replace("[ .-]", "[\\ .-]") + r""")
""", re.VERBOSE | re.ASCII)


# country codes have three digits but for these, and some countries' numbers have one length
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
LENGTHS = {"1": 10, "7": 10, "33": 9, "34": 9, "44": 10}


class Permutation:
    """Keyed permutations of the numbers below any limit."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, i: int, label: str, value: int, bits: int) -> int:
        data = f"{i}|{label}|{value}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key).digest(), "big") & ((1 << bits) - 1)

    def apply(self, value: int, limit: int, label: str, back: bool = False) -> int:
        """Permute ``value``; ``back`` undoes it.  Results at or above the limit are permuted again."""
        half = max(1, ((limit - 1).bit_length() + 1) // 2)
        label = f"{label}|{limit}"
        while True:
            left, right = value >> half, value & ((1 << half) - 1)
            for i in range(ROUNDS):
                if back:
                    left, right = right ^ self._round(ROUNDS - 1 - i, label, left, half), left
                else:
                    left, right = right, left ^ self._round(i, label, right, half)
            value = left << half | right
            if value < limit:
                return value


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _ends(text: str, least: int = 13) -> list[tuple[int, int]]:
    """Where groups of digits end, and how many digits the text has by then, if ``least`` or more."""
    found, n = [], 0
    for group in re.finditer(r"\d+", text):
        n += len(group[0])
        if n >= least:
            found.append((group.end(), n))
    return found


def _is_card(digits: str) -> bool:
    return check_digit(digits[:-1]) == digits[-1]


def _number_end(match: re.Match) -> int | None:
    """Where a long number ends: before an address or date, and with the first groups that make a card."""
    text, start = match.string, match.start()
    ends = _ends(match[0])
    for group in re.finditer(r"(?<=[ -])\d+", match[0]):
        other = PERSONAL.match(text, start + group.start())
        if other and other.lastgroup in ("ip", "date"):
            ends = [(end, n) for end, n in ends if end < group.start()]
            break
    digits = re.sub(r"\D", "", match[0])
    cards = [end for end, n in ends if _is_card(digits[:n])]
    return start + (cards[0] if cards else ends[-1][0]) if ends else None


def _abroad_end(match: re.Match) -> int | None:
    """Where a number with a country code ends; None if it has fewer than 7 or more than 12 digits after the code."""
    code = COUNTRY.match(re.sub(r"\D", "", match[0]))[0]
    ends = [(end, n - len(code)) for end, n in _ends(match[0], len(code) + 7) if n <= len(code) + 12]
    whole = [end for end, n in ends if n == LENGTHS.get(code)]
    # digits before a point or slash belong to an address or date that follows
    apart = [end for end, _ in ends if not re.match(r"[./:]\d", match.string[match.start() + end:])]
    found = whole or apart[-1:] or [end for end, _ in ends[-1:]]
    return match.start() + found[0] if found else None


def _fill(pattern: str, digits: str) -> str:
    """Put new digits where a string had digits; the first ones stay if there are fewer new ones."""
    places = [i for i, c in enumerate(pattern) if c.isdigit()][-len(digits):]
    out = list(pattern)
    for i, digit in zip(places, digits):
        out[i] = digit
    return "".join(out)


def _day(text: str) -> tuple[datetime.date, Callable[[datetime.date], str]] | None:
    """The date a string names, and how to write another one the same way."""
    parts = re.split(r"([./-])", text)
    numbers, mark = [int(p) for p in parts[::2]], parts[1]
    orders = {"-": ("ymd",), ".": ("dmy",), "/": ("mdy", "dmy")}[mark]
    if parts[1] != parts[3]:
        return None
    for order in orders:
        found = dict(zip(order, numbers))
        try:
            day = datetime.date(found["y"], found["m"], found["d"])
        except ValueError:
            continue
        if 1900 <= day.year < 2100:
            return day, lambda new, order=order: mark.join(
                {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}[c] for c in order)
    return None


_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY


def pseudonym(kind: str, text: str, permute: Permutation, back: bool = False) -> tuple[str, str] | None:
    """The kind a string turns out to be and its pseudonym; None if it isn't personal data."""
    digits = re.sub(r"\D", "", text)
    if kind == "ip6":
        try:
            address = ipaddress.IPv6Address(text)
        except ValueError:
            return None
        if len(re.sub(":", "", text)) < 4:              # more likely code than an address
            return None
        return "ip", str(ipaddress.IPv6Address(permute.apply(int(address), 1 << 128, kind, back)))
    if kind == "national":
        if not 9 <= len(digits) <= 11:
            return None
        # the leading 0 stays
        return "phone", _fill(text, f"0{permute.apply(int(digits[1:]), 10 ** (len(digits) - 1), kind, back):0{len(digits) - 1}}")
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        new = permute.apply(int.from_bytes(bytes(parts), "big"), 1 << 32, kind, back)
        return kind, ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "date":
        day = _day(text)
        if not day:
            return None
        new = day[0].toordinal() - _FIRST_DAY
        while True:
            new = permute.apply(new, _DAYS, kind, back)
            written = day[1](datetime.date.fromordinal(_FIRST_DAY + new))
            # 25/12/2020 can only be read day first, and so must its pseudonym
            if _day(written)[0].toordinal() == _FIRST_DAY + new:
                return kind, written
    if kind == "card":
        # a pseudonym whose first groups would make a card by themselves is permuted again
        shorter = [n for _, n in _ends(text) if n < len(digits)]
        body = digits[:-1]
        if _is_card(digits):
            while True:
                body = f"{permute.apply(int(body), 10 ** len(body), kind, back):0{len(body)}}"
                if not any(_is_card(body[:n]) for n in shorter):
                    return kind, _fill(text, body + check_digit(body))
        # long numbers that are no cards stay so
        while True:
            digits = f"{permute.apply(int(digits), 10 ** len(digits), 'account', back):0{len(digits)}}"
            if not any(_is_card(digits[:n]) for n in [*shorter, len(digits)]):
                return "account", _fill(text, digits)
    if kind == "identity":
        return "account", _fill(text, f"{permute.apply(int(digits), 10 ** 9, kind, back):09}")
    if kind == "phone":
        # the country code stays
        local = digits[len(COUNTRY.match(digits)[0]):] if text[0] == "+" else digits[-10:]
        return kind, _fill(text, f"{permute.apply(int(local), 10 ** len(local), kind, back):0{len(local)}}")
    # names in addresses: letters stay letters and digits stay digits
    sizes = [(ord("0"), 10) if c.isdigit() else (ord("a"), 26) if "a" <= c <= "z" else (ord("A"), 26)
             if "A" <= c <= "Z" else (ord(c), 1) for c in text]
    value, limit = 0, 1
    for c, (base, size) in zip(text, sizes):
        value, limit = value * size + ord(c) - base, limit * size
    value, out = permute.apply(value, limit, kind + re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text))), back), []
    for base, size in reversed(sizes):
        value, rest = divmod(value, size)
        out.append(chr(base + rest))
    return kind, "".join(reversed(out))


def replace(text: str, permute: Permutation, back: bool = False) -> tuple[str, dict[str, int]]:
    """Replace all personal data of a text; also returns how many of each kind."""
    found: dict[str, int] = {}
    out, done, at = [], 0, 0
    while match := PERSONAL.search(text, at):
        kind, at = match.lastgroup, match.end()
        start, end = match.span(kind)
        if kind == "card":
            end = _number_end(match)
            if end is None:         # too short without the address or date that follows
                match = PHONE.match(text, start)
                if not match:
                    at = start + re.match(r"\d+", text[start:]).end()
                    continue
                kind, end = "phone", match.end()
            at = end
        if kind == "abroad":
            kind, end = "phone", _abroad_end(match)
            if end is None:
                at = start + 1
                continue
            at = end
        result = pseudonym(kind, text[start:end], permute, back)
        if result:
            found[result[0]] = found.get(result[0], 0) + 1
            out += [text[done:start], result[1]]
            done = end
    return "".join([*out, text[done:]]), found


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``replaced``, a map from kind to count.

    Texts without digits or ``@`` never leave the JVM.  A null text stays null and gets an
    empty map; repeated rows are treated alike; a column ``replaced`` of ``docs`` is replaced.
    """
    docs = docs.drop("replaced")
    permute = Permutation(key)
    result = T.StructType([T.StructField("text", T.StringType()),
                           T.StructField("replaced", T.MapType(T.StringType(), T.IntegerType()))])

    @F.arrow_udf(result)
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            rows = []
            for value in column:
                value = value.as_py()
                new, found = (None, {}) if value is None else replace(value, permute)
                rows.append({"text": new, "replaced": list(found.items())})
            yield pa.array(rows, pa.struct([("text", pa.string()), ("replaced", pa.map_(pa.string(), pa.int32()))]))

    done = docs.withColumn("_new", run(F.when(F.col(text).rlike("[0-9@]"), F.col(text))))
    return done.select(*[F.coalesce("_new.text", F.col(text)).alias(text) if c == text else F.col(f"`{c}`")
                         for c in docs.columns], F.col("_new.replaced").alias("replaced"))


def pseudonymise_documents(spark: SparkSession, folder: str, key: bytes = b"example key: pass your own") -> DataFrame:
    """Replace personal data in all ``documents``."""
    return pseudonymise(read(spark, folder, "documents").select("doc_id", "text"), key).select(
        "doc_id", "text", *[F.coalesce(F.element_at("replaced", F.lit(k)), F.lit(0)).alias(f"n_{k}") for k in KINDS])
