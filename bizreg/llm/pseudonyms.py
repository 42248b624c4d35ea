"""Replace personal data in texts by pseudonyms of the same format.

Numbers, addresses and dates are mapped by a keyed Feistel network over exactly
the values their format allows. Under one key equal values get equal pseudonyms
in every document, so links survive, while different values stay different.
Card and bank numbers keep valid check digits, dates stay dates.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

ROUNDS = 8
KEY_SETTING = "spark.bizreg.pseudonym.key"
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

_FOUND = re.compile(r"""
    (?P<secret>(?<![A-Za-z])(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s*[=:]\s*["']?[A-Za-z0-9+/_-]{12,})
  | (?P<email>(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?P<date>\b(?:\d{4}-\d\d-\d\d|\d{1,2}[./]\d{1,2}[./]\d{4})\b)
  | (?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)
            | (?<![\w(])\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?!\d) | (?<![\w-])\d{3}-\d{3}-\d{4}(?![\d-]))
  | (?P<national_id>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w]))
""", re.X)
_HINT = re.compile(r"\d\d|@|[=:]")  # a text with none of these holds nothing to replace


class FormatCipher:
    """Keyed permutations of the integers below a size, and of values of a fixed format."""

    def __init__(self, key: bytes) -> None:
        self._key = hashlib.blake2b(key, digest_size=32).digest()

    def number(self, value: int, size: int, format_name: str) -> int:
        """Permute the integers below ``size``: a Feistel network over a grid, walked on while outside."""
        left_size = max(2, isqrt(size - 1) + 1)
        right_size = -(-size // left_size)
        while True:
            left, right = value // right_size, value % right_size
            for k in range(0, ROUNDS, 2):
                left = (left + self._round(k, right, format_name, size)) % left_size
                right = (right + self._round(k + 1, left, format_name, size)) % right_size
            value = left * right_size + right
            if value < size:
                return value

    def _round(self, k: int, half: int, format_name: str, size: int) -> int:
        text = f"{k}|{half}|{format_name}|{size}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self._key, digest_size=32).digest(), "big") if size < 1 << 400 else \
            int.from_bytes(hashlib.shake_256(self._key + text).digest(size.bit_length() // 8 + 8), "big")

    def symbols(self, value: str, format_name: str, alphabets: Callable[[str], str] | None = None) -> str:
        """Permute a string position by position's alphabet: digits stay digits, letters stay letters of their case."""
        kinds = [(alphabets or _alphabet)(c) for c in value]
        number, size = 0, 1
        for c, kind in zip(value, kinds, strict=True):
            if kind:
                number, size = number * len(kind) + kind.index(c), size * len(kind)
        if size < 2:
            return value
        number = self.number(number, size, format_name)
        out = []
        for c, kind in zip(reversed(value), reversed(kinds), strict=True):
            if kind:
                number, digit = divmod(number, len(kind))
                c = kind[digit]
            out.append(c)
        return "".join(reversed(out))


def _alphabet(c: str) -> str:
    for kind in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if c in kind:
            return kind
    return ""


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    """Put new digits in place of a value's digits, keeping its separators."""
    source = iter(digits)
    return re.sub(r"\d", lambda _: next(source), pattern)


def _card(value: str, cipher: FormatCipher) -> str:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return value  # not a card number
    body = cipher.symbols(digits[:-1], "card")
    return _refill(value, body + luhn_digit(body))


def _iban(value: str, cipher: FormatCipher) -> str:
    compact = value.replace(" ", "")

    def remainder(body: str, check: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + compact[:2] + check)) % 97

    if remainder(compact[4:], compact[2:4]) != 1:
        return value  # not an account number
    body = cipher.symbols(compact[4:], "iban")
    source = iter(compact[:2] + f"{98 - remainder(body, '00'):02d}" + body)
    return re.sub(r"[A-Z0-9]", lambda _: next(source), value)


def _date(value: str, cipher: FormatCipher) -> str:
    numbers = [int(x) for x in re.split(r"\D", value)]
    iso = "-" in value
    for year, month, day, swapped in ([(*numbers, False)] if iso else [(*numbers[::-1], False), (numbers[2], numbers[0], numbers[1], True)]):
        try:
            at = date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if not 0 <= at < _DAYS:
            return value
        new = date.fromordinal(_FIRST_DAY + cipher.number(at, _DAYS, "date"))
        mark = "." if "." in value else "/"
        first, second = (new.month, new.day) if swapped else (new.day, new.month)
        return new.isoformat() if iso else f"{first:02d}{mark}{second:02d}{mark}{new.year}"
    return value  # no such day


def _ip(value: str, cipher: FormatCipher) -> str:
    parts = [int(x) for x in value.split(".")]
    if max(parts) > 255:
        return value
    number = cipher.number(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
    return ".".join(map(str, number.to_bytes(4, "big")))


def _email(value: str, cipher: FormatCipher) -> str:
    kept = value.rfind(".")  # the top-level domain stays
    return cipher.symbols(value[:kept].lower(), "email") + value[kept:]


def _secret(value: str, cipher: FormatCipher) -> str:
    found = re.match(r"(?s)(.*?[=:]\s*[\"']?)(.*)", value)
    hexadecimal = next((h for h in ("0123456789abcdef", "0123456789ABCDEF") if set(found[2]) <= set(h)), "")
    return found[1] + cipher.symbols(found[2], "secret", (lambda _: hexadecimal) if hexadecimal else None)


def _digits(value: str, cipher: FormatCipher) -> str:
    digits = re.sub(r"\D", "", value)
    kept = 1 if value[0] == "+" else 0  # no country code begins with a zero
    return _refill(value, digits[:kept] + cipher.symbols(digits[kept:], "digits"))


_REPLACE = {"secret": _secret, "email": _email, "iban": _iban, "date": _date, "ip": _ip, "phone": _digits,
            "national_id": _digits, "card": _card}


def pseudonymiser(key: bytes) -> Callable[[str | None], tuple[str | None, int]]:
    """A function that returns a text with its personal data replaced, and the number of values replaced."""
    cipher = FormatCipher(key)
    known = lru_cache(maxsize=100_000)(lambda kind, value: _REPLACE[kind](value, cipher))

    def replace(text: str | None) -> tuple[str | None, int]:
        if not text or not _HINT.search(text):
            return text, 0
        changed = 0

        def one(found: re.Match) -> str:
            nonlocal changed
            new = known(found.lastgroup, found[0])
            changed += new != found[0]
            return new

        return _FOUND.sub(one, text), changed

    return replace


def session_key(spark: SparkSession) -> bytes:
    """The secret key in the session's ``spark.bizreg.pseudonym.key``; without one, a random key that nobody keeps.

    Give a key to keep values linked from one run to the next.
    """
    given = spark.conf.get(KEY_SETTING, None)
    return given.encode() if given else secrets.token_bytes(32)


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``. Null texts stay null; rows and order stay."""
    @F.pandas_udf(StructType([StructField("text", StringType()), StructField("n", IntegerType())]))
    def replaced(texts: pd.Series) -> pd.DataFrame:
        replace = pseudonymiser(key)
        return pd.DataFrame([replace(t) for t in texts], columns=["text", "n"])

    new = docs.select(F.struct("*").alias("row"), replaced("text").alias("new"))
    others = [F.col("new.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return new.select(*others, F.col("new.n").alias("n_replaced"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without personal data: ``doc_id, text, n_replaced``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_pseudonyms(docs, session_key(spark))
