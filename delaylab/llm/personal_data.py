"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Always reported: e-mail addresses, IPv4 addresses, payment card numbers that
pass the Luhn check, and international phone numbers. Bank account numbers
(IBAN) must pass the mod-97 check. Phone numbers without a country code look
like many other numbers, so they count only where words nearby speak for them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
CERTAIN_KINDS = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])\(?[0-9]{3,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9-])")

# Score of a span before its surroundings are read.
_BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "local_phone": 0.3}
# Words that speak for a kind of personal data nearby, and words that speak against any.
_SPEAKS_FOR = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "login"),
    "card": ("card", "visa", "mastercard", "payment", "credit"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
_SPEAKS_AGAINST = ("example", "sample", "version", "isbn", "order", "serial", "part no")
_NEARBY = 40
_ENOUGH = 0.5


def luhn_ok(digits: str) -> bool:
    """Whether a string of digits passes the Luhn check."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97_ok(account: str) -> bool:
    """Whether a compact IBAN passes the mod-97 check."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        found = m.group()
        while len(found) >= 15 and not mod97_ok(found.replace(" ", "")):
            found = found.rpartition(" ")[0]
        if len(found) >= 15:
            yield m.start(), m.start() + len(found)


def _score(text: str, kind: str, start: int, end: int) -> float:
    around = (text[max(0, start - _NEARBY) : start] + " " + text[end : end + _NEARBY]).lower()
    score = _BASE_SCORE[kind]
    score += 0.3 * any(re.search(rf"\b{word}", around) for word in _SPEAKS_FOR[kind])
    score -= 0.3 * any(word in around for word in _SPEAKS_AGAINST)
    return round(min(1.0, max(0.0, score)), 2)


def find_personal_data(text: str) -> list[dict]:
    """All spans of a text, in order of start, then of kind; ends are exclusive, units code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))]
    found += [
        ("card", m.start(), m.end()) for m in _CARD.finditer(text)
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and luhn_ok(d)
    ]
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    certain = list(found)
    extra = [("iban", a, b) for a, b in _ibans(text)]
    extra += [("local_phone", m.start(), m.end()) for m in _LOCAL_PHONE.finditer(text)]
    for kind, a, b in extra:
        if _score(text, kind, a, b) >= _ENOUGH and not any(x < b and a < y for _, x, y in certain):
            found.append((kind, a, b))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": k, "start": a, "end": b, "score": _score(text, k, a, b)} for k, a, b in found]


_SPANS = "array<struct<kind string, start int, end int, score double>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def personal_data_spans(text: Column) -> Column:
    """Spans of personal data in a text column: kind, start, end (exclusive, in code points) and score.

    A null or empty text has none.
    """

    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_personal_data(t or "") for t in texts.to_pylist()], _SPANS_ARROW)

    return spans(text.cast("string"))


def _mask(text: str) -> str:
    parts, at = [], 0
    for span in find_personal_data(text):
        if span["end"] > at:
            parts += [text[at : span["start"]], f"<{span['kind'].upper()}>" if span["start"] >= at else ""]
            at = span["end"]
    return "".join(parts) + text[at:]


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, such as <EMAIL>.

    Spans that overlap leave one mark. Null texts stay null; all other columns stay as they are.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _mask(t) for t in texts.to_pylist()], pa.string())

    return documents.withColumn(text_column, masked(F.col(text_column).cast("string")))
