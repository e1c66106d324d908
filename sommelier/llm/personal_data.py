"""Finds personal data: patterns propose spans, checks confirm them, and the
words nearby adjust how sure a finding is."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.storage import map_arrow

#: Kinds of findings, in the order of a result.
KINDS = ("email", "ip", "card", "phone", "iban")
#: Confidence of a confirmed span alone, and with a telling word nearby.
ALONE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
NEARBY = {
    "email": re.compile(r"mail|contact|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta|pay", re.I),
    "phone": re.compile(r"phone|call|tel|mobil|fax|anruf", re.I),
    "iban": re.compile(r"iban|bank|account|konto|compte|cuenta", re.I),
}
CONTEXT = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive digits and the look-behind keep long digit strings linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
# Length of account numbers by country (ISO 13616).
_IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28,
    "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20,
    "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
    "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
_ACCOUNTS = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(_IBAN_LENGTHS.values())}


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + doubled) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number's check digits are right (ISO 13616)."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, each as long as its country sets, whatever follows it."""
    free = 0
    for m in _IBAN.finditer(text):
        length = _IBAN_LENGTHS.get(m[1])
        rest = _ACCOUNTS[length].match(text, m.end()) if length and m.start() >= free else None
        if rest and mod97(text[m.start() : rest.end()]):
            free = rest.end()
            yield m.start(), free


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, confidence)`` of all findings, by kind and start.

    Positions count code points and the end is exclusive.
    """
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [("iban", *span) for span in _ibans(text)]
    scored = []
    for kind, start, end in found:
        told = NEARBY[kind].search(text[max(0, start - CONTEXT) : start]) or NEARBY[kind].search(text[end : end + CONTEXT])
        scored.append((kind, start, end, round(ALONE[kind] + (1 - ALONE[kind]) / 2 * bool(told), 3)))
    return scored


SPANS = "array<struct<kind:string, start:long, end:long, confidence:double>>"
_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64())]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """E-mail and IP addresses, card, phone and bank account numbers of all texts.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``kind, start, end, confidence`` ordered by ``KINDS`` and start.  Null and
    empty texts have no spans.  Repeated rows are searched each, an empty table
    gives no rows, and other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[dict(zip(("kind", "start", "end", "confidence"), s, strict=True)) for s in spans(text.as_py() or "")] for text in batch.column(1)]
        return pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.struct(_FIELDS)))], names=["doc_id", "spans"])

    return map_arrow(docs.select(id_column, F.col(text_column).cast("string")), find, f"doc_id {kind}, spans {SPANS}")
