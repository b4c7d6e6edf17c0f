"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Email addresses, IP addresses, payment cards and phone numbers follow fixed
patterns and are always reported.  Bank accounts (IBAN) need their mod-97
checksum, and national identity numbers, which look like any other number,
need words nearby that say what they are.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "identity")
BASE_KINDS = KINDS[:4]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behinds only keep a failed match from being tried again at each later digit of a long number.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Score of a span by its pattern and checksum alone, and words that raise it by CONTEXT when they stand close by.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "identity": 0.4}
CONTEXT, NEAR_CHARS, LEAST = 0.3, 40, 0.6
CONTEXT_WORDS = {
    "email": {"email", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "login"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "payment"},
    "phone": {"phone", "call", "tel", "telephone", "mobile", "fax"},
    "iban": {"iban", "account", "bank", "transfer"},
    "identity": {"ssn", "social", "security", "identity", "passport", "taxpayer"},
}


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an IBAN's two check digits fit the rest."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    """Leftmost addresses, found from their @ signs so that a text of one long word takes linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = at - free - len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        free = domain.end() if local and domain else at + 1
        if local and domain:
            yield at - local, free
        at = text.find("@", free)


def _accounts(text: str):
    for match in _IBAN.finditer(text):
        # Capitals after the account may look like a part of it.
        found = match[0]
        while len(found) >= 15 and not passes_mod97(found.replace(" ", "")):
            found = found.rpartition(" ")[0]
        if len(found) >= 15:
            yield match.start(), match.start() + len(found)


def _candidates(text: str):
    for start, end in _emails(text):
        yield "email", start, end
    for match in _IP.finditer(text):
        # No number of four digits or more is 255 or less unless zeros lead it.
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= sum("0" <= char <= "9" for char in match[0]) <= 15:
            yield "phone", *match.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for match in _IDENTITY.finditer(text):
        yield "identity", *match.span()


def find_spans(text: str) -> list[Span]:
    """Personal data in ``text`` by start, then kind; offsets are characters, the end is exclusive."""
    found = []
    for kind, start, end in _candidates(text):
        near = text[max(0, start - NEAR_CHARS) : start] + " " + text[end : end + NEAR_CHARS]
        named = not CONTEXT_WORDS[kind].isdisjoint(re.findall("[a-z]+", near.lower()))
        score = min(1.0, SCORES[kind] + CONTEXT * named)
        if score >= LEAST:
            found.append(Span(start, KINDS.index(kind), end, round(score, 2)))
    return sorted(found)


def _spans_of(texts: pa.Array) -> pa.Array:
    rows = ([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "score": s.score} for s in find_spans(text.as_py() or "")] for text in texts)
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``spans``: each text's personal data, an empty list for a null or clean text."""
    spans = F.arrow_udf(_spans_of, "array<struct<kind: string, start: bigint, end: bigint, score: double>>")
    return docs.withColumn("spans", spans("text"))
