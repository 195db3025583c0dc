"""Personal data in texts: patterns propose spans, validators confirm them, and words nearby
adjust how sure the finding is.

Each ``Kind`` has a pattern, a check of the matched characters (ranges, Luhn's sum, the
remainder by 97) and a score.  Words such as 'iban' or 'phone' shortly before a span raise it,
words such as 'version' or 'order' lower it, and spans below ``LEAST_SCORE`` are left out.
Mail and network addresses, card numbers and international phone numbers are certain by
their form; account numbers, short card numbers, phone numbers without a country code and
social security numbers depend on their context.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vaultweave.llm.bytes import slices

LEAST_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_STEP = 0.3

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]
)


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(number: str) -> bool:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of ten."""
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


# Length of an international account number by its country.
ACCOUNT_LENGTHS = dict(
    AD=24, AE=23, AL=28, AT=20, AZ=28, BA=20, BE=16, BG=22, BH=22, BR=29, BY=28, CH=21, CR=22, CY=28, CZ=24, DE=22,
    DK=18, DO=28, EE=20, EG=29, ES=24, FI=18, FO=18, FR=27, GB=22, GE=22, GI=23, GL=18, GR=27, GT=28, HR=21, HU=28,
    IE=22, IL=23, IQ=23, IS=26, IT=27, JO=30, KW=30, KZ=20, LB=28, LC=32, LI=21, LT=20, LU=20, LV=21, MC=27, MD=24,
    ME=22, MK=19, MR=27, MT=31, MU=30, NL=18, NO=15, PK=24, PL=28, PS=29, PT=25, QA=29, RO=24, RS=22, SA=24, SE=24,
    SI=19, SK=24, SM=27, TN=24, TR=26, UA=29, VA=22, VG=24, XK=20,
)


def remainder_97(account: str) -> bool:
    """Whether an international account number has its country's length and, its first four characters
    moved to the end and letters read as 10 to 35, leaves 1 when divided by 97."""
    account = account.replace(" ", "")
    if not 15 <= len(account) == ACCOUNT_LENGTHS.get(account[:2], len(account)) <= 34:
        return False
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _network_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _digits_between(low: int, high: int, check: Callable[[str], bool] = bool) -> Callable[[str], bool]:
    def valid(text: str) -> bool:
        number = digits(text)
        return low <= len(number) <= high and check(number)

    return valid


def _issued_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from their '@' so that long texts without one cost nothing."""
    last = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[str], bool]
    score: float = 1.0
    raised_by: str = ""
    lowered_by: str = ""


# Patterns take a whole run of digits at once, so that none is read again from its middle.
CERTAIN = (
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _network_address),
    Kind("card", r"[0-9]++(?:[ -][0-9]++)*+", _digits_between(16, 19, luhn)),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digits_between(8, 15)),
)
BY_CONTEXT = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b", remainder_97, 0.6, "iban|account|bank|konto|compte|cuenta"),
    Kind("short_card", r"\b3[0-9](?:[ -]?[0-9]){12,13}\b", _digits_between(14, 15, luhn), 0.3, "card|visa|amex|karte|carte|tarjeta", "order|invoice|serial|isbn"),
    Kind("local_phone", r"(?<![+0-9(.-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}\b", _digits_between(8, 12), 0.3, "phone|tel|call|mobile|fax|telefon|handy|móvil", "version|order|isbn|page"),
    Kind("social_security", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", _issued_number, 0.4, "ssn|social security", "order|part|serial"),
)
COMPILED = {kind.name: re.compile(kind.pattern) for kind in CERTAIN + BY_CONTEXT}
WORDS_NEARBY = {
    kind.name: tuple(re.compile(rf"(?i)\b(?:{words})") if words else None for words in (kind.raised_by, kind.lowered_by)) for kind in BY_CONTEXT
}


def score_in_context(kind: Kind, text: str, start: int) -> float:
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    raises, lowers = (bool(words and words.search(before)) for words in WORDS_NEARBY[kind.name])
    return round(kind.score + CONTEXT_STEP * (raises - lowers), 6)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ordered spans with those that overlap joined."""
    out = []
    for start, end in spans:
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    before = bisect_left(spans, (end,))
    return before > 0 and spans[before - 1][1] > start


def valid_matches(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    """What passes the kind's check.  A pattern may run on into the words that follow, such as the
    bank's code after an account number, so a refused match is tried again without its last words."""
    match = COMPILED[kind.name].search(text)
    while match:
        start, end = match.span()
        while end > start and not kind.valid(text[start:end]):
            end = max(text.rfind(" ", start, end), start)
        if end > start:
            yield start, end
        match = COMPILED[kind.name].search(text, end if end > start else match.end())


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` by kind and place, in characters, ``end`` exclusive.

    Spans of one kind never overlap.  A match of a certain kind that its check refuses is dropped as
    a whole.  Kinds that depend on context are only looked for where no certain one lies.
    """
    found = [("email", start, end, 1.0) for start, end in mail_addresses(text)]
    if not any(c in text for c in "0123456789"):
        return found
    for kind in CERTAIN:
        found += [(kind.name, m.start(), m.end(), kind.score) for m in COMPILED[kind.name].finditer(text) if kind.valid(m.group())]
    taken = _merged(sorted((start, end) for _, start, end, _ in found))
    for kind in BY_CONTEXT:
        for start, end in valid_matches(kind, text):
            if not _overlaps(taken, start, end):
                score = score_in_context(kind, text, start)
                if score >= LEAST_SCORE:
                    found.append((kind.name, start, end, score))
    return found


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, spans)`` per row of ``docs``: the personal data in its whole text, each span with
    ``kind, start, end, score`` as ``find_spans`` gives them.

    Null and empty texts have none, repeated rows each keep their row, an empty table gives no
    rows and other columns are ignored.
    """
    rows = docs.select(doc_id, text)
    schema = T.StructType([rows.schema[0], T.StructField("spans", T.ArrayType(SPAN))])

    def find(batches):
        for part in slices(batches, text):
            spans = [[dict(zip(SPAN.names, s)) for s in find_spans(t or "")] for t in part.column(1).to_pylist()]
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kinds)], schema.names)

    return rows.mapInArrow(find, schema)
