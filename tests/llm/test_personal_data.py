"""All names, numbers and addresses here are made up for the test."""

import random
import re

import pytest

from vaultweave.llm import personal_data as pd

# The plain patterns of the certain kinds, read left to right without overlaps.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            number = [int(c) for c in m.group() if c.isascii() and c.isdigit()]
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(number))]
            ok = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 16 <= len(number) <= 19 and sum(doubled) % 10 == 0,
                "phone": 8 <= len(number) <= 15,
            }[kind]
            if ok:
                out.append((kind, m.start(), m.end()))
    return out


def test_certain_kinds_equal_their_plain_patterns():
    rng = random.Random(4)
    bits = ["a.b", "x@y.zz", "@", "@host.com", "%", "4111111111111111", "4111 1111 1111 1111", "4", "1.2.3.4", "10.0.0.256", "1.2.3.4.5", ".", "-", " ", "+49 (30) 123-4567", "+", "+1", "é", "00012.1.1.1", "\n", "٣", ") ", "ab"]
    names = {"email", *(k.name for k in pd.CERTAIN)}
    hits = 0
    for _ in range(6000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 9)))
        got = [s[:3] for s in pd.find_spans(text) if s[0] in names]
        assert got == plain_spans(text), text
        hits += len(got)
    assert hits > 3000


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("Bank account GB82 WEST 1234 5698 7654 32 please", ["iban"]),
        ("GB82WEST12345698765432", ["iban"]),
        ("GB83WEST12345698765432", []),
        ("Amex card 3782 822463 10005", ["short_card"]),
        ("order 378282246310005", []),
        ("call (030) 123-4567 now", ["local_phone"]),
        ("see 030 123-4567 for", []),
        ("SSN 123-45-6789", ["social_security"]),
        ("SSN 000-45-6789", []),
        ("part 123-45-6789", []),
    ],
)
def test_context_and_checks_decide(text, kinds):
    assert [s[0] for s in pd.find_spans(text)] == kinds


def test_numbers_end_before_the_words_that_follow():
    text = "IBAN GB82 WEST 1234 5698 7654 32 USD DE89370400440532013000 BIC XY, card 3056 930902 5904 1"
    found = [(kind, text[start:end]) for kind, start, end, _ in pd.find_spans(text)]
    assert found == [("iban", "GB82 WEST 1234 5698 7654 32"), ("iban", "DE89370400440532013000"), ("short_card", "3056 930902 5904")]


def test_very_long_texts_take_linear_time():
    for unit in ("a", "1", "300.", "1 ", "+1 ", "@", "a@", "A1"):
        assert len(pd.find_spans(unit * 1_000_000)) < 2
    spans = pd.find_spans("x" * 1_000_000 + " me@example.org")
    assert [s[:3] for s in spans] == [("email", 1_000_001, 1_000_015)]


def test_every_row_is_answered(spark):
    rows = [(1, "write to me@example.org"), (1, "write to me@example.org"), (2, None), (3, ""), (None, "call +49 30 1234567")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, spans string")
    got = {(r.doc_id, tuple(s.kind for s in r.spans)) for r in pd.personal_data(docs).collect()}
    assert got == {(1, ("email",)), (2, ()), (3, ()), (None, ("phone",))}
    assert pd.personal_data(docs).count() == 5 and pd.personal_data(docs.limit(0)).count() == 0
