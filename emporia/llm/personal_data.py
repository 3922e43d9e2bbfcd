"""Personal data in texts: an automaton finds anchors, and local parsers expand them.

An Aho-Corasick automaton reads each text once and stops at at-signs, plus
signs, the first digits of numbers, address schemes and identifier cues. At each
anchor, the parser of its kind finds where the datum begins and ends and checks
it: octets of IP addresses, check digits of cards and bank accounts, digit
counts of phone numbers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from emporia.llm.words import pieces

#: In the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "url", "account"]

Span = tuple[int, int]

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"://[a-z0-9\[][^\x00-\x20<>\"'`{}|\\^]*")
IDENTIFIERS = {
    "iban": re.compile(r"[^a-z0-9]{0,3}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})"),
    "ssn": re.compile(r"[^a-z0-9]{0,3}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])"),
    "account": re.compile(r"(?: (?:no|nr|number))?[.:# ]{0,3}([0-9]{6,17})(?![0-9])"),
}


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _email(text: str, at: int, free: int) -> tuple[Span | None, int]:
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return ((start, domain.end()), domain.end()) if domain else (None, free)


def _ip(text: str, at: int, free: int) -> tuple[Span | None, int]:
    if not (found := IP.match(text, at)):
        return None, free
    small = all(len(x := part.lstrip("0")) < 4 and int(x or 0) <= 255 for part in found.groups())
    return (found.span() if small else None), found.end()


def _card(text: str, at: int, free: int) -> tuple[Span | None, int]:
    if not (found := CARD.match(text, at)):
        return None, free
    digits = found[0].replace(" ", "").replace("-", "")
    return (found.span() if 12 <= len(digits) <= 19 and luhn(digits) else None), found.end()


def _phone(text: str, at: int, free: int) -> tuple[Span | None, int]:
    if not (found := PHONE.match(text, at)):
        return None, free
    return (found.span() if 9 <= sum(c.isdigit() for c in found[0]) <= 15 else None), found.end()


def _url(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """``at`` is the first letter of a scheme."""
    found = URL.match(text, text.index(":", at))
    if not found:
        return None, free
    end = at + len(text[at : found.end()].rstrip(".,;:!?)]"))
    return (at, end), end


def _checked_iban(text: str, start: int, end: int) -> int | None:
    """Where the longest valid bank account number from ``start`` on ends."""
    while end - start >= 15:
        code = text[start:end].replace(" ", "")
        if text[end - 1] != " " and 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return end
        end -= 1
    return None


def _account(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """``at`` is the first letter of a cue."""
    cue = next(c for c in IDENTIFIERS if text.startswith(c, at))
    found = IDENTIFIERS[cue].match(text, at + len(cue)) if not at or not text[at - 1].isalnum() else None
    if not found:
        return None, free
    end = _checked_iban(text, *found.span(1)) if cue == "iban" else found.end(1)
    return ((found.start(1), end), end) if end else (None, free)


@cache
def _anchors() -> ahocorasick.Automaton:
    """Each anchor with its length and the parsers it starts."""
    out = ahocorasick.Automaton()
    add: Callable[[str, tuple], None] = lambda anchor, parsers: out.add_word(anchor, (len(anchor), parsers))
    add("@", ((0, _email),))
    add("+", ((3, _phone),))
    for digit in "0123456789":
        add(digit, ((1, _ip), (2, _card)))
    for scheme in ("http://", "https://", "ftp://"):
        add(scheme, ((4, _url),))
    for cue in IDENTIFIERS:
        add(cue, ((5, _account),))
    out.make_automaton()
    return out


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of each datum, in order; ``text`` has no upper-case ASCII letters."""
    spans, free = [], [0] * len(KINDS)
    for last, (length, parsers) in _anchors().iter(text):
        at = last - length + 1
        if length == 1 and at and "0" <= text[at] <= "9" and "0" <= text[at - 1] <= "9":
            continue
        for kind, parse in parsers:
            if at >= free[kind]:
                span, free[kind] = parse(text, at, free[kind])
                if span:
                    spans.append((span[0], kind, span[1]))
    return sorted(spans)


def _find(batches: Iterator[pa.RecordBatch], column: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, column):
        texts = pc.ascii_lower(pc.fill_null(batch.column(column), "")).to_pylist()
        spans = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text)] for text in texts]
        columns = {name: batch.column(name) for name in batch.schema.names} | {"spans": pa.array(spans, schema.field("spans").type)}
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (code points, end exclusive) of personal data.

    Kinds are email addresses, IP addresses, card numbers, phone numbers, web
    addresses, and account numbers after a cue (IBAN, SSN, account). Spans of
    one kind never overlap; those of different kinds may. They are ordered by
    start, then by kind in the order named. A null or empty text has none. All
    rows stay; a column named ``spans`` is replaced.
    """
    own = docs.drop("spans")
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in own.schema), *T.StructType.fromDDL("spans array<struct<kind:string,start:int,end:int>>")])
    arrow = to_arrow_schema(schema)
    return own.mapInArrow(lambda batches: _find(batches, text, arrow), schema)
