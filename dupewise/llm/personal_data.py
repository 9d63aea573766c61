"""Finding personal data by anchors: an Aho-Corasick automaton finds cues, small parsers read what stands around.

The automaton passes over a text once and reports at-signs, plus signs, digits, address schemes and words such as
"IBAN" or "passport no". Each cue has a parser that reads outwards from it and checks what it finds, so the
parsers touch only the few characters around a cue, however long the text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "login")

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
# What may stand between a cue word and the identifier that it names.
_ACCOUNT = re.compile(r"(?:[ ]?(?:no|number|nr|id)\b)?[.:#= ]{1,4}([A-Za-z0-9][A-Za-z0-9 -]{4,38}[A-Za-z0-9])", re.I | re.A)
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@]+")
_CUES = ("iban", "account", "passport", "social security", "ssn")
_SCHEMES = ("http://", "https://", "ftp://")


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban(text: str) -> int:
    """Length of the valid international account number that ``text`` starts with, else 0."""
    plain = [(i, c) for i, c in enumerate(text) if c.isalnum()]
    for n in range(min(34, len(plain)), 14, -1):
        code = "".join(c for _, c in plain[:n]).upper()
        if code[:2].isalpha() and code[2:4].isdigit() and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return plain[n - 1][0] + 1
    return 0


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("login", _SCHEMES),
                        ("account", [v for c in _CUES for v in (c, c.capitalize(), c.upper(), c.title())])):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind as in ``KINDS``, then by start.

    Within a kind, spans never overlap, and a candidate that fails its check is passed over whole.
    """
    spans = {kind: [] for kind in KINDS}
    past = dict.fromkeys(KINDS, 0)
    run = 0  # the digits up to here were tried
    for last, (kind, size) in _anchors().iter(text):
        at = last - size + 1
        if kind == "0":
            if at < run:
                continue
            run = _DIGITS.match(text, at).end()
            if at >= past["ip"] and (m := _IP.match(text, at)):
                past["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
                    spans["ip"].append((at, m.end()))
            if at >= past["card"] and (m := _NUMBER.match(text, at)):
                past["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    spans["card"].append((at, m.end()))
        elif kind == "@":
            start = at
            while start > past["email"] and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                past["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif kind == "+":
            if at >= past["phone"] and (m := _PHONE.match(text, at)):
                past["phone"] = m.end()
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append((at, m.end()))
        elif kind == "login":
            if at >= past["login"] and (m := _LOGIN.match(text, last + 1)):
                past["login"] = m.end()
                spans["login"].append((last + 1, m.end()))
        elif at >= past["account"] and (m := _ACCOUNT.match(text, last + 1)):
            cue, value = text[at:last + 1].lower(), m[1]
            size = _iban(value) if cue in ("iban", "account") else 0
            if not size and cue != "iban" and (n := re.match(r"[A-Z]{0,2}[0-9](?:-?[0-9]){5,16}\b", value)):
                size = n.end()
            if size:
                past["account"] = m.start(1) + size
                spans["account"].append((m.start(1), m.start(1) + size))
    return [(kind, a, b) for kind in KINDS for a, b in spans[kind]]


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def spans(text: str | Column) -> Column:
    """The personal data of a text column as an array of (kind, start, end), in code points; empty for null."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(_SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py() or "")]
                         for t in texts], kind)

    return found(text)


def redacted(text: str | Column) -> Column:
    """The text with each span of personal data replaced by its kind in angle brackets; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _redact(t) for t in texts.to_pylist()], pa.string())

    return clean(text)


def _redact(text: str) -> str:
    out, at = [], 0
    for start, end, kind in _apart(find_spans(text)):
        out += [text[at:start], f"<{kind.upper()}>"]
        at = end
    return "".join(out) + text[at:]


def _apart(found: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, str]]:
    """Spans in order, those that overlap joined under the kind of the first."""
    held = None
    for start, end, kind in sorted((a, b, k) for k, a, b in found):
        if held and start < held[1]:
            held = (held[0], max(held[1], end), held[2])
        else:
            if held:
                yield held
            held = (start, end, kind)
    if held:
        yield held


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the personal data in ``text`` replaced."""
    return docs.withColumn(text, redacted(text))
