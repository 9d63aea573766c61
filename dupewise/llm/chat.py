"""Formatting conversations for training with compiled templates.

A template is text with ``{{ expression }}``, ``{% for m in messages %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}`` and ``{% generation %}`` parts. Expressions may name variables, look up fields, compare, join
with ``+`` and use the filters ``trim``, ``upper`` and ``lower``; nothing else exists, so a template can reach
nothing but its messages. It is parsed once, what is constant is computed then, and the rest becomes a chain of
Python generators that take messages one by one, so a conversation of any length needs little memory.

Text between ``generation`` marks is what a model learns to write; its places are returned with the output.
Control strings inside messages get a backslash behind their first character, so no message can end a turn or
open another. ``unescape`` takes it out again.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.llm.frames import arrow_batches

# (text, under the loss mask); None between two rounds of a loop, where output may be cut.
Piece = tuple[str, bool] | None
Render = Callable[[dict], Iterator[Piece]]

CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TEMPLATE = ("{% for m in messages %}<|im_start|>{{ m.role }}<|im_sep|>"
            "{% if m.role == 'assistant' %}{% generation %}{{ m.text }}{% endgeneration %}{% else %}{{ m.text }}{% endif %}"
            "<|im_end|>{% endfor %}")

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b}
_FILTERS = {"trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template uses something that the language lacks."""


class Escaper:
    """Reversible escapes for a set of control strings."""

    def __init__(self, control: Iterable[str]):
        words = sorted(set(control))
        first = {w[0] for w in words}
        if any(len(w) < 2 or "\\" in w or first & set(w[1:]) for w in words):
            raise TemplateError("a control string needs two characters or more, no backslash, and its first character once")
        ahead = "|".join(f"{re.escape(w[0])}(?=\\\\*{re.escape(w[1:])})" for w in words)
        # The backslash comes first, so that the search leaps from one to the next.
        back = "|".join(f"(?<={re.escape(w[0])}\\\\)(?=\\\\*{re.escape(w[1:])})" for w in words)
        self._out, self._in = re.compile(ahead or r"(?!)"), re.compile(f"\\\\(?:{back})" if back else r"(?!)")

    def escape(self, text: str) -> str:
        return self._out.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._in.sub("", text)


def _expression(node: ast.expr) -> tuple[bool, object]:
    """(constant, value or function of the variables)."""
    match node:
        case ast.Constant(value=str() | int() | None):
            return True, node.value
        case ast.Name():
            return False, lambda v, name=node.id: v.get(name)
        case ast.Attribute(value=base, attr=field) | ast.Subscript(value=base, slice=ast.Constant(value=field)):
            parts, build = [base], lambda a: a.get(field) if isinstance(a, dict) else None
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            parts, build = [left, right], lambda a, b: _text(a) + _text(b)
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in _FILTERS:
            parts, build = [left], lambda a: _FILTERS[name](_text(a))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            parts, build = [left, right], _COMPARE[type(op)]
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            parts, build = [inner], operator.not_
        case ast.BoolOp(op=op, values=parts):
            build = (lambda *a: all(a)) if isinstance(op, ast.And) else (lambda *a: any(a))
        case _:
            raise TemplateError(f"not part of the template language: {ast.unparse(node)}")
    known = [_expression(p) for p in parts]
    if all(constant for constant, _ in known):
        return True, build(*[value for _, value in known])
    steps = [(lambda v, x=value: x) if constant else value for constant, value in known]
    return False, lambda v: build(*[step(v) for step in steps])


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _parse(text: str) -> tuple[bool, object]:
    try:
        return _expression(ast.parse(text.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"can't read {text!r}") from error


def _block(parts: Iterator[tuple[str, str]], escape: Callable[[str], str], ends: tuple[str, ...]) -> tuple[Render, str]:
    """The renderer of everything up to one of the tags in ``ends``, and that tag."""
    steps: list[str | Render] = []

    def constant(text: str) -> None:
        if steps and isinstance(steps[-1], str):
            steps[-1] += text
        elif text:
            steps.append(text)

    for kind, body in parts:
        word, _, rest = body.strip().partition(" ")
        if kind == "text":
            constant(body)
        elif kind == "value":
            fixed, value = _parse(body)
            if fixed:
                constant(_text(value))
            else:
                steps.append(lambda v, value=value: iter([(escape(_text(value(v))), False)]))
        elif word in ends:
            return _chain(steps), body.strip()
        elif word == "generation":
            inner, _ = _block(parts, escape, ("endgeneration",))
            steps.append(lambda v, inner=inner: (p and (p[0], True) for p in inner(v)))
        elif word == "for" and (m := re.fullmatch(r"(\w+) in (\w+)", rest)):
            inner, _ = _block(parts, escape, ("endfor",))
            steps.append(_loop(m[1], m[2], inner))
        elif word == "if":
            steps.append(_choice(parts, rest, escape))
        else:
            raise TemplateError(f"unknown or misplaced tag: {body.strip()}")
    if "" not in ends:
        raise TemplateError(f"missing {ends[0]}")
    return _chain(steps), ""


def _chain(steps: list[str | Render]) -> Render:
    def render(v: dict) -> Iterator[Piece]:
        for step in steps:
            if isinstance(step, str):
                yield step, False
            else:
                yield from step(v)
    return render


def _loop(name: str, over: str, inner: Render) -> Render:
    def render(v: dict) -> Iterator[Piece]:
        for i, item in enumerate(v.get(over) or ()):
            yield from inner(v | {name: item, "loop": {"first": i == 0, "index0": i, "index": i + 1}})
            yield None
    return render


def _choice(parts: Iterator[tuple[str, str]], test: str, escape: Callable[[str], str]) -> Render:
    cases, end = [], f"if {test}"
    while end.startswith(("if ", "elif ")):
        fixed, value = _parse(end.partition(" ")[2])
        inner, end = _block(parts, escape, ("endif", "elif", "else"))
        cases.append(((lambda v, x=value: x) if fixed else value, inner))
    if end == "else":
        cases.append((lambda v: True, _block(parts, escape, ("endif",))[0]))

    def render(v: dict) -> Iterator[Piece]:
        return next((inner(v) for test, inner in cases if test(v)), iter(()))
    return render


def compile_template(template: str = TEMPLATE, control: Iterable[str] = CONTROL) -> Render:
    """A function from variables to the pieces of the output."""
    found, at = [], 0
    for m in _TAG.finditer(template):
        found += [("text", template[at:m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2])]
        at = m.end()
    return _block(iter([*found, ("text", template[at:])]), Escaper(control).escape, ("",))[0]


def _parts(pieces: Iterable[Piece], most: int) -> Iterator[tuple[str, list[dict]]]:
    text, size, marks = [], 0, []
    for piece in pieces:
        if piece is None:
            if size >= most:
                yield "".join(text), marks
                text, size, marks = [], 0, []
            continue
        if piece[1]:
            marks.append({"start": size, "end": size + len(piece[0])})
        text.append(piece[0])
        size += len(piece[0])
    if text:
        yield "".join(text), marks


_MARKS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(turns: DataFrame, template: str = TEMPLATE, control: Iterable[str] = CONTROL,
                         part_chars: int = 500_000, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """``conv_id, part, text, loss``: the formatted conversations and the places of what a model is to learn.

    Turns follow by number, without one first; equal numbers by role and text, and repeated rows are repeated
    turns. Null texts and roles are empty. A conversation longer than ``part_chars`` continues in further
    parts, each with whole turns; the rows of a conversation stay together in order.
    """
    render = compile_template(template, tuple(control))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("loss", _MARKS)])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            found = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
            for name, own in groupby(found, key=lambda row: row[0]):
                messages = ({"turn": t, "role": r or "", "text": x or ""} for _, t, r, x in own)
                for number, (body, marks) in enumerate(_parts(render({"messages": messages}), part_chars)):
                    yield name, number, body, marks
        return arrow_batches(rows(), schema, lambda row: 4 * len(row[2]))

    return rows.mapInArrow(formatted, "conv_id long, part int, text string, loss array<struct<start: long, end: long>>")


def digest_conversations(formatted: DataFrame, control: Iterable[str] = CONTROL) -> DataFrame:
    """Read conversations back from ``format_conversations`` output in the default template, one row each.

    ``turns_sha256`` digests role, line feed, text, line feed of every turn; ``loss_sha256`` the text under the
    loss marks. Both are taken part by part, so no conversation is held whole.
    """
    start, middle, end = map(re.escape, control)
    turn = re.compile(f"{start}(.*?){middle}(.*?){end}", re.S)
    plain = Escaper(control).unescape
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            found = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
            for name, parts in groupby(found, key=lambda row: row[0]):
                turns, loss, n, learnt, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for _, _, text, marks in parts:
                    size += len(text)
                    for m in turn.finditer(text):
                        turns.update(f"{plain(m[1])}\n{plain(m[2])}\n".encode())
                        n += 1
                    for mark in marks:
                        said = plain(text[mark["start"]:mark["end"]])
                        loss.update(said.encode())
                        learnt += len(said)
                yield name, n, turns.hexdigest(), learnt, loss.hexdigest(), size
        return arrow_batches(rows(), schema, lambda row: 200)

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
