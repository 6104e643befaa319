"""Chat formatting: a small template language compiled to Python closures.

A template may hold ``{{ expression }}``, ``{% for message in messages %}``,
``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and ``{% generation %}``, which
marks text that a model learns to write. Expressions know string literals, the
names below, ``==``, ``!=``, ``and``, ``or``, ``not``, ``+`` and the filter
``escape``. Nothing else can be reached from a template.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = ("message.role", "message.text", "loop.first", "loop.last")

#: Marks each turn's role and text. Only an assistant's text is to be learned.
TURN_TEMPLATE = (
    "{% for message in messages %}<turn>{{ message.role | escape }}<text>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</turn>{% endfor %}")

Piece = tuple[str, bool]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*('[^']*'|"[^"]*"|==|!=|[|+()]|[\w.]+)""")


def escape(text: str) -> str:
    """``text`` with a backslash after each ``<``, ``[`` and backslash, so that it holds no control string."""
    return re.sub(r"([<\[\\])", r"\1\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[\\])\\", r"\1", text)


def _parse_expression(source: str) -> tuple:
    tokens, place = [], 0
    while source[place:].strip():
        found = _TOKEN.match(source, place)
        if not found:
            raise ValueError(f"cannot read {source[place:]!r} in a template expression")
        tokens.append(found[1])
        place = found.end()

    def take(*wanted: str) -> str | None:
        return tokens.pop(0) if tokens and tokens[0] in wanted else None

    def binary(operators: tuple[str, ...], inner: Callable[[], tuple]) -> tuple:
        left = inner()
        while operator := take(*operators):
            left = (operator, left, inner())
        return left

    def value() -> tuple:
        if take("not"):
            return ("not", value())
        if take("("):
            inner = either()
            if not take(")"):
                raise ValueError(f"missing ) in {source!r}")
        elif tokens and tokens[0][0] in "'\"":
            inner = ("text", tokens.pop(0)[1:-1])
        elif tokens and tokens[0] in NAMES:
            inner = ("name", tokens.pop(0))
        else:
            raise ValueError(f"unknown name or missing value in {source!r}")
        while take("|"):
            if not take("escape"):
                raise ValueError(f"unknown filter in {source!r}")
            inner = ("escape", inner)
        return inner

    def compared() -> tuple:
        return binary(("==", "!="), lambda: binary(("+",), value))

    def either() -> tuple:
        return binary(("or",), lambda: binary(("and",), compared))

    tree = either()
    if tokens:
        raise ValueError(f"unexpected {tokens[0]!r} in {source!r}")
    return tree


def parse(template: str) -> list[tuple]:
    """The syntax tree: a list of (kind, ...) nodes."""
    parts, place = [], 0
    for tag in _TAG.finditer(template):
        parts += [("text", template[place:tag.start()]), ("show", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        place = tag.end()
    parts.append(("text", template[place:]))

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while parts:
            kind, source = parts.pop(0)
            word = source.split()[0] if kind == "tag" and source else ""
            if kind == "text":
                nodes.append(("text", source))
            elif kind == "show":
                nodes.append(("show", _parse_expression(source)))
            elif word in ends:
                return nodes, source
            elif source.split() == ["for", "message", "in", "messages"]:
                nodes.append(("for", block("endfor")[0]))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            elif word == "if":
                nodes.append(choice(source[2:]))
            else:
                raise ValueError(f"unknown or misplaced tag {source!r}")
        if ends:
            raise ValueError(f"missing {ends[-1]}")
        return nodes, ""

    def choice(condition: str) -> tuple:
        then, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return ("if", _parse_expression(condition), then, [choice(end[4:])])
        return ("if", _parse_expression(condition), then, block("endif")[0] if end == "else" else [])

    return block()[0]


_FUNCTIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "escape": escape}


def fold(tree: tuple) -> tuple:
    """``tree`` with every part that needs no message replaced by its value."""
    if tree[0] in ("text", "name"):
        return tree
    parts = [fold(part) for part in tree[1:]]
    if all(part[0] == "text" for part in parts):
        return ("text", _FUNCTIONS[tree[0]](*(part[1] for part in parts)))
    return (tree[0], *parts)


def _evaluator(tree: tuple) -> Callable[[dict], object]:
    if tree[0] == "text":
        return lambda scope, value=tree[1]: value
    if tree[0] == "name":
        return lambda scope, name=tree[1]: scope[name]
    function, parts = _FUNCTIONS[tree[0]], [_evaluator(part) for part in tree[1:]]
    return lambda scope: function(*(part(scope) for part in parts))


def _renderer(nodes: list[tuple], learned: bool = False) -> Callable[[dict], Iterator[Piece]]:
    steps: list[Callable[[dict], Iterable[Piece]]] = []
    for kind, *parts in nodes:
        if kind == "show":
            tree = fold(parts[0])
            kind, parts = ("text", [str(tree[1])]) if tree[0] == "text" else ("show", [tree])
        if kind == "text":
            steps.append(lambda scope, piece=((parts[0], learned),): piece)
        elif kind == "show":
            steps.append(lambda scope, value=_evaluator(parts[0]): ((str(value(scope)), learned),))
        elif kind == "generation":
            steps.append(_renderer(parts[0], True))
        elif kind == "if":
            condition, then, other = fold(parts[0]), _renderer(parts[1], learned), _renderer(parts[2], learned)
            if condition[0] == "text":
                steps.append(then if condition[1] else other)
            else:
                steps.append(lambda scope, test=_evaluator(condition), yes=then, no=other: (yes if test(scope) else no)(scope))
        else:
            steps.append(lambda scope, body=_renderer(parts[0], learned): _each(scope, body))

    def render(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return render


def _each(scope: dict, body: Callable[[dict], Iterator[Piece]]) -> Iterator[Piece]:
    messages, first = iter(scope["messages"]), True
    message = next(messages, None)
    while message is not None:
        following = next(messages, None)
        yield from body({"message.role": message[0], "message.text": message[1], "loop.first": first, "loop.last": following is None})
        message, first = following, False


def compile_template(template: str) -> Callable[[Iterable[tuple[str, str]]], Iterator[Piece]]:
    """A function from (role, text) messages to pieces of (text, whether it is to be learned), one at a time."""
    render = _renderer(parse(template))
    return lambda messages: (piece for piece in render({"messages": messages}) if piece[0])


#: A longer conversation comes in several rows, each of about so many characters or more.
ROW_CHARACTERS = 1_000_000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _conversations(rows: Iterator[tuple]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(id, its rows) for rows that come sorted by id; the rows must be used up before the next id."""


    return groupby(rows, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, weight: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    waiting, load = [], 0
    for row in rows:
        waiting.append(row)
        load += weight(row)
        if load > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting, load = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("learned", pa.list_(pa.list_(pa.int64())))])


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """(conv_id, part, text, learned): conversations rendered by ``template``.

    ``learned`` lists the [start, end) of what a model learns to write, in code
    points of the row's text. Turns come in order of ``turn``, then role and
    text; repeated rows stay. A null role or text counts as empty. A
    conversation is one row, unless it is very long: it is read and written
    turn by turn, so that none has to fit in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)

        def parts() -> Iterator[tuple]:
            for conv_id, rows in _conversations(_rows(batches)):
                part, texts, length, learned = 0, [], 0, []
                for text, is_learned in render((row[1], row[2]) for row in rows):
                    if length > ROW_CHARACTERS:
                        yield conv_id, part, "".join(texts), learned
                        part, texts, length, learned = part + 1, [], 0, []
                    texts.append(text)
                    if is_learned:
                        learned.append([length, length + len(text)])
                    length += len(text)
                yield conv_id, part, "".join(texts), learned

        yield from _in_batches(parts(), FORMATTED, lambda row: len(row[2]) + 100)

    texts = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = texts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, part long, text string, learned array<array<long>>")


def turns_in(texts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """The (role, text) of each turn that TURN_TEMPLATE has written into ``texts``, which follow each other."""
    rest = ""
    for text in texts:
        *whole, rest = (rest + text).split("</turn>")
        for turn in whole:
            role, _, said = turn.removeprefix("<turn>").partition("<text>")
            yield unescape(role), unescape(said)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and learned text read back from what TURN_TEMPLATE has made, as counts and SHA-256 per conversation.

    The turns' digest is over role, line feed, text, line feed of each.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in _conversations(_rows(batches)):
                turns, loss, sizes = hashlib.sha256(), hashlib.sha256(), [0, 0]

                def read(rows=rows, loss=loss, sizes=sizes) -> Iterator[str]:
                    for _, _, text, learned in rows:
                        sizes[0] += len(text)
                        for start, end in learned:
                            said = unescape(text[start:end])
                            sizes[1] += len(said)
                            loss.update(said.encode())
                        yield text

                n = 0
                for role, text in turns_in(read()):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                yield conv_id, n, turns.hexdigest(), sizes[1], loss.hexdigest(), sizes[0]

        yield from _in_batches(digests(), schema, lambda row: 300)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "part", "text", "learned").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
