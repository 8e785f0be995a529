"""Chat records of any known layout as turns, formatted for training and read back.

Data sets spell conversations differently: a list of messages, a prompt beside its
response, an instruction with an optional input, or one row per turn. The layout
is recognised by a fingerprint of the table's schema: a hash of its nested field
paths, sorted. A fingerprint selects a declarative mapping, a few SQL expressions
that give the canonical turns, an array of (role, text). A new layout is a new
entry of ``LAYOUTS``; no row is inspected to guess it.

The template marks the turns. Whatever looks like a mark inside a text is escaped,
so a text cannot forge a turn and every text is read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

TURNS = "array<struct<role:string,text:string>>"


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` marks the elements of an array."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: Sequence[str]) -> str:
    return hashlib.sha256("\n".join(sorted(p.lower() for p in paths)).encode()).hexdigest()


def _pair(asked: str, answered: str) -> str:
    return f"array(struct('user' AS role, {asked} AS text), struct('assistant' AS role, {answered} AS text))"


# The field paths of each layout, and the expression that gives its turns.
_TASK = "concat_ws('\\n\\n', instruction, nullif(input, ''))"
LAYOUTS = {
    ("messages[].role", "messages[].content"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"): (
        "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
        "ELSE m.from END AS role, m.value AS text))"
    ),
    ("prompt", "response"): _pair("prompt", "response"),
    ("prompt", "completion"): _pair("prompt", "completion"),
    ("question", "answer"): _pair("question", "answer"),
    ("instruction", "output"): _pair("instruction", "output"),
    ("instruction", "input", "output"): _pair(_TASK, "output"),
    # One row per turn: the rows of a conversation are gathered in turn order, a
    # missing turn number last. Conversations are short, whatever their number.
    ("turn", "role", "text"): (
        "transform(sort_array(collect_list(struct(turn IS NULL AS late, turn, role, coalesce(text, '') AS text))), "
        "m -> struct(m.role AS role, m.text AS text))"
    ),
}
BY_FINGERPRINT = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``turns`` of chat records in any layout of ``LAYOUTS``.

    Null texts become empty texts, a null list of messages no turns, and repeated
    turn rows stay repeated turns. An unknown layout is an error that names its
    field paths. Select the layout's own columns beforehand: columns of other use
    belong to no layout.
    """
    paths = [p for f in records.schema if f.name != key for p in field_paths(f.dataType, f.name)]
    turns = BY_FINGERPRINT.get(fingerprint(paths))
    if turns is None:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    if "collect_list" in turns:
        found = records.groupBy(key).agg(F.expr(turns).alias("turns"))
    else:
        found = records.select(key, F.expr(turns).alias("turns"))
    clean = "transform(coalesce(turns, array()), t -> struct(coalesce(t.role, '') AS role, coalesce(t.text, '') AS text))"
    return found.select(key, F.expr(clean).cast(TURNS).alias("turns"))


START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
_MARKS = re.compile(r"\\|###|</turn>")
_MARKS_IN_ROLE = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:\\(?:\\|###|</turn>|:)|[^\\:])*): ((?:\\(?:\\|###|</turn>)|(?!</turn>)[^\\])*)</turn>\n", re.DOTALL)


def escape(text: str, marks: re.Pattern = _MARKS) -> str:
    return marks.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of it that count for the loss.

    Those are the texts of the assistant, without marks.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role, _MARKS_IN_ROLE) + AFTER_ROLE, escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def format_chats(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key``, ``formatted`` and ``loss_spans`` (code points) of canonical turns."""
    schema = StructType([turns.schema[key]]).add("formatted", "string").add("loss_spans", ArrayType(ArrayType(IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in ts.as_py()]) for ts in batch.column("turns")]
            spans = pa.array([[list(s) for s in d[1]] for d in done], pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([d[0] for d in done], pa.string()), spans],
                names=[key, "formatted", "loss_spans"],
            )

    return turns.select(key, "turns").mapInArrow(run, schema)


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Turn counts, sizes and digests of formatted conversations, from the strings alone."""
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = StructType([formatted.schema[key]])
    for name in names:
        schema = schema.add(name, "string" if name.endswith("sha256") else "long")

    def summary(text: str, spans: list[list[int]]) -> tuple:
        turns = parse_turns(text)
        said = "".join(f"{role}\n{said}\n" for role, said in turns)
        learned = "".join(unescape(text[a:b]) for a, b in spans)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        return len(turns), digest(said), len(learned), digest(learned), len(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [summary(t.as_py(), s.as_py()) for t, s in zip(batch.column("formatted"), batch.column("loss_spans"), strict=True)]
            columns = [pa.array([r[i] for r in rows], pa.string() if n.endswith("sha256") else pa.int64()) for i, n in enumerate(names)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], names=[key, *names])

    return formatted.mapInArrow(run, schema)


def chat_summary(records: DataFrame) -> DataFrame:
    """Format chat records of any known layout and report what the result holds."""
    return read_back(format_chats(canonical_turns(records)))
