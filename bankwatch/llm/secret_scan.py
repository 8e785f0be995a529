"""Find secrets in texts: passwords, tokens and keys left in source or configuration.

Three plain patterns find what looks like a secret wherever it stands. Beyond
them, a small lexer reads the assignments that source code and configuration
files share (``name = "value"``, ``name: value``, ``"name" => 'value'``,
``<name>value</name>``) as pairs of a name and the literals its value is built
from. A constant may reach a sensitive name by way of others::

    part = "hV7#kq2"            # reported: it ends up in db_password
    db_password = part + "!9xW"

so the pairs are read from the last to the first: what a name is used for later
decides how sensitive its literals are. A literal is reported when the most
sensitive name it reaches, times the literal's own strength, passes a threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankwatch.llm.tables import read

#: Kinds in the order that spans of equal start are listed in; the last is the lexer's.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

NAME = r"[A-Za-z_$][\w$]*(?:[.\-][A-Za-z_$][\w$]*)*"
#: A name and its assignment sign; a subscript or key may close between them.
TARGET = re.compile(rf"(?<![\w$.\-])({NAME})[\"'`\]]*[\x20\t]*(\+?=(?![=>])|:=|=>|:(?![:/=]))[\x20\t]*")
ELEMENT = re.compile(rf"<({NAME})>([^<>\n]+)</\1>")
#: One operand of a value: a quoted literal, a reference in braces, or a bare word.
OPERAND = re.compile(
    r"\"((?:[^\"\\\n]|\\.)*)\"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`|\$\{(" + NAME + r")\}|([^\s\"'`,;#<>(){}\[\]]+)"
)
JOINED = re.compile(r"[\x20\t]*(?:\+|&|\.\.?|\|\|)[\x20\t]*\n?[\x20\t]*(?=[\"'`$A-Za-z_])")

#: How much a part of a name speaks for a secret, or against one.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "pass": 0.8, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "token": 0.9, "bearer": 0.8, "auth": 0.6, "authorization": 0.8, "private": 0.5,
    "key": 0.5, "api": 0.4, "access": 0.3, "signing": 0.4, "encryption": 0.5, "client": 0.1, "salt": 0.5, "pin": 0.5,
}
HARMLESS = {
    "public", "length", "len", "size", "count", "hint", "label", "name", "field", "file", "path", "url", "uri", "id",
    "type", "policy", "expiry", "ttl", "regex", "pattern", "prompt", "header", "max", "min", "placeholder", "primary",
    "foreign", "sort",
}
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your.|redacted|dummy|\*{3}|x{4}|^(.)\1*$|^(?:none|null|true|false)$")
#: Bits of text that make a literal fully secret-like.
STRONG_BITS = 28.0
THRESHOLD = 0.5

SPANS = "array<struct<kind:string,start:int,end:int,name:string,score:double>>"


def sensitivity(name: str) -> float:
    """From 0 to 1: how likely a value of this name is secret."""
    parts = [p.lower() for p in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
    if HARMLESS.intersection(parts):
        return 0.0
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def strength(literal: str, quoted: bool) -> float:
    """From 0 to 1: how much a literal looks like a secret rather than a word or a blank to fill in."""
    n = len(literal)
    if n < 6 or PLACEHOLDER.search(literal):
        return 0.0
    bits = -sum(c * math.log2(c / n) for c in Counter(literal).values())
    plain = literal.isalpha() and (literal.islower() or literal[1:].islower())
    return min(1.0, bits / STRONG_BITS) * (0.4 if plain and not quoted else 1.0)


def name_literal_pairs(text: str) -> list[tuple[str, bool, list]]:
    """Assignments in order: the name, whether it keeps its earlier value, and the operands.

    An operand is a literal, as (start, end, quoted), or the name of a constant
    that was assigned before.
    """
    pairs, known, at = [], set(), 0
    elements = {m.start(): m for m in ELEMENT.finditer(text)} if "</" in text else {}
    for start, m in elements.items():
        pairs.append((start, m[1], False, [(m.start(2), m.end(2), True)]))
    while m := TARGET.search(text, at):
        at, operands = m.end(), []
        while value := OPERAND.match(text, at):
            kind = value.lastindex
            if kind == 4 or (kind == 5 and value[5] in known):
                operands.append(value[kind])
            else:
                operands.append((value.start(kind), value.end(kind), kind < 4))
            at = value.end()
            follows = JOINED.match(text, at)
            if not follows:
                break
            at = follows.end()
        # An object's key can stand where a bare word was read: look there again.
        if operands and not isinstance(operands[0], str) and not operands[0][2]:
            at = m.end()
        pairs.append((m.start(), m[1], m[2] == "+=", operands))
        known.add(m[1])
    if elements:
        pairs.sort(key=lambda p: p[0])
    return [p[1:] for p in pairs]


def sensitive_literals(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Start, end, most sensitive name reached and score of every literal above the threshold."""
    uses: dict[str, tuple[float, str]] = {}
    for name, adds, operands in reversed(name_literal_pairs(text)):
        later = uses.get(name, (0.0, "")) if adds else uses.pop(name, (0.0, ""))
        reached = max((sensitivity(name), name), later)
        if reached[0] == 0.0:
            continue
        for operand in operands:
            if isinstance(operand, str):
                uses[operand] = max(reached, uses.get(operand, (0.0, "")))
                continue
            start, end, quoted = operand
            score = reached[0] * strength(text[start:end], quoted)
            if score >= THRESHOLD:
                yield start, end, reached[1], score


def secrets_in(text: str) -> list[dict]:
    """All spans of a text, by start and then kind; offsets count characters, the end is exclusive."""
    found = [("assign", m.start(), m.end(), m[1], 1.0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", m.start(), m.end(), None, 1.0) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), None, 1.0) for m in HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text:
        spans = sorted((f[1], f[2]) for f in found)
        covered, reach = [], 0
        for start, end in spans:  # overlapping spans as one
            if covered and start <= reach:
                covered[-1] = (covered[-1][0], max(reach, end))
            else:
                covered.append((start, end))
            reach = covered[-1][1]
        i = 0
        for start, end, name, score in sorted(set(sensitive_literals(text))):
            while i < len(covered) and covered[i][1] <= start:
                i += 1
            if i == len(covered) or not covered[i][0] <= start < end <= covered[i][1]:
                found.append(("literal", start, end, name, score))
    found.sort(key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
    return [dict(zip(("kind", "start", "end", "name", "score"), f, strict=True)) for f in found]


def find_secrets(df: DataFrame, column: str = "text") -> DataFrame:
    """Add ``secrets``: every span of a text column that looks like a secret.

    A null or empty text has none. The column replaces an input column of that
    name; all other columns and every row stay, repeated rows included. Each
    text is read whole, in time linear in its length.
    """
    source = df.drop("secrets") if column != "secrets" else df.withColumnRenamed("secrets", "_secrets_text")
    column = "_secrets_text" if column == "secrets" else column
    schema = StructType([*source.schema]).add("secrets", source.sparkSession.createDataFrame([], f"s {SPANS}").schema["s"].dataType)
    kind = pa.list_(pa.struct([
        ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())
    ]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([secrets_in(t.as_py() or "") for t in batch.column(column)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], names=[*batch.schema.names, "secrets"])

    return source.mapInArrow(run, schema)


def listed(spans) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts per plain pattern, a digest of those spans, and all spans."""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
