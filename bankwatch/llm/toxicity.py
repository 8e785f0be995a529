"""Toxic texts by a learned lexicon that is matched despite misspellings.

The lexicon holds words, and stems with any ending, that labelled toxic texts use
and others do not. It is kept as a trie. A Levenshtein automaton accepts all
strings within an edit of a word; intersecting it with the trie follows both at
once, so one automaton finds every misspelling of every term. Its states are
worked out once, on the driver; a text then costs one table look-up per letter, and
most words end in the dead state after a few.

A term inside quotation marks reports abuse more often than it is abuse. Every hit
is therefore weighed by its context window: hits between quotation marks, or near a
word of reporting, are counted apart from plain ones. A logistic model over the
counts, fitted on the same labelled texts, gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.quality_model import FIT_ROWS, fitting_rows, held_out
from bankwatch.llm.tables import read
from bankwatch.llm.words import Texts, texts

#: Uses in toxic texts that a term needs, and endings that a stem needs. Neither grows with
#: the number of texts, so a language with few toxic ones gets its terms as well.
MIN_TOXIC_USES, MIN_ENDINGS = 5, 4
#: A term's log-odds of toxic use must be above zero by so many standard errors.
SURE_ERRORS = 1.5
STEM_LETTERS = (4, 5, 6)
#: Shorter terms are matched exactly: too many words lie within one edit of them.
FUZZY_FROM = 6
#: Letters on both sides of a hit that are searched for signs of quotation.
CONTEXT = 60
#: Marks that open and close a quotation, in the ways of several languages.
QUOTES = ("“”", "„“", "«»", "»«", "‹›", "‘’", '""')
APOSTROPHE = re.compile(r"(?<=\w)’(?=\w)")
REPORTING = re.compile(r"\b(?:said|says|wrote|called|quote\w*|dijo|escribi\w+|sagte|schrieb|a dit|écrit)\b", re.IGNORECASE)
TOXIC_FROM = 0.5


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Terms that are surely used more in toxic texts than in others; a stem ends in ``*``.

    A text counts once for a word, by the place of its first use. Uses between the same
    two neighbours count once as well, so copies of one text do not make a term.
    """
    split = labelled.select("doc_id", "toxic", F.split(F.lower("text"), r"[^\p{L}]+").alias("w"))
    near = F.transform("w", lambda x, i: F.struct(x.alias("word"), i.alias("i"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("near")))
    uses = (
        split.select("doc_id", "toxic", F.inline(near))
        .where(F.length("word") >= STEM_LETTERS[0])
        .groupBy("doc_id", "toxic", "word")
        .agg(F.min(F.struct("i", "near")).alias("first"))
        .select("toxic", "word", "first.near")
        .distinct()
    )
    stems = F.array(*[F.concat(F.substring("word", 1, n), F.lit("*")) for n in STEM_LETTERS])
    toxic, clean = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    terms = (
        uses.select("toxic", "word", F.explode(F.array_append(stems, F.col("word"))).alias("term"))
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("n"), F.count_distinct(F.hash("word")).alias("words")
        )
        .where((F.col("toxic") >= MIN_TOXIC_USES) & (~F.col("term").endswith("*") | (F.col("words") >= MIN_ENDINGS)))
        .where(F.log(toxic / clean) > SURE_ERRORS * F.sqrt(1 / toxic + 1 / clean))
    )
    lexicon: list[str] = []
    for term in sorted((r.term for r in terms.collect()), key=lambda t: (not t.endswith("*"), len(t), t)):
        if not any(s.endswith("*") and term.startswith(s[:-1]) for s in lexicon):
            lexicon.append(term)
    return lexicon


class FuzzyLexicon:
    """The lexicon trie intersected with the automata for at most one edit."""

    DEAD, EXACT, FUZZY = 0, 1, 2

    def __init__(self, lexicon: list[str]) -> None:
        letters = sorted({c for t in lexicon for c in t.rstrip("*")})
        #: 0: no letter; 1: a letter of no term.
        self.code = {c: i + 2 for i, c in enumerate(letters)}
        trie: list[dict[int, int]] = [{}]
        ends: dict[int, str] = {}
        reach = {0: 0}  # the longest term below a node decides whether edits are allowed
        for term in lexicon:
            node, stem = 0, term.rstrip("*")
            for c in stem:
                reach[node] = max(reach[node], len(stem))
                if self.code[c] not in trie[node]:
                    trie[node][self.code[c]] = len(trie)
                    reach[len(trie)] = 0
                    trie.append({})
                node = trie[node][self.code[c]]
            reach[node] = max(reach[node], len(stem))
            ends[node] = term

        def spread(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Add the states reached by leaving out a letter of the term; drop the pointless ones."""
            more = {(n, 1) for node, edits in states if edits == 0 for n in trie[node].values()}
            best: dict[int, int] = {}
            for node, edits in states | more:
                if edits == 0 or reach[node] >= FUZZY_FROM:
                    best[node] = min(best.get(node, 1), edits)
            return frozenset(best.items())

        def step(state: frozenset, letter: int) -> frozenset:
            out = set()
            for node, edits in state:
                if ends.get(node, "").endswith("*"):
                    out.add((node, edits))  # a stem takes any ending
                if letter in trie[node]:
                    out.add((trie[node][letter], edits))
                if edits == 0:
                    out |= {(n, 1) for n in trie[node].values()} | {(node, 1)}
            return spread(out)

        start = spread({(0, 0)})
        number = {frozenset(): 0, start: 1}
        table, accepts, waiting = [], [], [frozenset(), start]
        while waiting:
            state = waiting.pop(0)
            row = [0]
            for letter in range(1, len(letters) + 2):
                after = step(state, letter) if state else state
                if after not in number:
                    number[after] = len(number)
                    waiting.append(after)
                row.append(number[after])
            table.append(row)
            # A misspelt stem would take in half the language, so it must be exact.
            hits = {edits for node, edits in state if node in ends and (edits == 0 or len(ends[node]) >= FUZZY_FROM and not ends[node].endswith("*"))}
            accepts.append(self.EXACT if 0 in hits else self.FUZZY if hits else self.DEAD)
        self.table, self.accepts = np.array(table, dtype=np.int32), np.array(accepts, dtype=np.int8)
        self.code_of = np.zeros(0x110000, dtype=np.int32)
        for point in range(len(self.code_of)):
            if chr(point).isalpha():
                self.code_of[point] = self.code.get(chr(point).lower(), 1)

    def hits(self, part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte position, text number and kind of every word that matches a term."""
        lead = np.flatnonzero((part.data & 0xC0) != 0x80)
        data = np.append(part.data, np.zeros(3, np.uint8)).astype(np.int32)
        point = data[lead]
        # Characters of two, three and four bytes.
        for size, first_byte, bits in ((2, 0xC0, 31), (3, 0xE0, 15), (4, 0xF0, 7)):
            at = np.flatnonzero(data[lead] >= first_byte)
            value = data[lead[at]] & bits
            for i in range(1, size):
                value = value << 6 | data[lead[at] + i] & 63
            point[at] = value & 0x1FFFFF
        letters = np.append(self.code_of[point], 0)
        first = letters[:-1] > 0
        first[1:] &= letters[:-2] == 0
        begins = np.searchsorted(lead, part.bounds[:-1][np.diff(part.bounds) > 0])
        first[begins] = letters[begins] > 0  # a word does not reach into the next text
        ends_text = np.zeros(len(letters), dtype=bool)
        ends_text[begins] = True
        start = np.flatnonzero(first)
        at, state, found = start.copy(), np.ones(len(start), dtype=np.int32), []
        while len(at):
            letter = np.where(ends_text[at] & (at > start), 0, letters[at])
            over = letter == 0
            kind = self.accepts[state]
            hit = over & (kind > 0)
            found.append((start[hit], kind[hit]))
            state = self.table[state, letter]
            go = state > 0
            at, start, state = at[go] + 1, start[go], state[go]
        where = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
        kinds = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int8)
        where = lead[where] if len(where) else where
        return where, np.searchsorted(part.bounds, where, side="right") - 1, kinds


def is_quoted(text: bytes, at: int) -> bool:
    """Whether the words around a hit present it as somebody else's."""
    before = APOSTROPHE.sub("", text[max(0, at - CONTEXT) : at].decode("utf-8", "ignore"))
    after = APOSTROPHE.sub("", text[at : at + CONTEXT].decode("utf-8", "ignore"))
    return bool(REPORTING.search(before)) or any(_opened(before, a, b) and b in after for a, b in QUOTES)


def _opened(before: str, opening: str, closing: str) -> bool:
    """Whether a quotation that began in ``before`` still goes on at its end."""
    if opening == closing:
        return before.count(opening) % 2 == 1
    # A mark that opens has no letter before it; » closes in French and opens in German.
    begins = max((m.start() for m in re.finditer(rf"(?<!\w){opening}", before)), default=-1)
    return begins >= 0 and closing not in before[begins + 1 :]


def hit_features(column: pa.Array, lexicon: FuzzyLexicon) -> np.ndarray:
    """Per text: exact and misspelt terms, plain and quoted, on a log scale."""
    rows = []
    for part in texts(column):
        counts = np.zeros((len(part), 4))
        for at, owner, kind in zip(*lexicon.hits(part), strict=True):
            a, b = part.bounds[owner], part.bounds[owner + 1]
            near = part.data[max(a, at - CONTEXT) : min(b, at + CONTEXT)].tobytes()
            counts[owner, kind - 1 + 2 * is_quoted(near, at - max(a, at - CONTEXT))] += 1
        rows.append(np.log1p(counts))
    return np.concatenate(rows) if rows else np.zeros((0, 4))


@dataclass
class ToxicityModel:
    lexicon: FuzzyLexicon
    weights: np.ndarray  #: of the four counts, then the constant

    def score(self, column: pa.Array) -> np.ndarray:
        x = hit_features(column, self.lexicon)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:4] + self.weights[4], -30, 30)))


#: Where the fit starts and what it is drawn to: a plain exact term is abuse, others are hints.
PRIOR_WEIGHTS = np.array([4.0, 1.5, 1.0, 0.3, -2.5])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from at most ``rows`` labelled texts.

    Without labels, or without a term that tells toxic texts apart, the lexicon is
    empty and every text gets the same low score.
    """
    labelled = fitting_rows(docs, labels, "toxic", rows).select("doc_id", "toxic", "text")
    lexicon = FuzzyLexicon(learn_lexicon(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = pa.array(list(hit_features(b.column("text"), lexicon)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column("doc_id").cast(pa.int64()), b.column("toxic").cast(pa.int32()), x], names=["doc_id", "toxic", "x"])

    found = labelled.mapInArrow(run, "doc_id long, toxic int, x array<double>").toPandas().sort_values("doc_id")
    x = np.column_stack([np.array(found["x"].tolist(), dtype=float).reshape(-1, 4), np.ones(len(found))])
    toxic, weights = found["toxic"].to_numpy(dtype=float), PRIOR_WEIGHTS.copy()
    for _ in range(50 if len(x) else 0):  # Newton steps
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - toxic) + (weights - PRIOR_WEIGHTS)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(5), slope)
    return ToxicityModel(lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, to documents; null and empty texts have no hits.

    All input columns stay, save one named ``score``, which is replaced.
    """
    docs = docs.drop("score")
    schema = docs.select("*").schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column(column)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out part."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
