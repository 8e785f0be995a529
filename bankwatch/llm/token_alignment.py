"""Align the tokens of two vocabularies by the bytes they cover, and count which ids meet.

Both vocabularies start a new token at a space that follows another character, so
texts are cut there and each distinct stretch of a batch is encoded and aligned
once. Wherever a token of either side ends, the pair of tokens before that
place overlaps: a text has as many links as such places.

How many documents hold an id pair is counted by spilling. Every block of texts
sorts its records (id pair, document, times) and writes them as runs, one for each
radix of the first side's ids, compressed with zstd. Tasks merge the pairs of a
bounded number of runs, merge the results again, and so on up a tree, until one
run per radix is left. Pairs arrive there ordered by the first side's id, which gives
each id's highest count on the way. The counts then flow back down the tree to
the runs, where they are added up for each document.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankwatch.llm.tables import cut, read

#: Bytes of text whose records are sorted together.
BLOCK_BYTES = 4 << 20
#: Texts of one block at most, as a power of two; a row's number is its block's, then its own within it.
TEXT_BITS = 20
#: Bits of an id of the second side within a pair.
ID_BITS = 20
RADIXES = 16
#: Runs that one task merges, on average.
FAN_IN = 64
#: Pairs in one compressed frame of a run.
FRAME = 1 << 16
#: Spaces that follow another character: both sides start a token there.
CUTS = re.compile(r"(?<=\S) ")


class ByteLevel:
    """First side: a byte-level BPE vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, data: bytes) -> None:
        import tiktoken
        import tokenizers

        model = json.loads(data)
        # Printable bytes stand for themselves, all others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.coder = tiktoken.Encoding("pairs", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.library = tokenizers.Tokenizer.from_str(data.decode())
        self.library.encode_special_tokens = True
        self.bytes_of = {i: b for b, i in ranks.items()}

    def encode(self, stretches: list[str]) -> list[list[int]]:
        """Ids of each stretch after a space. The first ones are compared with the tokenizers library."""
        ids = [self.coder.encode_ordinary(" " + s) for s in stretches]
        probe = [" " + s for s in stretches[:200] if len(s) < 1000]
        theirs = [e.ids for e in self.library.encode_batch_fast(probe, add_special_tokens=False)]
        if theirs != [i for i, s in zip(ids[:200], stretches, strict=False) if len(s) < 1000]:
            raise ValueError("the byte-level ids differ from the library's")
        return ids


class Pieces:
    """Second side: a piece vocabulary of the sentencepiece library, which puts the space itself."""

    def __init__(self, data: bytes) -> None:
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.space = sp.piece_to_id("▁")
        special = lambda i: sp.is_control(i) or sp.is_unknown(i)
        self.bytes_of = {
            i: bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
            for i in range(sp.vocab_size())
            if not special(i)
        }
        if any(re.search("[^▁]▁", sp.id_to_piece(i)) for i in self.bytes_of):
            raise ValueError("a piece spans words, so stretches cannot be encoded one by one")

    def encode(self, stretches: list[str]) -> list[list[int]]:
        ids = self.library.encode(stretches, num_threads=1)
        return [i if s else [self.space] for i, s in zip(ids, stretches, strict=True)]


def flat(lists: Sequence[Sequence[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64)


def spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``first[i] .. first[i] + size[i] - 1``, in a row."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


class Aligner:
    """Tokens, groups and links of texts under two vocabularies, given as bytes."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        self.sides = ByteLevel(byte_level), Pieces(pieces)
        self.widths = []
        for side in self.sides:
            widths = np.zeros(max(side.bytes_of) + 1, dtype=np.int64)
            widths[list(side.bytes_of)] = list(map(len, side.bytes_of.values()))
            self.widths.append(widths)

    def align(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
        """Align stretches of text, each with the space before it.

        Returns which of them both sides spell exactly; for each the tokens of
        both sides, groups and links; its groups as text; and all links in a row,
        as pairs of ids. A stretch that is not spelt has none.
        """
        ids = [side.encode(stretches) for side in self.sides]
        spelt = np.ones(len(stretches), dtype=bool)
        for side, own in zip(self.sides, ids, strict=True):
            for at, (tokens, stretch) in enumerate(zip(own, stretches, strict=True)):
                if b"".join([side.bytes_of.get(i, b"") for i in tokens]) != b" " + stretch.encode():
                    spelt[at] = False
        for at in np.flatnonzero(~spelt):
            ids[0][at], ids[1][at] = [], []
        tokens = [flat(own) for own in ids]
        ends = [np.cumsum(widths[t]) for widths, t in zip(self.widths, tokens, strict=True)]
        # Both sides cover the same bytes, so places can be compared over all stretches.
        links, groups = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        left, right = (t[np.searchsorted(e, links)] for t, e in zip(tokens, ends, strict=True))
        upto = [np.cumsum(list(map(len, own))) for own in ids]
        last = np.append(0, ends[0])[upto[0]]
        upto += [np.searchsorted(places, last, side="right") for places in (groups, links)]
        counts = np.diff(np.stack(upto), axis=1, prepend=0)
        return spelt, counts, self._spell(tokens, ends, groups, counts), (left << ID_BITS) | right

    def _spell(self, tokens: list[np.ndarray], ends: list[np.ndarray], groups: np.ndarray, counts: np.ndarray) -> list[str]:
        """Groups as text: ids of both sides with | between them, and ; between groups."""
        # A group's tokens of the first side come before those of the second.
        place = np.concatenate([2 * np.searchsorted(groups, e) + side for side, e in enumerate(ends)])
        order = np.argsort(place, kind="stable")
        place, all_ids = place[order], np.concatenate(tokens)[order].tolist()
        closes = np.append(place[1:] != place[:-1], True)
        marks = np.where(closes, 1 + (place & 1), 0).tolist()
        words = [f"{i}{',|;'[m]}" for i, m in zip(all_ids, marks, strict=True)]
        bounds = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
        return ["".join(words[a:b])[:-1] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


# Runs ---------------------------------------------------------------------

def packed(frames: Iterator[dict[str, np.ndarray]]) -> bytes:
    """Frames of equal columns as an Arrow stream, compressed with zstd."""
    sink, writer = pa.BufferOutputStream(), None
    for frame in frames:
        batch = pa.RecordBatch.from_arrays(list(map(pa.array, frame.values())), names=list(frame))
        if writer is None:
            writer = pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
        writer.write_batch(batch)
    if writer is None:
        return b""
    writer.close()
    return sink.getvalue().to_pybytes()


def frames_of(data: bytes) -> Iterator[dict[str, np.ndarray]]:
    if data:
        for batch in pa.ipc.open_stream(data):
            yield {name: batch.column(name).to_numpy() for name in batch.schema.names}


def whole(data: bytes) -> dict[str, np.ndarray]:
    frames = list(frames_of(data))
    return {name: np.concatenate([f[name] for f in frames]) for name in (frames[0] if frames else ())}


def framed(**columns: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    for at in range(0, len(next(iter(columns.values()), ())), FRAME):
        yield {name: c[at : at + FRAME] for name, c in columns.items()}


def merged(runs: list[Iterator[dict[str, np.ndarray]]]) -> Iterator[dict[str, np.ndarray]]:
    """Merge runs ordered by pair and add up the documents of equal pairs.

    A heap holds the last pair of each run's current frame. Up to the least of
    them, everything is at hand.
    """
    current, heap = {}, []

    def refill(i: int) -> None:
        current.pop(i, None)
        if (frame := next(runs[i], None)) is not None:
            current[i] = frame["pair"], frame["docs"]
            heapq.heappush(heap, (int(frame["pair"][-1]), i))

    for i in range(len(runs)):
        refill(i)
    while heap:
        bound, parts = heap[0][0], []
        for i, (pair, docs) in current.items():
            stop = np.searchsorted(pair, bound, side="right")
            if stop:
                parts.append((pair[:stop], docs[:stop]))
                current[i] = pair[stop:], docs[stop:]
        pair, docs = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(pair, kind="stable")
        pair, docs = pair[order], docs[order]
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        yield {"pair": pair[first], "docs": np.add.reduceat(docs.astype(np.int64), first)}
        while heap and heap[0][0] == bound:
            refill(heapq.heappop(heap)[1])


def with_highest(frames: Iterator[dict[str, np.ndarray]]) -> Iterator[dict[str, np.ndarray]]:
    """Mark the pairs with the highest count of their first id, whose pairs follow one another."""
    kept = None
    for frame in chain(frames, [None]):
        if kept is not None and frame is not None:
            frame = {name: np.concatenate([kept[name], c]) for name, c in frame.items()}
        ready = frame or kept
        if ready is None:
            return
        owner = ready["pair"] >> ID_BITS
        # The last id's pairs may go on in the next frame.
        stop = np.searchsorted(owner, owner[-1]) if frame is not None else len(owner)
        kept = {name: c[stop:] for name, c in ready.items()}
        if stop:
            owner, docs = owner[:stop], ready["docs"][:stop]
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            highest = np.repeat(np.maximum.reduceat(docs, first), np.diff(np.append(first, stop)))
            yield {"pair": ready["pair"][:stop], "docs": docs, "best": (docs == highest).astype(np.uint8)}


# Spark --------------------------------------------------------------------

RUN = "radix int, node long, pairs binary"


def parent(node: str, nodes: int) -> F.Column:
    return F.pmod(F.xxhash64(node), F.lit(nodes)).alias("node")


def merge_runs(runs: DataFrame, nodes: int) -> DataFrame:
    """Merge runs into ``nodes`` runs per radix; a single one gets its ids' highest counts marked."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        frames = merged([frames_of(r) for r in table["pairs"].to_pylist()])
        data = packed(with_highest(frames) if nodes == 1 else frames)
        return pa.table({"radix": [key[0]], "node": [key[1]], "pairs": [data]}, schema=ARROW_RUN)

    return runs.select("radix", parent("node", nodes), "pairs").groupBy("radix", "node").applyInArrow(merge, RUN)


ARROW_RUN = pa.schema([("radix", pa.int32()), ("node", pa.int64()), ("pairs", pa.binary())])


def pass_down(children: DataFrame, totals: DataFrame, nodes: int) -> DataFrame:
    """Give each run the corpus-wide counts of its own pairs, from the run it was merged into."""

    def restrict(runs: pa.Table, above: pa.Table) -> pa.Table:
        known = whole(above["pairs"][0].as_py())
        out = []
        for run in runs["pairs"].to_pylist():
            at = np.searchsorted(known["pair"], whole(run)["pair"]) if run else slice(0)
            out.append(packed(framed(**{name: c[at] for name, c in known.items()})))
        return pa.table({"radix": runs["radix"], "node": runs["child"], "pairs": out}, schema=ARROW_RUN)

    runs = children.select("radix", parent("node", nodes), F.col("node").alias("child"), "pairs")
    return runs.groupBy("radix", "node").cogroup(totals.groupBy("radix", "node")).applyInArrow(restrict, RUN)


def add_up(runs: DataFrame, totals: DataFrame, nodes: int) -> DataFrame:
    """For each text: the sum of its links' counts, and how many links are the best of their first id."""

    def contribute(blocks: pa.Table, above: pa.Table) -> pa.Table:
        known = whole(above["pairs"][0].as_py())
        out = []
        for block, pairs, members in zip(*(blocks[c].to_pylist() for c in ("block", "pairs", "members")), strict=True):
            if not pairs:
                continue
            run, texts = whole(pairs), whole(members)
            at = np.repeat(np.searchsorted(known["pair"], run["pair"]), run["docs"])
            sums = np.zeros((2, int(texts["text"].max()) + 1), dtype=np.int64)
            times = texts["times"].astype(np.int64)
            np.add.at(sums[0], texts["text"], times * known["docs"][at])
            np.add.at(sums[1], texts["text"], times * known["best"][at])
            rows = np.flatnonzero(sums[0])
            out.append([(block << TEXT_BITS) + rows, sums[0][rows], sums[1][rows]])
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("number", "count_sum", "n_best"), columns, strict=True)))

    blocks = runs.select("radix", parent("node", nodes), F.col("node").alias("block"), "pairs", "members")
    parts = blocks.groupBy("radix", "node").cogroup(totals.groupBy("radix", "node")).applyInArrow(
        contribute, "number long, count_sum long, n_best long"
    )
    return parts.groupBy("number").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def spill(docs: DataFrame, column: str, byte_level: str, pieces: str, digest: bool) -> DataFrame:
    """Texts with their own counts, and the runs of their blocks, in one table.

    A text's row has ``row`` (its other columns), ``number``, counts and ``groups``; a
    run's has ``radix``, ``node`` (its block), ``pairs`` and ``members``.
    """
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    others = [c for c in docs.columns if c != column]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(None).cast("int").alias("none"))
    source = docs.select(row.alias("row"), F.col(f"`{column}`").alias("text"))
    schema = StructType().add("row", source.schema["row"].dataType)
    for name in ("number", *COUNTS):
        schema = schema.add(name, "long")
    schema = schema.add("groups", "string").add("radix", "integer").add("node", "long").add("pairs", "binary").add("members", "binary")

    def block(aligner: Aligner, number: int, rows: pa.Array, texts: list[str]) -> Iterator[dict[str, pa.Array]]:
        parts = [CUTS.split(t) if t else [] for t in texts]
        distinct = {s: i for i, s in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        spelt, counts, groups, links = aligner.align(list(distinct))
        used = np.fromiter(map(distinct.__getitem__, chain.from_iterable(parts)), dtype=np.int64)
        owner = np.repeat(np.arange(len(parts)), list(map(len, parts)))
        fine = np.ones(len(parts), dtype=bool)
        fine[owner[~spelt[used]]] = False
        used, owner = used[fine[owner]], owner[fine[owner]]
        sums = np.zeros((len(COUNTS), len(parts)), dtype=np.int64)
        for total, own in zip(sums, counts, strict=True):
            np.add.at(total, owner, own[used])
        spelling = [";".join([groups[distinct[s]] for s in p]) if ok else "" for p, ok in zip(parts, fine, strict=True)]
        if digest:
            spelling = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spelling]
        yield {"row": rows, "number": (number << TEXT_BITS) + np.arange(len(parts)), **dict(zip(COUNTS, sums, strict=True)), "groups": spelling}
        size = counts[-1][used]
        found = links[spans((np.cumsum(counts[-1]) - counts[-1])[used], size)]
        found = np.sort((found << TEXT_BITS) | np.repeat(owner, size)) if len(parts) > 1 else np.sort(found << TEXT_BITS)
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
        times, found = np.diff(np.append(first, len(found))), found[first]
        pair, text = found >> TEXT_BITS, found & ((1 << TEXT_BITS) - 1)
        radix = (pair >> ID_BITS) % RADIXES
        runs = {"radix": np.arange(RADIXES, dtype=np.int32), "node": np.full(RADIXES, number), "pairs": [], "members": []}
        for r in range(RADIXES):
            mine = radix == r
            own = pair[mine]
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
            docs = np.diff(np.append(first, len(own))).astype(np.uint32)
            runs["pairs"].append(packed(framed(pair=own[first], docs=docs)))
            small = np.min_scalar_type(int(times.max(initial=1)))
            runs["members"].append(packed(framed(text=text[mine].astype(np.uint32 if len(parts) > 65536 else np.uint16), times=times[mine].astype(small))))
        yield runs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        number = TaskContext.get().partitionId() << 20
        target = None
        for batch in batches:
            target = target or output_schema(batch.schema.field("row").type)
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).to_numpy())
            at = 0
            while at < batch.num_rows:
                stop = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_BYTES, side="right"))
                part = batch.slice(at, max(stop - at, 1))
                for made in block(aligner, number, part.column("row"), [t or "" for t in part.column("text").to_pylist()]):
                    n = len(next(iter(made.values())))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(made[f.name], f.type) if f.name in made else pa.nulls(n, f.type) for f in target], schema=target
                    )
                at, number = at + part.num_rows, number + 1

    def output_schema(row_type: pa.DataType) -> pa.Schema:
        numbers = [(name, pa.int64()) for name in ("number", *COUNTS)]
        runs = [("radix", pa.int32()), ("node", pa.int64()), ("pairs", pa.binary()), ("members", pa.binary())]
        return pa.schema([("row", row_type), *numbers, ("groups", pa.string()), *runs])

    return source.mapInArrow(run, schema)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, column: str = "text", digest: bool = False) -> DataFrame:
    """Align the tokens that two vocabularies give to a text column.

    Replaces the column by the number of tokens on both sides (``n_a``, ``n_b``),
    ``n_groups``, ``n_links``; ``count_sum``, the sum over links of how many
    documents hold the link's id pair; ``n_best``, the links whose pair is the
    most widely held one of its first id, ties included; and ``groups``, the ids
    between places where tokens of both sides end, as ``a1,a2|b1;a3|b2``, or
    its SHA-256 with ``digest``. A null or empty text, and one that either side
    can't spell exactly, has zeros and an empty text. All other columns and all rows stay;
    repeated rows count as documents of their own. ``byte_level`` and ``pieces``
    are paths of the two vocabularies; a task holds one text at least in memory, as a whole.
    """
    stored = cut(spill(docs, column, byte_level, pieces, digest))
    runs = stored.where("radix IS NOT NULL")
    nodes = runs.where("radix = 0").count()
    levels, above = [runs], []
    while not above or above[-1] > 1:
        nodes = -(-nodes // FAN_IN) or 1
        levels.append(cut(merge_runs(levels[-1], nodes)))
        above.append(nodes)
    totals = levels.pop()
    while len(levels) > 1:
        totals = cut(pass_down(levels.pop(), totals, above.pop()))
    sums = add_up(runs, totals, above.pop())
    names = [c for c in docs.columns if c != column and c not in (*COUNTS, "n_best", "count_sum", "groups")]
    found = stored.where("radix IS NULL").join(sums, "number", "left")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return found.select(*[F.col(f"row.`{c}`") for c in names], *COUNTS, zero("n_best"), zero("count_sum"), "groups")


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_tokens(docs, *paths, digest=True)
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
