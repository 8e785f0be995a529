"""Remove passages that an earlier document already holds.

A byte goes if some string of ``LENGTH`` bytes around it also starts in a document
with a smaller id. Comparing all such strings directly would multiply the corpus,
so the work is narrowed first:

1. Every string of ``LENGTH`` bytes contains an anchor, a short substring whose hash is
   the smallest around. Equal strings have equal anchors. Anchors that only one
   document holds end the matter for the text around them. Those that several hold
   are noted in a bit map of fixed size; a bit set by chance costs some work and
   changes nothing.
2. The documents are dealt out in blocks by ranges of ids. The text around each noted
   anchor is cut out, and blocks compare their cuttings by hash. Inside a repeated passage the
   whole cutting is held by an earlier block, which settles it in a byte.
3. Only where different cuttings have the same anchor, mostly at the ends of passages, does
   their text go to one task. Intervals of their Burrows-Wheeler transform give all
   strings of ``LENGTH`` bytes that are equal, and the smallest id that holds each. Anchors with
   too much text around them for one task have their strings compared one by one
   instead, over all tasks.
4. Each block takes out what is held earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.suffix_intervals import equal_prefix_groups
from bankwatch.llm.tables import MAP_BITS, bit_maps, in_map, read
from bankwatch.llm.words import SubstringHashes, Texts, mix, texts

LENGTH = 50
ANCHOR = 24
#: Bytes of cuttings that a task compares at once, and of those that one transform takes: its
#: arrays then stay in the processor's cache. Cuttings around one anchor stay together.
TRANSFORM_BYTES, CACHED_BYTES = 1 << 20, 1 << 16
#: The low bits of a hash name its place in a bit map. Its high bits would crowd one
#: corner, as anchors have small hashes.
PLACES = (1 << MAP_BITS) - 1
#: Anchors that a task packs or merges at once.
PACKED_ANCHORS = 2_000_000
#: Text of the documents that are handled as one block.
BLOCK_BYTES = 4 << 20
#: What is known of a cutting: an earlier block has it, or others have its anchor.
HELD, MET = 1, 2
LOW_BITS = np.uint64((1 << 32) - 1)
RANGE_BITS = np.uint64(((1 << 16) - 1) << 32)
NO_ID = np.iinfo(np.int64).max
NULL_ID = -NO_ID - 1


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling their number."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = best(values[:-step], values[step:])
        span += step
    return values


def anchors(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte position, text number and hash of the anchors of all texts.

    Each run of ``LENGTH`` bytes has one: its ``ANCHOR`` bytes with the smallest hash.
    """
    if len(part.data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes = np.maximum(SubstringHashes(part.data).windows(ANCHOR), np.uint64(1))
    width, n = LENGTH - ANCHOR + 1, len(part.data) - LENGTH + 1
    least = np.zeros(n + 2 * (width - 1), dtype=np.uint64)
    inner = least[width - 1 : width - 1 + n]
    inner[:] = sliding(np.minimum, hashes, width)
    for bound in part.bounds[1:-1].tolist():  # no run goes on in the next text
        inner[max(bound - LENGTH + 1, 0) : bound] = 0
    # The smallest hash of some run around it is also the largest of those runs' smallest.
    at = np.flatnonzero(hashes == sliding(np.maximum, least, width))
    owner = np.searchsorted(part.bounds, at, side="right") - 1
    return at, owner, hashes[at]


def packed_anchors(docs: DataFrame) -> DataFrame:
    """The anchors of all texts in lists by ``range``, their lowest 16 bits.

    ``once`` lists the next 32 bits of those that occur once among some texts, ``more`` the
    others, each followed by twice its number of occurrences, plus 1 if two rows or more hold it.
    """

    def pack(hashes: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
        code = (hashes << np.uint64(32) & RANGE_BITS) | (hashes >> np.uint64(16) & LOW_BITS)
        order = np.argsort(code, kind="stable")
        code, row = code[order], row[order]
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        last = np.append(first[1:], len(code)) - 1
        code, n = code[first], (last - first + 1) * 2 + (row[first] != row[last])
        single = n == 2
        number = (code >> np.uint64(32)).astype(np.int64)
        ranges = np.unique(number)
        pairs = np.stack([(code[~single] & LOW_BITS).astype(np.uint32), n[~single].astype(np.uint32)], axis=1)
        lists = []
        for data, holds in (((code[single] & LOW_BITS).astype(np.uint32), number[single]), (pairs, number[~single])):
            ends = np.append(0, np.searchsorted(holds, ranges, side="right")) * (data.nbytes // max(len(data), 1))
            lists.append(pa.Array.from_buffers(pa.binary(), len(ranges), [None, *map(pa.py_buffer, (ends.astype(np.int32), data.tobytes()))]))
        return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), *lists], names=["range", "once", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, rows = [], 0, 0
        for batch in batches:
            for part in texts(batch.column("text")):
                _, owner, hashes = anchors(part)
                waiting.append((hashes, owner + (rows + part.first)))
                size += len(hashes)
                if size > PACKED_ANCHORS:
                    yield pack(*map(np.concatenate, zip(*waiting, strict=True)))
                    waiting, size = [], 0
            rows += batch.num_rows
        if size:
            yield pack(*map(np.concatenate, zip(*waiting, strict=True)))

    return docs.select("text").mapInArrow(run, "range int, once binary, more binary")


def shared_anchor_maps(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bit maps of anchors that two rows or more hold: those for one task, and frequent ones."""

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        number = batch.column("range").to_numpy().astype(np.uint64) << np.uint64(32)
        found = []
        for name, width in (("once", 1), ("more", 2)):
            column = batch.column(name)
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(np.uint32).reshape(-1, width)
            code = np.repeat(number, np.diff(ends) // (4 * width)) | data[:, 0]
            found.append((code, data[:, 1].astype(np.int64) if width == 2 else np.full(len(code), 2)))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def merged(code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(code, kind="stable")
        code, n = code[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.zeros(0, np.int64)
        lists = np.diff(np.append(first, len(code)))
        several = (lists > 1) | (n[first] % 2 == 1)
        total = np.add.reduceat(n // 2, first)[several] if len(code) else n
        code = code[first][several]
        place = ((code & LOW_BITS) << np.uint64(16) | code >> np.uint64(32)) & np.uint64(PLACES)
        often = total * (2 * LENGTH - ANCHOR + 1) > TRANSFORM_BYTES
        return pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array(often)], names=["place", "often"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(entries(batch))
            size += len(waiting[-1][0])
            if size > PACKED_ANCHORS:
                code, n = map(np.concatenate, zip(*waiting, strict=True))
                # Lists of the last range may go on in the next batch.
                whole = code >> np.uint64(32) < np.uint64(batch.column("range")[-1].as_py())
                yield merged(code[whole], n[whole])
                waiting, size = [(code[~whole], n[~whole])], 0
        yield merged(*map(np.concatenate, zip(*waiting, strict=True)))

    lists = packed_anchors(docs).repartition("range").sortWithinPartitions("range")
    shared, frequent = bit_maps(lists.mapInArrow(run, "place long, often boolean"), F.lit(True), F.col("often"))
    return shared & ~frequent, frequent


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Documents with their ``block``, a range of ids of about ``BLOCK_BYTES`` of text, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    bounds = docs.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    if len(splits) == 2:
        return docs.withColumn("block", F.lit(0)), 1
    ranges = Bucketizer(splits=splits, inputCol="place", outputCol="range")
    # Null ids stand before all others.
    placed = ranges.transform(docs.withColumn("place", F.coalesce("id", F.lit(NULL_ID)).cast("double")))
    return placed.select("id", "text", F.col("range").cast("int").alias("block")), len(splits) - 1


class Cuttings:
    """The text around every noted anchor of a block, and which of the cuttings are equal.

    Equal cuttings are a class. Classes are in order of ``range``, ``code`` and ``name``, so
    they are the same list whatever order the rows come in.
    """

    def __init__(self, block: pa.Table, noted: np.ndarray, ranges: int) -> None:
        self.ids = block.column("id").cast(pa.int64()).fill_null(NULL_ID).to_numpy()
        found, data, bounds, size = [], [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)], 0
        for part in texts(block.column("text")):
            at, owner, hashes = anchors(part)
            chosen = in_map(noted, (hashes & np.uint64(PLACES)).astype(np.int64))
            at, owner, hashes = at[chosen], owner[chosen], hashes[chosen]
            begin = np.maximum(at - (LENGTH - ANCHOR), part.bounds[owner])
            end = np.minimum(at + LENGTH, part.bounds[owner + 1])
            names = SubstringHashes(part.data).of(begin, end) ^ mix(hashes)
            found.append((begin + size, end + size, owner + part.first, hashes, names))
            data.append(part.data)
            bounds.append(part.bounds[1:] + size)
            size += len(part.data)
        self.data, self.bounds = np.concatenate(data), np.concatenate(bounds)
        none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
        begin, end, row, hashes, names = map(np.concatenate, zip(none, *found, strict=True))
        spread = mix(hashes)
        place = (spread % np.uint64(ranges)) << np.uint64(32) | spread >> np.uint64(32)
        order = np.lexsort((names, place))
        self.begin, self.end, self.id = begin[order], end[order], self.ids[row[order]]
        place, names, hashes = place[order], names[order], hashes[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (place[1:] != place[:-1]) | (names[1:] != names[:-1])
        first = np.flatnonzero(new)
        self.of_class, self.first = np.cumsum(new) - 1, first
        self.range, self.code = (place[first] >> np.uint64(32)).astype(np.int32), (place[first] & LOW_BITS).astype(np.uint32)
        self.name, self.anchor = names[first], hashes[first]
        self.least = np.minimum.reduceat(self.id, first) if len(first) else self.id


def named_classes(docs: DataFrame, noted: Broadcast, ranges: int) -> DataFrame:
    """Per block and ``range`` of anchors, the classes of its cuttings: 4 bytes of the anchor, 8 of the name."""

    def run(block: pa.Table) -> pa.Table:
        cut_out = Cuttings(block, noted.value, ranges)
        begin = np.flatnonzero(np.diff(cut_out.range, prepend=-1))
        pieces = zip(begin.tolist(), [*begin[1:].tolist(), len(cut_out.range)], strict=False)
        lists = [cut_out.code[a:b].tobytes() + cut_out.name[a:b].tobytes() for a, b in pieces]
        number = np.full(len(begin), block.column("block")[0].as_py(), np.int32)
        return pa.table({"range": cut_out.range[begin], "block": number, "classes": pa.array(lists, pa.binary())})

    return docs.groupBy("block").applyInArrow(run, "range int, block int, classes binary")


def compared_classes(classes: DataFrame) -> DataFrame:
    """A byte for each class of a block and range, in order: ``HELD``, ``MET`` or 0.

    ``HELD``: an earlier block has the same cutting. ``MET``: this block is the first
    with it, and there are other cuttings around the same anchor.
    """

    def run(lists: pa.Table) -> pa.Table:
        data = lists.column("classes").to_pylist()
        sizes = np.array([len(d) // 12 for d in data])
        code = np.concatenate([np.frombuffer(d, np.uint32, n) for d, n in zip(data, sizes, strict=True)])
        name = np.concatenate([np.frombuffer(d, np.uint64, n, 4 * n) for d, n in zip(data, sizes, strict=True)])
        order = np.lexsort((np.repeat(lists.column("block").to_numpy(), sizes), name, code))
        code, name = code[order], name[order]
        group, new = np.ones(len(code), dtype=bool), np.ones(len(code), dtype=bool)
        group[1:] = code[1:] != code[:-1]
        new[1:] = group[1:] | (name[1:] != name[:-1])
        several = np.add.reduceat(new.astype(np.int64), np.flatnonzero(group)) > 1
        found = np.empty(len(code), np.uint8)
        found[order] = np.where(~new, HELD, np.where(several[np.cumsum(group) - 1], MET, 0))
        answers = [f.tobytes() for f in np.split(found, np.cumsum(sizes)[:-1])]
        return pa.table({"block": lists.column("block"), "range": lists.column("range"), "found": pa.array(answers, pa.binary())})

    return classes.groupBy("range").applyInArrow(run, "block int, range int, found binary")


def found_classes(answers: pa.Table) -> np.ndarray:
    """The answers to all classes of a block, in the order of the classes."""
    lists = answers.filter(pc.is_valid(answers.column("found"))).sort_by("range").column("found").to_pylist()
    return np.frombuffer(b"".join(lists), np.uint8)


def met_cuttings(docs: DataFrame, answers: DataFrame, noted: Broadcast, frequent: Broadcast, ranges: int) -> DataFrame:
    """Cuttings that meet others around their ``anchor``, each once, with their smallest id.

    Those of frequent anchors come string by string, each under a hash of its own;
    ``shift`` is the place of the string in the cutting.
    """

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        cut_out = Cuttings(block, noted.value, ranges)
        met = np.flatnonzero(found_classes(answers) == MET)
        often = in_map(frequent.value, (cut_out.anchor[met] & np.uint64(PLACES)).astype(np.int64))
        begin, end = cut_out.begin[cut_out.first[met]], cut_out.end[cut_out.first[met]]
        counts = np.where(often, end - begin - LENGTH + 1, 1)
        shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        met, often, begin = np.repeat(met, counts), np.repeat(often, counts), np.repeat(begin, counts) + shift
        end = np.where(often, begin + LENGTH, np.repeat(end, counts))
        anchor = cut_out.anchor[met]
        if often.any():
            anchor[often] = SubstringHashes(cut_out.data).of(begin[often], end[often])
        data = cut_out.data.tobytes()
        number = np.full(len(met), block.column("block")[0].as_py() if block.num_rows else 0, np.int32)
        return pa.table({
            "block": number, "name": cut_out.name[met].view(np.int64), "shift": shift.astype(np.int32),
            "anchor": anchor.view(np.int64), "id": cut_out.least[met],
            "cutting": pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
        })

    schema = "block int, name long, shift int, anchor long, id long, cutting binary"
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def earliest_holders(pieces: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each start of a string of ``LENGTH`` bytes, cutting by cutting, the smallest id that holds it."""
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(pieces) + b"\0" * (LENGTH + 1), dtype=np.uint8)
    # Strings that would run over the end of their cutting have no holder.
    holder = np.full(len(data), NO_ID)
    counts = np.maximum(sizes - LENGTH + 1, 0)
    real = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    holder[real] = np.repeat(ids, counts)
    order, begins = equal_prefix_groups(data, LENGTH)
    least = np.minimum.reduceat(holder[order], np.flatnonzero(begins))
    holder[order] = least[np.cumsum(begins) - 1]
    return holder[real]


def holders_by_anchor(pieces: list[bytes], ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``earliest_holders`` of cuttings in order of their anchors, whose first ones are at ``begins``.

    Equal strings have equal anchors, so cuttings of different ones need no common transform.
    """
    ends = np.cumsum([len(p) for p in pieces])
    part = ends[begins] // CACHED_BYTES
    cuts = [*begins[np.diff(part, prepend=-1) > 0].tolist(), len(pieces)]
    return np.concatenate([earliest_holders(pieces[a:b], ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])


def held_earlier(cut_out: DataFrame) -> DataFrame:
    """Per cutting (block, name), a bit for each of its strings that a smaller id holds; those without any are left out."""
    placed = cut_out.repartition("anchor").sortWithinPartitions("anchor", "cutting", "id")

    def marked(rows: pa.RecordBatch) -> pa.RecordBatch:
        anchor, ids, shift = (rows.column(c).to_numpy() for c in ("anchor", "id", "shift"))
        cutting = rows.column("cutting")
        # Equal cuttings follow each other, the smallest id first.
        new, group = np.ones(len(ids) + 1, dtype=bool), np.ones(len(ids) + 1, dtype=bool)
        group[1:-1] = anchor[1:] != anchor[:-1]
        new[1:-1] = group[1:-1] | pc.not_equal(cutting[1:], cutting[:-1]).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(new[:-1])
        strings = pc.binary_length(cutting).to_numpy()[first].astype(np.int64) - LENGTH + 1
        # A cutting that no other one meets has one earliest holder throughout.
        met = ~(group[first] & group[np.append(first[1:], len(ids))])
        holders = np.repeat(ids[first], strings)
        if met.any():
            chosen = first[met]
            pieces = cutting.take(pa.array(chosen)).to_pylist()
            holders[np.repeat(met, strings)] = holders_by_anchor(pieces, ids[chosen], np.flatnonzero(group[chosen]))
        of = np.cumsum(new[:-1]) - 1
        begin, counts = (np.cumsum(strings) - strings)[of], strings[of]
        at = np.cumsum(counts) - counts
        place = np.arange(counts.sum()) - np.repeat(at, counts)
        earlier = holders[place + np.repeat(begin, counts)] < np.repeat(ids, counts)
        bits = np.add.reduceat(earlier.astype(np.int64) << place, at) << shift
        some = pa.array(bits != 0)
        columns = [rows.column("block"), rows.column("name"), pa.array(bits)]
        return pa.RecordBatch.from_arrays([c.filter(some) for c in columns], names=["block", "name", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.column("cutting").nbytes
            last = batch.column("anchor")[-1].as_py()
            if size > TRANSFORM_BYTES and waiting[0].column("anchor")[0].as_py() != last:
                rows = pa.concat_batches(waiting)
                # Cuttings of the last anchor may go on in the next batch.
                whole = int(np.searchsorted(rows.column("anchor").to_numpy(), last))
                yield marked(rows[:whole])
                waiting, size = [rows[whole:]], rows[whole:].column("cutting").nbytes
        if waiting:
            yield marked(pa.concat_batches(waiting))

    return placed.mapInArrow(run, "block int, name long, bits long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents (id, text) less what earlier ones hold.

    Returns id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes. Matches
    never cross documents and are judged on the input. A null text counts as empty;
    texts shorter than ``LENGTH`` bytes stay whole. A repeated id is one document to
    the search.
    """
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    context = docs.sparkSession.sparkContext
    shared, often = shared_anchor_maps(docs)
    noted, frequent = context.broadcast(shared | often), context.broadcast(often)
    docs, blocks = in_blocks(docs)
    ranges = max(min(blocks, 256), blocks // 8)
    answers = compared_classes(named_classes(docs, noted, ranges))
    marks = held_earlier(met_cuttings(docs, answers, noted, frequent, ranges))

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        cut_out = Cuttings(block, noted.value, ranges)
        found = found_classes(answers)[cut_out.of_class]
        edge = np.zeros(len(cut_out.data) + 1, dtype=np.int64)
        later = cut_out.id > cut_out.least[cut_out.of_class]
        whole = (found == HELD) | later
        np.add.at(edge, cut_out.begin[whole], 1)
        np.add.at(edge, cut_out.end[whole], -1)
        marks = answers.filter(pc.is_valid(answers.column("name")))
        if marks.num_rows:
            name, bits = (marks.column(c).to_numpy() for c in ("name", "bits"))
            order = np.argsort(name)
            name, first = np.unique(name[order], return_index=True)
            bits = np.bitwise_or.reduceat(bits[order], first)
            own = cut_out.name.view(np.int64)[cut_out.of_class]
            at = np.minimum(np.searchsorted(name, own), len(name) - 1)
            chosen = (found == MET) & ~later & (name[at] == own)
            begin, bits = cut_out.begin[chosen], bits[at[chosen]]
            for shift in range(LENGTH - ANCHOR + 1):
                start = begin[(bits >> shift) & 1 == 1] + shift
                np.add.at(edge, start, 1)
                np.add.at(edge, start + LENGTH, -1)
        gone = np.cumsum(edge)[:-1] > 0
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        inner = cut_out.bounds[:-1][np.diff(cut_out.bounds) > 0]
        starts[inner] = gone[inner]  # a run ends with its text
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[cut_out.bounds])
        n_bytes, n_removed = np.diff(cut_out.bounds), total(gone)
        ends = np.concatenate([[0], np.cumsum(n_bytes - n_removed)]).astype(np.int64)
        left = [None, pa.py_buffer(ends), pa.py_buffer(cut_out.data[~gone])]
        kept = pa.Array.from_buffers(pa.large_binary(), len(n_bytes), left).cast(pa.binary())
        return pa.table({"id": block.column("id"), "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": total(starts), "kept": kept})

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    everything = answers.unionByName(marks, allowMissingColumns=True)
    return docs.groupBy("block").cogroup(everything.groupBy("block")).applyInArrow(run, schema)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, by size and digest."""
    docs = read(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return without_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
