"""Groups of near-identical texts from bottom-k sketches.

A text is the set of its word shingles, hashed by one function. Its sketch is the
``SKETCH`` smallest hashes: two texts that share most shingles share most of their
smallest ones too. Texts with equal sets are one class and are looked at once,
however many copies there are.

1. Every class is listed under the rarest values of its sketch (inverted lists). Two
   sketches that are alike enough to go on always meet in such a list, while a line
   or passage that many unrelated texts hold hardly makes one.
2. Classes in one list are compared by sketch: the smallest hashes of the union
   that both hold estimate the similarity. Short lists compare all pairs. In a
   long list every class first meets the list's hubs, the ``HUBS`` classes whose own
   hashes are the most common: in a family of copies they are nearest to the
   common original. A family is joined through its hubs without its pairs.
3. Likely pairs are confirmed on their full shingle sets.
4. Groups are the connected components of the confirmed links.
5. Texts of a long list that is still in several groups are compared exactly: full sets
   with a link have one of their rarest shingles in common, at a place that leaves room
   for the overlap. Copies that changed too much have only shingles of their own there
   and meet nothing, so no link is left out and a family's pairs are not made.

A pair at 85 percent misses the sketch test with a chance under one in a million, one
at 80 percent under one in ten thousand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankwatch.llm.tables import MAP_BITS, bit_map, cut, in_map, read
from bankwatch.llm.words import shingle_sets, texts

SKETCH = 32
SHORT_LIST, HUBS = 32, 8
#: Percent of the union's sketch that a pair must have in common to be confirmed.
LIKELY = 50


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """id, n_shingles, set_key and sketch of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column("text")):
                sets = shingle_sets(part, width)
                ids = batch.column("id").slice(part.first, len(part)).cast(pa.int64())
                keys = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())
                sizes = pa.array([len(s) for s in sets], pa.int64())
                columns = [ids, sizes, keys, _lists([s[:SKETCH] for s in sets])]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_key", "sketch"])

    return docs.select("id", "text").mapInArrow(run, "id long, n_shingles long, set_key binary, sketch array<long>")


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, (np.concatenate(sets) >> np.uint64(1)).astype(np.int64))


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """id and all shingles of the texts whose id is in ``wanted``.

    A bit map of the ids picks them where they lie, so texts are not shuffled; the few
    that a shared bit lets through go in the join.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bit_map(wanted.select(F.expr(f"id & {(1 << MAP_BITS) - 1}").alias("place"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").cast(pa.int64())
            chosen = in_map(sent.value, ids.to_numpy(zero_copy_only=False) & ((1 << MAP_BITS) - 1))
            batch = batch.filter(pa.array(chosen))
            for part in texts(batch.column("text")):
                ids = batch.column("id").slice(part.first, len(part)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, _lists(shingle_sets(part, width))], names=["id", "shingles"])

    found = docs.select("id", "text").where("id IS NOT NULL").mapInArrow(run, "id long, shingles array<long>")
    return found.join(wanted, "id", "left_semi")


def likely(a: Column, b: Column) -> Column:
    """Whether two sketches agree on enough of the smallest hashes of their union."""
    both = F.array_intersect(a, b)
    enough = 100 * F.size(both) >= LIKELY * F.least(F.size(a), F.size(b))  # settles most pairs at little cost
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return enough & (100 * F.size(F.array_intersect(both, union)) >= LIKELY * F.size(union))


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists of sets (id, values): a row for each set and value it is listed under.

    Sets of m values that share ``percent`` of them have one in common among the
    m - percent * m + 1 rarest of either, so commoner values need no list. ``n`` is the
    number of sets with the value, ``place`` its place in the set from the rarest on, and
    ``weight`` the sum of ``n`` over the set.
    """
    each = sets.select("id", F.size("values").alias("m"), F.explode("values").alias("value"))
    lengths = each.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = each.join(lengths, "value").groupBy("id", "m").agg(
        F.sum("n").alias("weight"), F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared")
    )
    # Values that no other set has are the rarest and take their places without a row.
    alone = F.col("m") - F.size("shared")
    rows = F.greatest(F.col("m") - F.ceil(percent * F.col("m") / 100) + 1 - alone, F.lit(0)).cast("int")
    return shared.select("id", "m", "weight", alone.alias("alone"), F.posexplode(F.slice("shared", 1, rows))).select(
        "id", "m", "weight", "col.n", "col.value", (F.col("alone") + F.col("pos")).alias("place")
    )


def listed(classes: DataFrame) -> DataFrame:
    """The inverted lists of the sketches of classes (id, n_shingles, sketch)."""
    lists = rarest(classes.select("id", F.col("sketch").alias("values")), LIKELY)
    short = F.transform("sketch", lambda h: F.shiftright(h, 32).cast("int")).alias("sketch")
    return lists.select("id", "value", "n", "weight").join(classes.select("id", "n_shingles", short), "id")


def alike(a: str, b: str, percent: int) -> Column:
    """Whether two rows of one list can share ``percent`` of their shingles, by size and by sketch."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    sizes = 100 * F.least(x, y) >= percent * F.greatest(x, y)
    return (F.col(f"{a}.value") == F.col(f"{b}.value")) & sizes & likely(F.col(f"{a}.sketch"), F.col(f"{b}.sketch"))


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(f"{a}.id", f"{b}.id").alias("a"), F.greatest(f"{a}.id", f"{b}.id").alias("b")]


def candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of listed classes that are alike: all of short lists, those with a hub of long ones."""
    short = members.where(F.col("n") <= SHORT_LIST)
    near = alike("a", "b", percent) & (F.col("a.id") < F.col("b.id"))
    pairs = short.alias("a").join(short.alias("b"), near).select(*_ordered("a", "b"))

    long = members.where(F.col("n") > SHORT_LIST)
    central = Window.partitionBy("value").orderBy(F.desc("weight"), "id")
    hubs = long.withColumn("place", F.row_number().over(central)).where(F.col("place") <= HUBS)
    met = alike("m", "h", percent) & (F.col("m.id") != F.col("h.id"))
    return pairs.union(long.alias("m").join(hubs.alias("h"), met).select(*_ordered("m", "h"))).distinct()


def left_out(members: DataFrame, roots: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of texts in long lists that can have a link and are not in one group yet."""
    long = members.where(F.col("n") > SHORT_LIST).join(roots, "id", "left")
    long = long.select("id", "value", F.coalesce("root", "id").alias("root"))
    several = long.groupBy("value").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b")
    open_ids = cut(long.join(several, "value", "left_semi").select("id", "root").distinct())
    sets = _full_sets(docs, open_ids, width).dropDuplicates(["id"])
    lists = cut(rarest(sets.withColumnRenamed("shingles", "values"), percent).join(open_ids, "id"))
    # From the first value in common on, either set must have enough left for the overlap.
    left = F.least(F.col("a.m") - F.col("a.place"), F.col("b.m") - F.col("b.place"))
    room = (100 + percent) * left >= percent * (F.col("a.m") + F.col("b.m"))
    apart = (F.col("a.id") < F.col("b.id")) & (F.col("a.root") != F.col("b.root"))
    met = (F.col("a.value") == F.col("b.value")) & apart & room
    return lists.alias("a").join(lists.alias("b"), met).select(*_ordered("a", "b")).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share ``percent`` of their union."""
    sets = cut(_full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), width))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
    return both.where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every id that has a link.

    Alternates two steps that hang a node's neighbours on their smallest member,
    first the larger neighbours, then the smaller ones. Both keep the components
    and soon leave one star per component. The links of a node are joined with its
    minimum, never gathered.
    """
    def both(a: str, b: str, c: str, d: str) -> Column:
        """Two links from one row, ``a`` to ``b`` and ``c`` to ``d``."""
        return F.inline(F.array(*(F.struct(F.col(x).alias("u"), F.col(y).alias("v")) for x, y in ((a, b), (c, d)))))

    def hang(sides: DataFrame, larger: bool) -> DataFrame:
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        rows = sides.join(least, "u")
        if larger:
            return rows.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return rows.select(both("v", "m", "u", "m")).where("u != v")

    # Every round reads the links several times, so they are stored first.
    edges = cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        edges = cut(hang(hang(edges.select(both("u", "v", "v", "u")), True).distinct(), False).distinct())
        # In a star every node but the smallest has one link down, and none leads to it.
        ends = edges.select(F.inline(F.expr("array(struct(u AS id, 1 AS down), struct(v AS id, 0 AS down))")))
        if ends.groupBy("id").agg(F.sum("down").alias("n"), F.min("down").alias("least")).where("n > least").isEmpty():
            break
    return edges.select(both("u", "v", "v", "v")).distinct().toDF("id", "root")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of documents with ``id`` and ``text``.

    Texts with ``percent`` of their joint shingles of ``width`` words in common are
    linked, and a group takes its smallest id. Null, empty and wordless texts have
    no shingles and stand alone. Ids should be unique; rows with a repeated id
    count as texts of the same document. An empty table gives an empty result.
    """
    docs = docs.select("id", "text")
    sets = cut(_sketches(docs, width))
    classes = cut(
        sets.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"))
    )
    members = cut(listed(classes))
    roots = connected(confirmed(cut(candidate_pairs(members, percent)), docs, width, percent))
    more = cut(confirmed(cut(left_out(members, roots, docs, width, percent)), docs, width, percent))
    if not more.isEmpty():
        roots = connected(more.union(roots.where("id != root").select("root", "id")))
    named = classes.select("set_key", "id").join(roots, "id", "left").select("set_key", F.coalesce("root", "id").alias("root"))
    return sets.join(named, "set_key", "left").select("id", "n_shingles", F.coalesce("root", "id").alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85 percent in common."""
    docs = read(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicate_groups(docs, width=3, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
